"""Retail order analytics on Spark.

Raw order, price and country feeds are typed into silver tables, order lines are
priced at that day's price and totalled into invoices, lines whose country is not
known yet wait in a retry queue, unusual quantities are flagged against each
product's history, and a set of reports answers business questions over the gold
tables. Every transform is a DataFrame-to-DataFrame function; jobs in ``plans``
wire them to tables, and ``streaming`` runs the same transforms incrementally.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
