, totals AS (
  SELECT customer_id,
         CAST((SELECT max(CAST(invoice_ts AS DATE)) FROM sales) - max(CAST(invoice_ts AS DATE)) AS INTEGER) AS recency_days,
         count(DISTINCT invoice_no) AS n_invoices,
         CAST(coalesce(sum(total_price), 0) AS DECIMAL(38,5)) AS total_spent
  FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, recency_days, n_invoices, total_spent,
       1 + 5 * (SELECT count(*) FROM totals o WHERE o.recency_days > t.recency_days) // (SELECT count(*) FROM totals) AS recency_score,
       1 + 5 * (SELECT count(*) FROM totals o WHERE o.n_invoices < t.n_invoices) // (SELECT count(*) FROM totals) AS frequency_score,
       1 + 5 * (SELECT count(*) FROM totals o WHERE o.total_spent < t.total_spent) // (SELECT count(*) FROM totals) AS spend_score
FROM totals t
