"""Forecasting daily units per product from sums per product and weekday.

A product's forecast for a weekday is its mean on that weekday, drawn towards its
overall mean times the weekday's share for all products. A few weeks hold only a
few Mondays, so the common pattern weighs as much as ``PRIOR_DAYS`` days. All of it
comes from sums, so one pass over the lines is enough.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIOR_DAYS = 20


def demand_forecast(lines: DataFrame, first: dt.date, cutoff: dt.date, days: int = 7) -> DataFrame:
    """Units forecast and sold for each product and each of the ``days`` from ``cutoff``.

    ``lines`` has ``stock_code``, ``day`` and ``quantity``. Only days from ``first``
    until before ``cutoff`` are learnt from; products without a line then have no row.
    """
    daily = lines.groupBy("stock_code", "day").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    learnt = daily.where(F.col("day").between(F.lit(first), F.lit(cutoff - dt.timedelta(days=1))))
    past = [first + dt.timedelta(days=i) for i in range((cutoff - first).days)]
    ahead = [cutoff + dt.timedelta(days=i) for i in range(days)]

    # Weekdays as PySpark numbers them, Sunday being 1.
    n_days = {w: sum(d.isoweekday() % 7 + 1 == w for d in past) for w in range(1, 8)}
    on = {w: F.sum(F.when(F.dayofweek("day") == w, F.col("units")).otherwise(0)) for w in n_days}
    products = learnt.groupBy("stock_code").agg(F.sum("units").alias("all"), *[u.alias(f"on_{w}") for w, u in on.items()])
    # One row of eight sums.
    total = learnt.agg(F.sum("units").alias("all"), *[u.alias(f"on_{w}") for w, u in on.items()]).first()
    mean_all = (total["all"] or 0) / len(past)

    def forecast(day: dt.date):
        w = day.isoweekday() % 7 + 1
        usual = total[f"on_{w}"] / n_days[w] / mean_all if n_days[w] and mean_all > 0 else 1.0
        own = F.col(f"on_{w}") + PRIOR_DAYS * usual * F.col("all") / len(past)
        return F.struct(F.lit(day).alias("forecast_date"), F.greatest(F.lit(0.0), own / (n_days[w] + PRIOR_DAYS)).alias("units_forecast"))

    forecasts = products.select("stock_code", F.explode(F.array(*map(forecast, ahead))).alias("f")).select("stock_code", "f.*")
    sold = daily.where(F.col("day").between(F.lit(ahead[0]), F.lit(ahead[-1]))).withColumnRenamed("day", "forecast_date")
    return forecasts.join(sold, ["stock_code", "forecast_date"], "left").select(
        "stock_code", "forecast_date", "units_forecast", F.coalesce("units", F.lit(0)).cast("long").alias("units_actual")
    )
