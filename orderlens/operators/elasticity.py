"""How strongly a product's daily sales react to its price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def price_elasticity(lines: DataFrame) -> DataFrame:
    """Per product the slope of ln(units) over ln(price), one point per day; NULL if its price never changed.

    ``lines`` has ``stock_code``, ``day``, ``quantity`` and the day's ``unit_price``.
    Days without units or without a price above 0 don't count.
    """
    daily = lines.groupBy("stock_code", "day").agg(F.sum("quantity").alias("units"), F.min("unit_price").alias("price"))
    points = daily.where("units > 0 AND price > 0").withColumns({"x": F.ln("price"), "y": F.ln("units")})
    slope = F.when(F.min("price") < F.max("price"), F.round(F.regr_slope("y", "x"), 6))
    return points.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n_days"), slope.alias("elasticity"))
