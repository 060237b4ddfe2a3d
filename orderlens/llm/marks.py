"""Sifting rows by small tables of marks, before they are shuffled to be joined.

A table of marks has a fixed size whatever the data: more rows only mean less
sifting. It travels inside the query, as the result of a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers of 64 bits that mark which rows a later step needs.
MARKS = 1 << 17


def slot_table(numbers: DataFrame, size: int) -> Column:
    """The ``value`` of each ``slot`` from 0 to ``size`` - 1 (0 if it has none) as one array, usable in any query."""
    every = numbers.sparkSession.range(size).withColumnRenamed("id", "slot").join(numbers, "slot", "left")
    filled = F.struct("slot", F.coalesce("value", F.lit(0).cast("long")).alias("value"))
    return every.agg(F.sort_array(F.collect_list(filled)).alias("x")).select("x.value").scalar()


def marks(rows: DataFrame, hashed: str) -> Column:
    """Marks for the hashes of ``rows``."""
    slots = rows.select(F.expr(hashed).alias("h")).groupBy(F.expr(f"cast(h & {MARKS - 1} as int)").alias("slot"))
    return slot_table(slots.agg(F.expr("bit_or(shiftleft(1L, cast(shiftrightunsigned(h, 58) as int)))").alias("value")), MARKS)


def marked(rows: DataFrame, hashed: str, table: Column, wanted: bool = True) -> DataFrame:
    """The rows whose hash is marked, and a few others; or all the rest."""
    kept = rows.withColumn("_h", F.expr(hashed)).withColumn("_marks", table)
    bit = f"shiftrightunsigned(_marks[cast(_h & {MARKS - 1} as int)], cast(shiftrightunsigned(_h, 58) as int)) & 1L"
    return kept.where(f"({bit}) = {int(wanted)}").drop("_h", "_marks")
