"""Publishing gold tables to, and reading history from, a relational database.

Appends skip rows whose key is already in the database table (NULL equal to
NULL), so publishing the same batch twice leaves the table unchanged. Reads
are split into parallel partitions by explicit predicates or a numeric
column, never one connection for the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.sinks import without_stored_keys

DEFAULT_BATCH_SIZE = 10_000
DEFAULT_WRITE_PARTITIONS = 8


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict, predicates: Sequence[str] | None = None,
              column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Reads a table, one partition per predicate or per range of ``column``."""
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=properties)
    if column:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def stored_keys(spark: SparkSession, url: str, table: str, keys: Sequence[str], properties: dict,
                where: str | None = None) -> DataFrame | None:
    """The key columns already in ``table`` (optionally only rows matching ``where``),
    or None when the table does not exist yet."""
    cols = ", ".join(keys)
    query = f"(SELECT {cols} FROM {table}{f' WHERE {where}' if where else ''}) stored_keys"
    try:
        existing = spark.read.jdbc(url, query, properties=properties)
        existing.schema  # resolves the query, failing here if the table is missing
        return existing
    except AnalysisException:
        return None
    except Exception as err:  # the JDBC driver reports a missing table as a generic error
        if "exist" in str(err).lower() or "not found" in str(err).lower():
            return None
        raise


def jdbc_append_new(spark: SparkSession, df: DataFrame, url: str, table: str, keys: Sequence[str],
                    properties: dict, where: str | None = None, partitions: int = DEFAULT_WRITE_PARTITIONS,
                    batch_size: int = DEFAULT_BATCH_SIZE) -> None:
    """Appends rows whose key is not in the database table yet.

    ``where`` limits the stored keys read back to the slice a batch can touch
    (for example its invoice days), so the check does not read the whole table.
    """
    existing = stored_keys(spark, url, table, keys, properties, where)
    fresh = df if existing is None else without_stored_keys(df, existing, keys)
    (fresh.repartition(partitions).write.mode("append")
     .option("batchsize", batch_size)
     .jdbc(url, table, properties=properties))
