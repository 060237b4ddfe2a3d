"""Writing silver and gold tables so that reruns change nothing.

Tables are Parquet folders (or catalog tables ``USING parquet``). Appends first
remove every row whose key is already stored, comparing keys NULL-safely. A table that is replaced
wholesale is first written as a new snapshot folder and then overwritten from
that snapshot, so a stop between the two steps can be recovered from the
snapshot. Columns are selected by name before every write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jvm_path) if st.isDirectory())


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def in_key_range(stored: DataFrame, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The stored rows between the least and greatest value that ``df`` has in each key column, and those with NULL.

    Only these can share a key with ``df``. Invoice numbers and days grow with
    time, so the range of a new batch is narrow, and Parquet's own statistics let
    the scan skip all files and row groups outside it.
    """
    ends = df.agg(*[F.struct(F.min(k).alias("low"), F.max(k).alias("high")).alias(k) for k in keys]).first()
    for k in keys:
        stored = stored.where(F.col(k).isNull() | F.col(k).between(F.lit(ends[k].low), F.lit(ends[k].high)))
    return stored


def without_stored_keys(df: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``stored``, NULL equal to NULL."""
    right = in_key_range(stored.select(*keys), df, keys).distinct()
    return df.join(right, null_safe_condition(df, right, keys), "left_anti")


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def append_new_keys(spark: SparkSession, df: DataFrame, path: str, keys: Sequence[str],
                    partition_by: str | None = None) -> DataFrame:
    """Appends the rows of ``df`` whose key is not stored yet and returns the whole table.

    Keys are compared with stored ones whatever partition they lie in, so a row
    sent again with another date is not stored twice. Only the key columns of the
    table are read, and of these only files within the range of the new keys.
    """
    fresh = df
    if path_exists(spark, path):
        fresh = without_stored_keys(df, read_parquet(spark, path, df.schema), keys)
    if partition_by:
        # Rows of one partition come together first, so each gets few files; large ones are split.
        fresh.hint("rebalance", F.col(partition_by)).write.mode("append").partitionBy(partition_by).parquet(path)
    else:
        fresh.write.mode("append").parquet(path)
    return read_parquet(spark, path, df.schema).select(*df.columns)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replaces only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.hint("rebalance", F.col(partition_by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_by).parquet(path))


def write_snapshot(df: DataFrame, path: str) -> None:
    """Writes one run's snapshot folder; a rerun of the same run rewrites its own folder."""
    df.write.mode("overwrite").parquet(path)


def replace_from_snapshot(spark: SparkSession, snapshot: str, path: str, schema: StructType) -> DataFrame:
    """Overwrites a table wholesale from a snapshot folder, even with zero rows."""
    read_parquet(spark, snapshot, schema).write.mode("overwrite").parquet(path)
    return read_parquet(spark, path, schema).select(*schema.fieldNames())


# Catalog tables, for deployments that keep silver in a metastore.

def ensure_table(spark: SparkSession, name: str, schema: StructType,
                 partition_by: Sequence[str] = ()) -> None:
    """Creates a Parquet catalog table if absent; partition columns go last."""
    if spark.catalog.tableExists(name):
        return
    cols = [f for f in schema.fields if f.name not in partition_by] + [
        f for f in schema.fields if f.name in partition_by
    ]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cols)
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet{parts}")


def append_table(spark: SparkSession, df: DataFrame, name: str, keys: Sequence[str] | None = None) -> None:
    """Inserts into a catalog table by column name, skipping stored keys when given."""
    target = spark.table(name)
    if keys:
        df = without_stored_keys(df, target, keys)
    df.select(*target.columns).write.insertInto(name)


def replace_table(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Overwrites a catalog table's whole contents, even with zero rows."""
    target = spark.table(name)
    df.select(*target.columns).write.insertInto(name, overwrite=True)
