"""Reading landed CSV files.

Files carry a header. Values are read as text with an explicit schema in file
column order and ``enforceSchema=False``, so a file whose header does not match
the expected columns fails the read instead of silently shifting columns. A line
with too few values is kept, with NULL for those it lacks, and left to quarantine.
Quote and escape are both ``"``, so a field can hold commas and doubled quotes.
An empty folder is an empty batch with the full schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens import schemas

CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "PERMISSIVE",
}


def header_schema(feed: str) -> StructType:
    """All-text schema named by the CSV header of ``feed`` (order, price, country)."""
    return StructType([StructField(h, StringType(), True) for h, _ in schemas.CSV_HEADERS[feed]])


def _rename(df: DataFrame, feed: str) -> DataFrame:
    return df.select(*[F.col(h).alias(n) for h, n in schemas.CSV_HEADERS[feed]], *[
        c for c in df.columns if c not in {h for h, _ in schemas.CSV_HEADERS[feed]}
    ])


def with_landing(df: DataFrame) -> DataFrame:
    """Adds which file brought each row and when that file arrived."""
    return df.withColumns(
        {
            "source_file": F.col("_metadata.file_path"),
            "landed_at": F.col("_metadata.file_modification_time"),
        }
    )


def scan_csv(spark: SparkSession, path: str, feed: str, glob: str | None = None) -> DataFrame:
    """Every headered CSV file under ``path`` as raw feed rows with landing columns."""
    reader = spark.read.schema(header_schema(feed)).options(**CSV_OPTIONS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return _rename(with_landing(reader.csv(path)), feed)


def scan_csv_day(spark: SparkSession, base: str, day: dt.date | str, feed: str) -> DataFrame:
    """One day's folder ``base/yyyy/MM/dd``; a missing day is an empty batch."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    path = f"{base.rstrip('/')}/{day:%Y/%m/%d}"
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path.getParent().getParent().getParent()):
        raise FileNotFoundError(f"no landing folder {base}")
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schemas.RAW_FEEDS[feed])
    return scan_csv(spark, path, feed)
