"""From raw documents to encoded training text, stage by stage.

Each stage takes ``(spark, docs, folder)``, works on all that the stage before
it kept, and returns a DataFrame that the next one reads back from Parquet. What a
stage stored on its way is deleted when the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import decontamination, line_dedup, near_copies, quality_rules, segmentation
from orderlens.session import drop_tables, materialize, tables_written
from orderlens.sources.feeds import read_table

#: Tables that earlier stages wrote.
_left: list[str] = []


def stage(work: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A stage that first deletes what earlier ones stored, unless its documents are still read from there."""

    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        _left[:] = drop_tables(spark, _left, needed_by=docs)
        with tables_written() as written:
            result = work(spark, docs, folder)
        _left.extend(written)
        return result

    return run_stage


@stage
def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that pass the quality rules."""
    return quality_rules.judge_documents(docs).where("kept").select(docs.columns)


@stage
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes lines that repeat earlier ones out of the texts; ``n_chars`` follows."""
    left = line_dedup.drop_repeated_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@stage
def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.drop_near_copies(docs).select(docs.columns)


@stage
def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark")).select(docs.columns)


@stage
def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds each document's piece ids and the text they decode to."""
    model = segmentation.read_model(segmentation.vocabulary_path())
    return segmentation.encode_and_decode(docs, model)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_copies),
    ("benchmark items", drop_benchmark_texts),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, work in STAGES:
        kept = work(spark, docs, folder)
        with tables_written() as written:
            docs = materialize(spark, kept, name.replace(" ", "-"))
        _left.extend(written)
    return docs
