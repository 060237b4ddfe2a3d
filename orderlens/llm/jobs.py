"""Corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    decontamination,
    languages,
    licenses,
    line_dedup,
    minmax_copies,
    near_copies,
    page_text,
    quality_classifier,
    quality_rules,
    segmentation,
    spelling,
    urls,
    vector_codes,
)
from orderlens.llm.linear import held_out
from orderlens.session import materialize
from orderlens.sources.feeds import read_table

#: Hosts and path beginnings that are allowed or blocked whatever else their URL says.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids and their decoding, as counts and digests."""
    model = segmentation.read_model(segmentation.vocabulary_path())
    coded = segmentation.encode_and_decode(read_table(spark, folder, "documents"), model, keep=["doc_id"])
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence phrases and wordings."""
    return licenses.find_licenses(read_table(spark, folder, "documents"), keep=["doc_id"])


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and its edits."""
    return decontamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, and which lines went."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word counts and whether it passes the quality rules."""
    judged = quality_rules.judge_documents(read_table(spark, folder, "documents"), keep=["doc_id"])
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept", "log_perplexity", "word_order")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    docs = read_table(spark, folder, "documents")
    marked = materialize(spark, near_copies.add_fingerprints(docs, keep=["doc_id"]), "texts")
    return near_copies.near_copy_groups(marked).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path and verdict."""
    return urls.judge_urls(read_table(spark, folder, "pages"), URL_RULES, keep=["page_id"])


def predict_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, as the other documents' languages teach it."""
    docs = read_table(spark, folder, "documents")
    predicted = languages.predict_languages(docs, languages.learn_languages(docs), keep=["doc_id"])
    return predicted.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, as labelled documents teach it."""
    docs = read_table(spark, folder, "documents")
    model = quality_classifier.learn_quality(docs, read_table(spark, folder, "labels"))
    scored = quality_classifier.score_documents(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    texts = page_text.extract_text(read_table(spark, folder, "pages"), keep=["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of documents with mostly the same word shingles, and whether it stands for the group."""
    linked = minmax_copies.link_copies(read_table(spark, folder, "documents"))
    return linked.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code and error, with a digest of the codebooks."""
    codes, codebooks = vector_codes.compress_vectors(read_table(spark, folder, "embeddings"))
    digest = vector_codes.codebooks_digest(codebooks)
    return codes.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def group_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent word of the documents with the word that it is a variant of."""
    words = spelling.count_words(read_table(spark, folder, "documents"))
    return spelling.group_variants(words).select("word", "form", "root", "n", "n_near", "form_n")
