"""Corpus jobs: each takes a session and the folder holding the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm import (bpe, decontamination, importance, language, licenses, line_dedup,
                       main_text, passages, personal_data, quality, quality_model, simhash,
                       vector_codes)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items."""
    return decontamination.contamination_report(decontamination.find_contamination(
        _read(spark, folder, "documents"), _read(spark, folder, "benchmark")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near copies it is in."""
    return simhash.near_duplicate_groups(_read(spark, folder, "documents"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in each document, and whether it is kept."""
    ledger = quality.rule_ledger(_read(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("base")).alias("base_failed"), quality.passes("v1").alias("kept"),
        "failed_rules")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each document, and digests of its token ids and decoded text."""
    encoded = bpe.with_tokens(_read(spark, folder, "documents"), keep_ids=False)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = _read(spark, folder, "documents")
    model = language.fit_languages(docs.where(~language.held_out("doc_id")), "doc_id")
    return language.with_language(docs, model).select(
        "doc_id", language.held_out("doc_id").alias("held_out"),
        F.col("language").alias("lang_pred"), F.col("language_share").alias("score"),
        F.size("language_spans").alias("n_spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in each document."""
    found = personal_data.find_personal_data(_read(spark, folder, "documents"))
    base = personal_data.of_kinds(*personal_data.BASE_KINDS)
    counts = [F.size(personal_data.of_kinds(kind)).cast("long").alias(f"n_{kind}")
              for kind in personal_data.BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.span_list(base), 256).alias("base_sha256"),
        personal_data.span_list(F.col("personal_data")).alias("spans"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and license sentences in each document."""
    return licenses.license_report(_read(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that repeat an earlier one."""
    return line_dedup.drop_repeated_lines(_read(spark, folder, "documents")).select(
        "doc_id", "text", "n_lines", "n_removed")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share with an earlier one."""
    return passages.repeated_passages(_read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page."""
    pages = _read(spark, folder, "pages")
    return main_text.with_main_text(pages, main_text.fit_trees(pages, "page_id")).select(
        "page_id", "url", F.col("main_text").alias("text"), "n_chars")


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """A code of 16 bytes for each embedding, and how far it is from the vector."""
    vectors = _read(spark, folder, "embeddings")
    return vector_codes.compression_report(vectors, vector_codes.fit_codebooks(vectors))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document reads like the benchmark, and the drawn twentieth of them."""
    return importance.draw_documents(
        _read(spark, folder, "documents"), _read(spark, folder, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document, learned from two thirds of the labelled ones."""
    docs = _read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = quality_model.fit_quality(docs, _read(spark, folder, "labels").where(~held_out))
    return quality_model.with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"))
