"""From raw documents to token ids of a clean corpus, in five stages.

Each stage is written as Parquet and read again for the next one, so a run that fails can go
on from the last finished stage, and no stage recomputes an earlier one. The first four
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.llm import bpe, decontamination, language, line_dedup, simhash
from lapse.llm.keys import sent_if_small
from lapse.llm.workers import texts_in_small_batches
from lapse.session import checkpoint_dir, work_folder


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents with letters, at least half of them in one language; fill in its name.

    The model learns from the documents that have a language. Names already there stay.
    """
    texts_in_small_batches(spark)
    model = language.fit_languages(docs.where(~language.held_out("doc_id")), "doc_id")
    labelled = language.with_language(docs, model, with_spans=False).where(
        (F.col("language") != language.UNKNOWN) & (F.col("language_share") >= 0.5))
    return labelled.withColumn("lang", F.coalesce("lang", "language")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that repeat an earlier one; every document stays, with its new length."""
    return line_dedup.drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    texts_in_small_batches(spark)
    checkpoint_dir(spark)
    copies = simhash.near_duplicate_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(sent_if_small(copies), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    texts_in_small_batches(spark)
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.find_contamination(docs, benchmark).where("n_hit = 0").select(
        docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, with digests of the ids and of what they decode to."""
    texts_in_small_batches(spark)
    return bpe.with_tokens(docs).select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "ids_sha256", "decoded_sha256")


STAGES = [
    ("identify_language", identify_language),
    ("drop_repeated_lines", drop_repeated_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; return the last one's rows."""
    target = work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
