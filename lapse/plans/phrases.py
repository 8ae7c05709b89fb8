"""What churned people write in reviews that active ones don't."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lapse.operators.ranking import materialize
from lapse.plans.churn import CHURN_DAYS, churn_labels
from lapse.plans.purchases import PERSON, purchases
from lapse.sources.tables import Tables


@F.pandas_udf(StringType())
def without_accents(texts: pd.Series) -> pd.Series:
    """Canonically decomposed texts without combining marks, which Spark SQL has no function for."""
    return texts.map(lambda text: text if text.isascii() else "".join(
        c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn"),
        na_action="ignore")


def churn_phrases(t: Tables, days: int = CHURN_DAYS) -> DataFrame:
    """One row per word or pair of neighbouring words in titles and messages of reviews.

    ``people`` used the phrase, ``churned`` of them are churned. ``odds_ratio`` is above 1 if
    churned people use it more than active ones; half a person is added to each of the four
    counts behind it, so rare phrases give no extreme or undefined values. Only people who wrote
    at least one word count. Case, accents and repeats don't matter.
    """
    texts = t.reviews.select("order_id", F.explode(F.array(
        "review_comment_title", "review_comment_message")).alias("text"))
    words = texts.where(F.col("text").isNotNull()).distinct().select(
        "order_id", F.regexp_extract_all(
            F.lower(without_accents("text")), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)).alias("words"))
    # The last word has no next one and stays alone, which adds nothing new.
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")),
                       lambda word, following: F.concat_ws(" ", word, following))
    # The empty phrase, which no text can hold, stands for having written anything.
    phrases = words.where(F.size("words") > 0).select("order_id", F.array_distinct(
        F.concat(F.array(F.lit("")), "words", pairs)).alias("phrases"))
    writers = (purchases(t, exact=False).select(PERSON, "order_id").distinct()
               .join(churn_labels(t, days=days).select(PERSON, "is_churned"), PERSON)
               .join(phrases, "order_id"))
    # Repeats by one person go first, and counts are added up before the shuffle by phrase, so a
    # word that everybody uses is no large group.
    counts = materialize(
        writers.select(PERSON, "is_churned", F.explode("phrases").alias("phrase")).distinct()
        .groupBy("phrase").agg(F.count("*").alias("people"),
                               F.sum("is_churned").cast("long").alias("churned")), "phrases")
    everyone = counts.where("phrase = ''").select(
        F.col("people").alias("all_people"), F.col("churned").alias("all_churned"))
    active = F.col("people") - F.col("churned")
    other_churned = F.col("all_churned") - F.col("churned")
    other_active = F.col("all_people") - F.col("all_churned") - active
    return counts.where("phrase <> ''").join(F.broadcast(everyone)).select(
        "phrase", "people", "churned",
        ((F.col("churned") + F.lit(0.5)) * (other_active + F.lit(0.5))
         / ((active + F.lit(0.5)) * (other_churned + F.lit(0.5)))).alias("odds_ratio"))
