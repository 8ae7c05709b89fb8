"""Per-person model features and model-ready rows.

Features come from purchases that have items; the review score averages review rows of
all purchases, items or not. ``recency`` is kept in the feature table for analysis but
never enters a model: the churn label is a function of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions.columns import cutoff, whole_days
from lapse.plans.purchases import PERSON, PURCHASE_TABLES_SQL, TS, order_spend, purchases, snapshot
from lapse.sources.tables import Tables

FEATURE_VIEW = "customer_features"
# Model features, in model order. recency is deliberately absent (it leaks the label).
MODEL_FEATURES = ("order_count", "total_spend", "avg_spend", "tenure",
                  "avg_review_score", "has_review")
LABEL = "is_churned"


def review_sums(t: Tables) -> DataFrame:
    """Per order: sum and count of non-null scores over its distinct review rows."""
    return (t.reviews.distinct().groupBy("order_id")
            .agg(F.sum("review_score").alias("s"), F.count("review_score").alias("c")))


def customer_features(t: Tables, days: int = 180) -> DataFrame:
    """One row per person with a purchase that has items.

    ``order_count`` counts distinct orders with items; ``avg_spend`` is per order;
    ``tenure`` and ``recency`` are whole 24-hour days over purchases with items;
    ``is_churned`` compares timestamps directly (never derived from ``recency``, which
    is floored). ``avg_review_score`` averages review rows of all purchases, items or
    not, and is null without reviews.

    One pass: purchase rows are shuffled once by ``order_id`` and meet both per-order
    spend and per-order review sums, which are already partitioned by ``order_id``.
    """
    snap = snapshot(t)
    base = purchases(t, exact=True).select(PERSON, "order_id", TS)
    rows = (base.join(order_spend(t), "order_id", "left")
            .join(review_sums(t), "order_id", "left")
            .withColumn("has_items", F.col("lines").isNotNull()))
    item_ts = F.when(F.col("has_items"), F.col(TS))
    per_order = rows.groupBy(PERSON, "order_id").agg(
        F.max(F.col("has_items").cast("int")).alias("has_items"),
        F.min(item_ts).alias("first"), F.max(item_ts).alias("last"),
        F.sum(F.when(F.col("has_items"), F.col("spend"))).alias("spend"),
        # The order's reviews count once, also if it has several purchase rows.
        F.max("s").alias("s"), F.max("c").alias("c"))
    per_person = per_order.groupBy(PERSON).agg(
        F.sum("has_items").alias("order_count"),
        F.sum("spend").cast("decimal(21,2)").alias("total_spend"),
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum("s").alias("s"), F.sum("c").alias("c"))
    return per_person.where(F.col("order_count") > 0).select(
        PERSON, F.col("order_count").cast("long").alias("order_count"), "total_spend",
        (F.col("total_spend").cast("double") / F.col("order_count")).alias("avg_spend"),
        whole_days("first", "last").alias("tenure"),
        whole_days("last", snap).alias("recency"),
        F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("avg_review_score"),
        (F.col("last") < cutoff(snap, days)).cast("int").alias(LABEL))


def publish_features(t: Tables, name: str = FEATURE_VIEW) -> DataFrame:
    """Compute the feature table and publish it as a temporary view ``name``."""
    features = customer_features(t)
    features.createOrReplaceTempView(name)
    return t.spark.table(name)


def median_of(df: DataFrame, column: str) -> Column:
    """Exact median of the non-null values (mean of the two middle ones for an even count).

    The aggregate keeps one counter per distinct value, and review-score means take few
    distinct values, so its state stays small whatever the number of people.
    """
    return df.select(F.median(column)).scalar()


def model_input(features: DataFrame, median: float | None = None) -> DataFrame:
    """Model-ready rows: review-presence flag, median-filled review score, no recency."""
    fill = F.lit(median) if median is not None else median_of(features, "avg_review_score")
    return features.select(
        PERSON, "order_count", F.col("total_spend").cast("double").alias("total_spend"),
        F.col("avg_spend").cast("double").alias("avg_spend"), "tenure",
        F.coalesce(F.col("avg_review_score"), fill).alias("avg_review_score"),
        F.col("avg_review_score").isNotNull().cast("int").alias("has_review"),
        LABEL)


# Reference SQL (DuckDB dialect).
CUSTOMER_FEATURES_SQL = f"""WITH {PURCHASE_TABLES_SQL},
f AS (
  SELECT customer_unique_id, count(DISTINCT order_id) AS order_count, sum(spend) AS total_spend,
    min(ts) AS first, max(ts) AS last
  FROM purchases_with_items GROUP BY 1),
r AS (
  SELECT p.customer_unique_id, avg(r.review_score) AS avg_review_score
  FROM (SELECT DISTINCT customer_unique_id, order_id FROM purchases) p
  JOIN (SELECT DISTINCT * FROM order_reviews) r USING (order_id) GROUP BY 1)
SELECT customer_unique_id, order_count, total_spend,
  CAST(total_spend AS DOUBLE) / order_count AS avg_spend,
  CAST(floor((epoch(last) - epoch(first)) / 86400) AS BIGINT) AS tenure,
  CAST(floor((epoch((SELECT s FROM snapshot)) - epoch(last)) / 86400) AS BIGINT) AS recency,
  avg_review_score,
  CASE WHEN last < (SELECT s FROM snapshot) - INTERVAL 180 DAY THEN 1 ELSE 0 END AS is_churned
FROM f LEFT JOIN r USING (customer_unique_id)"""
MODEL_INPUT_SQL = f"""WITH f AS ({CUSTOMER_FEATURES_SQL})
SELECT customer_unique_id, order_count, CAST(total_spend AS DOUBLE) AS total_spend, avg_spend,
  tenure, coalesce(avg_review_score, (SELECT median(avg_review_score) FROM f))
    AS avg_review_score,
  CASE WHEN avg_review_score IS NULL THEN 0 ELSE 1 END AS has_review, is_churned
FROM f"""
