"""Win-back offers: what people buy next after an order like a churned person's last one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.operators.ranking import materialize
from lapse.plans.churn import CHURN_DAYS, churned_flag
from lapse.plans.purchases import PERSON, PURCHASE_TABLES_SQL, TS, snapshot
from lapse.plans.value import order_sequence
from lapse.sources.tables import Tables

CATEGORY = "product_category_name"


def followers(orders: DataFrame, categories: DataFrame) -> DataFrame:
    """``category, next_category, followers``: people who bought one right after the other.

    ``orders`` are numbered per person (``order_seq``); a person counts once for each pair.
    """
    before = orders.select(PERSON, (F.col("order_seq") + 1).alias("order_seq"),
                           F.col("order_id").alias("order_before"))
    pairs = orders.join(before, [PERSON, "order_seq"]).select(PERSON, "order_id", "order_before")
    had = categories.select(F.col("order_id").alias("order_before"),
                            F.col(CATEGORY).alias("category"))
    bought = categories.select("order_id", F.col(CATEGORY).alias("next_category"))
    # Repeats go before the shuffle by pair, and counts are added up on both sides of it, so a
    # frequent pair is no large group.
    return (pairs.join(had, "order_before").join(bought, "order_id")
            .select(PERSON, "category", "next_category").distinct()
            .groupBy("category", "next_category").agg(F.count("*").alias("followers")))


def winback_offers(t: Tables, days: int = CHURN_DAYS) -> DataFrame:
    """For each churned person, the category that most often followed those of their last order.

    ``offer_followers`` adds up the followers over the categories of that order; ties go to the
    first name. Both are null if the order has no category or nobody followed it.

    Many people share the same categories, so the best offer is worked out once per set of them.
    """
    orders = materialize(order_sequence(t), "order-sequence")
    categories = materialize(
        t.items.select("order_id", "product_id").distinct()
        .join(t.products.select("product_id", CATEGORY).where(F.col(CATEGORY).isNotNull()),
              "product_id").select("order_id", CATEGORY).distinct(), "order-categories")
    latest = orders.groupBy(PERSON).agg(F.max(F.struct("order_seq", "order_id", TS)).alias("o"))
    last = latest.where(churned_flag(F.col(f"o.{TS}"), snapshot(t), days) == 1).select(
        PERSON, F.col("o.order_id").alias("last_order_id"))
    sets = categories.groupBy(F.col("order_id").alias("last_order_id")).agg(
        F.array_sort(F.collect_set(CATEGORY)).alias("bought"))
    wanted = materialize(last.join(sets, "last_order_id", "left"), "last-orders")
    sums = (wanted.select("bought").distinct().withColumn("category", F.explode("bought"))
            .join(followers(orders, categories), "category")
            .groupBy("bought", "next_category").agg(F.sum("followers").alias("n")))
    best = sums.groupBy("bought").agg(
        F.min(F.struct((-F.col("n")).alias("less"), "next_category")).alias("b"))
    return wanted.join(best.select("bought", F.col("b.next_category").alias("offer_category"),
                                   (-F.col("b.less")).alias("offer_followers")),
                       "bought", "left").select(
        PERSON, "last_order_id", "offer_category", "offer_followers")


def write_offers(t: Tables, path: str) -> DataFrame:
    """Replace the campaign's table of offers at ``path`` and return it read back."""
    winback_offers(t).write.mode("overwrite").parquet(path)
    return t.spark.read.parquet(path)


# Reference SQL (DuckDB dialect).
WINBACK_OFFERS_SQL = f"""WITH {PURCHASE_TABLES_SQL},
numbered AS (
  SELECT customer_unique_id, order_id, ts,
    row_number() OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id) AS n FROM purchases),
categories AS (
  SELECT DISTINCT order_id, product_category_name AS c
  FROM order_items JOIN products USING (product_id) WHERE product_category_name IS NOT NULL),
followers AS (
  SELECT x.c AS a, y.c AS b, count(DISTINCT p.customer_unique_id) AS n
  FROM numbered p JOIN numbered q ON p.customer_unique_id = q.customer_unique_id AND q.n = p.n + 1
  JOIN categories x ON x.order_id = p.order_id JOIN categories y ON y.order_id = q.order_id
  GROUP BY ALL),
last AS (
  SELECT * FROM numbered QUALIFY n = max(n) OVER (PARTITION BY customer_unique_id)),
offers AS (
  SELECT customer_unique_id, b, sum(f.n) AS total
  FROM last JOIN categories USING (order_id) JOIN followers f ON f.a = c
  GROUP BY customer_unique_id, b
  QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY total DESC, b) = 1)
SELECT customer_unique_id, order_id AS last_order_id, b AS offer_category,
  CAST(total AS BIGINT) AS offer_followers
FROM last LEFT JOIN offers USING (customer_unique_id)
WHERE ts < (SELECT s FROM snapshot) - INTERVAL 180 DAY"""
