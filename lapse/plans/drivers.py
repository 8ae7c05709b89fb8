"""Churn drivers: how delivery experience, review scores and sellers relate to churn.

Each breakdown uses the person-level label of ``churn_labels`` (one label per person,
over all their purchases) and reports ``total_customers, churned, churn_rate``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.columns import cutoff, whole_days
from lapse.plans.churn import CHURN_DAYS, churn_labels, rate_columns
from lapse.plans.features import CUSTOMER_FEATURES_SQL, customer_features
from lapse.plans.purchases import (
    PERSON, PURCHASE_TABLES_SQL, TS, purchases, rate_sql, snapshot,
)
from lapse.sources.tables import Tables

DELIVERED = "delivered"


def delay_band(delay_days) -> F.Column:
    """Band of whole days between estimated and actual delivery (positive is late)."""
    return (F.when(delay_days.isNull(), "unknown")
            .when(delay_days <= 0, "on_time")
            .when(delay_days <= 7, "late_1_7_days")
            .otherwise("late_8_plus_days"))


def churn_by_delivery_delay(t: Tables, days: int = CHURN_DAYS) -> DataFrame:
    """Churn rate by how late each person's last purchase was delivered.

    The last purchase is the latest by purchase time (then the greatest order id),
    found with a ``max`` over a struct, which aggregates partially on the map side.
    """
    orders = t.orders.where(F.col("order_status") == F.lit(DELIVERED)).select(
        "order_id", "customer_id", TS, "order_delivered_customer_date",
        "order_estimated_delivery_date")
    customers = t.customers.where(F.col(PERSON).isNotNull()).select("customer_id", PERSON)
    last = (orders.join(customers, "customer_id").groupBy(PERSON)
            .agg(F.max(F.struct(TS, "order_id", "order_delivered_customer_date",
                                "order_estimated_delivery_date")).alias("o")))
    delay = whole_days("o.order_estimated_delivery_date", "o.order_delivered_customer_date")
    banded = last.select(PERSON, delay_band(delay).alias("delivery_delay"))
    labels = churn_labels(t, days=days).select(PERSON, "is_churned")
    return rate_columns(banded.join(labels, PERSON), ["delivery_delay"]).orderBy(
        "delivery_delay")


def churn_by_review_score(t: Tables) -> DataFrame:
    """Churn rate by whole-star band of each person's mean review score (null: none).

    Uses the feature table's population (people with item-bearing purchases) and label.
    """
    f = customer_features(t)
    band = F.floor("avg_review_score").cast("int")
    return rate_columns(f.select(band.alias("review_band"), "is_churned"),
                        ["review_band"]).orderBy(F.asc_nulls_first("review_band"))


def seller_retention(t: Tables, days: int = CHURN_DAYS) -> DataFrame:
    """Per seller: distinct people who received a delivered item from them, and churners.

    (seller, order) pairs are reduced before joining purchases, and (seller, person)
    pairs are de-duplicated with partial aggregation, so the seller that ships a tenth
    of all items is pre-aggregated on every map task.
    """
    sold = t.items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id") \
        .distinct()
    bought = purchases(t, exact=False)
    snap = snapshot(t)
    labels = (bought.groupBy(PERSON).agg(F.max(TS).alias("last"))
              .select(PERSON, (F.col("last") < cutoff(snap, days)).cast("int")
                      .alias("is_churned")))
    pairs = bought.join(sold, "order_id").select("seller_id", PERSON).distinct()
    return rate_columns(pairs.join(labels, PERSON), ["seller_id"]).orderBy(
        F.desc("total_customers"), "seller_id")


_LABELS_SQL = """labels AS (
  SELECT customer_unique_id,
    CASE WHEN max(ts) < (SELECT s FROM snapshot) - INTERVAL 180 DAY THEN 1 ELSE 0 END
      AS is_churned
  FROM purchases GROUP BY 1)"""
_RATES_SQL = (f"count(*) AS total_customers, CAST(sum(is_churned) AS BIGINT) AS churned, "
              f"{rate_sql('sum(is_churned)', 'count(*)')} AS churn_rate")

# Reference SQL (DuckDB dialect).
CHURN_BY_DELIVERY_DELAY_SQL = f"""WITH {PURCHASE_TABLES_SQL}, {_LABELS_SQL},
lastp AS (
  SELECT c.customer_unique_id,
    arg_max(struct_pack(d := o.order_delivered_customer_date,
                        e := o.order_estimated_delivery_date),
            struct_pack(t := o.order_purchase_timestamp, i := o.order_id)) AS o
  FROM shop_orders o JOIN customers c USING (customer_id)
  WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL GROUP BY 1),
banded AS (
  SELECT customer_unique_id,
    CASE WHEN o.d IS NULL OR o.e IS NULL THEN 'unknown'
         WHEN floor((epoch(o.d) - epoch(o.e)) / 86400) <= 0 THEN 'on_time'
         WHEN floor((epoch(o.d) - epoch(o.e)) / 86400) <= 7 THEN 'late_1_7_days'
         ELSE 'late_8_plus_days' END AS delivery_delay
  FROM lastp)
SELECT delivery_delay, {_RATES_SQL} FROM banded JOIN labels USING (customer_unique_id)
GROUP BY 1"""
CHURN_BY_REVIEW_SCORE_SQL = f"""SELECT CAST(floor(avg_review_score) AS INTEGER) AS review_band,
  {_RATES_SQL} FROM ({CUSTOMER_FEATURES_SQL}) GROUP BY 1"""
SELLER_RETENTION_SQL = f"""WITH {PURCHASE_TABLES_SQL}, {_LABELS_SQL},
pairs AS (
  SELECT DISTINCT i.seller_id, c.customer_unique_id
  FROM shop_orders o JOIN customers c USING (customer_id) JOIN order_items i USING (order_id)
  WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL
    AND i.seller_id IS NOT NULL)
SELECT seller_id, {_RATES_SQL} FROM pairs JOIN labels USING (customer_unique_id) GROUP BY 1"""
