"""Churn labels and churn rates.

A person is *churned* when their last purchase is strictly earlier than the snapshot
minus ``days`` 24-hour days; a purchase exactly on the cutoff is active. Rates are
``100 * churned / total`` rounded half up to two places.

Several breakdowns label a person once per group (state, payment type): a person who
bought in two states is judged separately in each, so totals can exceed the number of
people.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions.columns import cutoff, month_start, ratio_half_up
from lapse.operators.ranking import tiles
from lapse.plans.purchases import (
    PERSON, PURCHASE_TABLES_SQL, TS, purchases, purchases_with_items, rate_sql, snapshot,
)
from lapse.sources.tables import Tables

CHURN_DAYS = 180


def churned_flag(last_order: Column, snap: Column, days: int = CHURN_DAYS) -> Column:
    return (last_order < cutoff(snap, days)).cast("int")


def rate_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``total_customers, churned, churn_rate`` per ``keys`` over labelled rows."""
    grouped = df.groupBy(*keys) if keys else df
    agg = grouped.agg(F.count(F.lit(1)).alias("total_customers"),
                      F.coalesce(F.sum("is_churned"), F.lit(0)).cast("long").alias("churned"))
    return agg.withColumn("churn_rate", ratio_half_up("churned", "total_customers"))


def churn_labels(t: Tables, by: Sequence[str] = (), days: int = CHURN_DAYS) -> DataFrame:
    """One row per person (and ``by`` group): first and last purchase, churn flag.

    Repeated rows cannot change minima and maxima, so no de-duplication is done. The
    per-person aggregate is partial on the map side, so a wholesale account with a
    large share of all orders is pre-aggregated before the shuffle.
    """
    labels = (purchases(t, exact=False)
              .groupBy(PERSON, *by)
              .agg(F.min(TS).alias("first_order"), F.max(TS).alias("last_order")))
    return labels.withColumn("is_churned", churned_flag(F.col("last_order"), snapshot(t), days))


def churn_rate_overall(t: Tables, days: int = CHURN_DAYS) -> DataFrame:
    return rate_columns(churn_labels(t, days=days), [])


def churn_by_state(t: Tables, days: int = CHURN_DAYS) -> DataFrame:
    """Rates per stored ``customer_state``, one label per (person, state)."""
    return (rate_columns(churn_labels(t, ["customer_state"], days), ["customer_state"])
            .orderBy(F.desc("churn_rate"), F.asc_nulls_first("customer_state")))


def churn_by_first_order_month(t: Tables, days: int = CHURN_DAYS) -> DataFrame:
    """Rates per calendar month of first purchase, labels per (person, state)."""
    labels = churn_labels(t, ["customer_state"], days).withColumn(
        "cohort_month", month_start("first_order"))
    return rate_columns(labels, ["cohort_month"]).orderBy("cohort_month")


def churn_by_payment_type(t: Tables, days: int = CHURN_DAYS) -> DataFrame:
    """Rates per payment type, one label per (person, type) from the latest order paid so.

    Payments are reduced to distinct (order, type) pairs before the join, so an order
    paid in many installments of one type joins once.
    """
    paid = t.payments.select("order_id", "payment_type").distinct()
    labels = (purchases(t, exact=False).join(paid, "order_id")
              .groupBy(PERSON, "payment_type").agg(F.max(TS).alias("last_order"))
              .withColumn("is_churned", churned_flag(F.col("last_order"), snapshot(t), days)))
    return (rate_columns(labels, ["payment_type"])
            .orderBy(F.desc("churn_rate"), F.asc_nulls_first("payment_type")))


def spend_per_person(t: Tables) -> DataFrame:
    """``customer_unique_id, total_spend, last_order`` over purchases that have items."""
    return (purchases_with_items(t).groupBy(PERSON)
            .agg(F.sum("spend").cast("decimal(21,2)").alias("total_spend"),
                 F.max(TS).alias("last_order")))


def churn_by_spend_tier(t: Tables, tiers: int = 4, days: int = CHURN_DAYS) -> DataFrame:
    """Rates per lifetime-spend tier, tier 1 the lowest; tiers are equal-count (NTILE)."""
    people = spend_per_person(t).withColumn(
        "is_churned", churned_flag(F.col("last_order"), snapshot(t), days))
    tiered = tiles(people, [F.col("total_spend").asc_nulls_last(), F.col(PERSON).asc()],
                   tiers, "spend_tier")
    return rate_columns(tiered, ["spend_tier"]).orderBy("spend_tier")


def churn_rate_by_horizon(t: Tables, horizons: Sequence[int] = (90, 180, 270, 365)
                          ) -> DataFrame:
    """Overall churn rate at several inactivity thresholds, in one pass over the labels."""
    last = purchases(t, exact=False).groupBy(PERSON).agg(F.max(TS).alias("last_order"))
    snap = snapshot(t)
    agg = last.agg(F.count(F.lit(1)).alias("total_customers"),
                   *[F.count_if(F.col("last_order") < cutoff(snap, h)).alias(f"c{h}")
                     for h in horizons])
    rows = F.explode(F.array(*[
        F.struct(F.lit(h).cast("int").alias("horizon_days"), F.col(f"c{h}").alias("churned"))
        for h in horizons]))
    out = agg.select("total_customers", rows.alias("r")).select(
        "r.horizon_days", "total_customers", F.col("r.churned").cast("long").alias("churned"))
    return out.withColumn("churn_rate", ratio_half_up("churned", "total_customers")) \
              .orderBy("horizon_days")


def _labels_sql(keys: str) -> str:
    return f"""
labels AS (
  SELECT customer_unique_id, {keys} min(ts) AS first_order, max(ts) AS last_order,
         CASE WHEN max(ts) < (SELECT s FROM snapshot) - INTERVAL 180 DAY THEN 1 ELSE 0 END
           AS is_churned
  FROM purchases GROUP BY ALL)"""


def _rates_sql(keys: str) -> str:
    return (f"{keys} count(*) AS total_customers, "
            f"CAST(coalesce(sum(is_churned), 0) AS BIGINT) AS churned, "
            f"{rate_sql('coalesce(sum(is_churned), 0)', 'count(*)')} AS churn_rate")


# Reference SQL for the analyses above (DuckDB dialect).
CHURN_LABELS_SQL = f"WITH {PURCHASE_TABLES_SQL}, {_labels_sql('')} SELECT * FROM labels"
CHURN_RATE_OVERALL_SQL = (f"WITH {PURCHASE_TABLES_SQL}, {_labels_sql('')} "
                          f"SELECT {_rates_sql('')} FROM labels")
CHURN_BY_STATE_SQL = (f"WITH {PURCHASE_TABLES_SQL}, {_labels_sql('customer_state,')} "
                      f"SELECT {_rates_sql('customer_state,')} FROM labels GROUP BY customer_state")
CHURN_BY_FIRST_ORDER_MONTH_SQL = (
    f"WITH {PURCHASE_TABLES_SQL}, {_labels_sql('customer_state,')} "
    f"SELECT CAST(date_trunc('month', first_order) AS TIMESTAMP) AS cohort_month, "
    f"{_rates_sql('')} FROM labels GROUP BY 1")
CHURN_BY_PAYMENT_TYPE_SQL = f"""WITH {PURCHASE_TABLES_SQL},
labels AS (
  SELECT customer_unique_id, payment_type,
         CASE WHEN max(ts) < (SELECT s FROM snapshot) - INTERVAL 180 DAY THEN 1 ELSE 0 END
           AS is_churned
  FROM purchases JOIN (SELECT DISTINCT order_id, payment_type FROM order_payments)
    USING (order_id)
  GROUP BY ALL)
SELECT {_rates_sql('payment_type,')} FROM labels GROUP BY payment_type"""
CHURN_BY_SPEND_TIER_SQL = f"""WITH {PURCHASE_TABLES_SQL},
people AS (
  SELECT customer_unique_id, sum(spend) AS total_spend,
         CASE WHEN max(ts) < (SELECT s FROM snapshot) - INTERVAL 180 DAY THEN 1 ELSE 0 END
           AS is_churned
  FROM purchases_with_items GROUP BY customer_unique_id),
tiered AS (
  SELECT *, CAST(ntile(4) OVER (ORDER BY total_spend ASC NULLS LAST, customer_unique_id)
                 AS INTEGER) AS spend_tier FROM people)
SELECT spend_tier, {_rates_sql('')} FROM tiered GROUP BY spend_tier"""
CHURN_RATE_BY_HORIZON_SQL = f"""WITH {PURCHASE_TABLES_SQL},
last AS (SELECT customer_unique_id, max(ts) AS last_order FROM purchases GROUP BY 1),
h AS (SELECT CAST(unnest([90, 180, 270, 365]) AS INTEGER) AS horizon_days),
counts AS (
  SELECT horizon_days, (SELECT count(*) FROM last) AS total_customers,
         (SELECT count(*) FROM last
          WHERE last_order < (SELECT s FROM snapshot) - to_days(horizon_days)) AS churned
  FROM h)
SELECT horizon_days, total_customers, churned,
       {rate_sql('churned', 'total_customers')} AS churn_rate FROM counts"""
