"""The active customer base month by month: people won, won back and lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.columns import month_start, ratio_half_up
from lapse.plans.churn import CHURN_DAYS
from lapse.plans.purchases import (
    PERSON, PURCHASE_TABLES_SQL, TS, purchases, rate_sql, snapshot,
)
from lapse.sources.tables import Tables


def monthly_customer_movements(t: Tables, days: int = CHURN_DAYS) -> DataFrame:
    """One row per calendar month from the first purchase to the snapshot, without gaps.

    At the end of a month (the snapshot in the last one), people are active unless their latest
    purchase is more than ``days`` days old. Each purchase month of a person tells when they would
    be lost next and whether they bought before that, so people are never repeated per month.
    """
    snap = snapshot(t)
    bought = purchases(t, exact=False).groupBy(PERSON, month_start(TS).alias("month")).agg(
        F.max(TS).alias("last"))
    order = Window.partitionBy(PERSON).orderBy("month")
    # The first instant at which the purchase is too old; its month ends without the person.
    old = F.col("last") + F.make_dt_interval(F.lit(days)) + F.expr("interval 0.000001 second")
    lost = F.when(old <= snap, month_start(old))
    steps = bought.select("month", lost.alias("lost"), F.lead("month").over(order).alias("back"),
                          F.row_number().over(order).alias("n"))
    # Whoever buys again in the month of the loss or before it is not lost.
    gone = F.col("lost").isNotNull() & (F.col("back").isNull() | (F.col("back") > F.col("lost")))
    events = steps.select(F.explode(F.array(
        F.struct(F.when(F.col("n") == 1, F.col("month")).alias("month"),
                 F.lit("new_people").alias("event")),
        F.struct(F.when(gone, F.col("lost")).alias("month"), F.lit("churned").alias("event")),
        F.struct(F.when(gone, F.col("back")).alias("month"), F.lit("returned").alias("event"))
    )).alias("e")).select("e.*").where("month is not null")
    counts = events.groupBy("month").agg(*[F.count_if(F.col("event") == name).alias(name)
                                           for name in ("new_people", "returned", "churned")])
    span = counts.agg(F.min("month").alias("first")).where("first is not null")
    calendar = span.select(F.explode(F.sequence(
        F.to_date("first"), F.to_date(month_start(snap)), F.expr("interval 1 month"))).alias("d")
    ).select(F.col("d").cast("timestamp_ntz").alias("month"))
    # From here on there is one row per calendar month.
    so_far = Window.orderBy("month")
    every = calendar.join(counts, "month", "left").na.fill(0)
    active = every.withColumn("active", F.sum(
        F.col("new_people") + F.col("returned") - F.col("churned")).over(so_far))
    return active.select("month", "new_people", "returned", "churned", "active", ratio_half_up(
        "churned", F.lag("active").over(so_far)).alias("churn_rate")).orderBy("month")


# Reference SQL (DuckDB dialect): the state of every person at the end of every month.
MONTHLY_CUSTOMER_MOVEMENTS_SQL = f"""WITH {PURCHASE_TABLES_SQL},
months AS (
  SELECT m, least(m + INTERVAL 1 MONTH - INTERVAL 1 MICROSECOND, (SELECT s FROM snapshot)) AS e
  FROM (SELECT unnest(generate_series(date_trunc('month', (SELECT min(ts) FROM purchases)),
    (SELECT s FROM snapshot), INTERVAL 1 MONTH)) AS m)),
states AS (
  SELECT m, customer_unique_id, min(ts) >= m AS is_new, max(ts) >= e - INTERVAL 180 DAY AS is_active
  FROM months JOIN purchases ON ts <= e GROUP BY m, e, customer_unique_id),
moves AS (
  SELECT *, lag(is_active) OVER (PARTITION BY customer_unique_id ORDER BY m) AS was_active
  FROM states),
totals AS (
  SELECT m, count(*) FILTER (is_new) AS new_people,
    count(*) FILTER (NOT was_active AND is_active) AS returned,
    count(*) FILTER (was_active AND NOT is_active) AS churned,
    count(*) FILTER (is_active) AS active FROM moves GROUP BY m)
SELECT CAST(m AS TIMESTAMP) AS month, new_people, returned, churned, active,
  {rate_sql('churned', 'lag(active) OVER (ORDER BY m)')} AS churn_rate FROM totals"""
