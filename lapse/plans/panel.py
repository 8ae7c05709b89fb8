"""Monthly history of what was known about each person, for training without leakage.

A row says what could be known about a person at the start of a month, and whether they then
stayed away. What happens later changes nothing in it but that outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.columns import cutoff, month_start, whole_days
from lapse.plans.purchases import (
    PERSON, PURCHASE_TABLES_SQL, TS, order_spend, purchases, snapshot,
)
from lapse.sources.tables import Tables

#: What is known at a snapshot.
KNOWN = ("order_count", "total_spend", "tenure", "days_since_last", "avg_review_score")
LAPSED = "lapsed"

_EVENT = ("struct<month:date,orders:long,spend:decimal(21,2),score:long,scores:long,"
          "first:timestamp_ntz,last:timestamp_ntz>")


def churn_training_panel(t: Tables, days: int = 180) -> DataFrame:
    """One row per first of a month and person with an earlier purchase.

    Snapshots are those whose outcome is known: ``days`` days later, the data has not ended.

    Each purchase, order and review counts from the first snapshot after it. A person's events
    are first added up per month, so even the largest buyer has few rows, then summed over the
    months before, and each row is repeated for the snapshots until the next one.
    """
    snap = snapshot(t)
    last_snapshot = F.to_date(month_start(cutoff(snap, days)))

    def month(ts):
        return F.to_date(month_start(ts))

    reviews = (t.reviews.distinct().where("review_score is not null")
               .groupBy("order_id", month("review_answer_timestamp").alias("month"))
               .agg(F.sum("review_score").alias("score"), F.count("*").alias("scores"))
               .where("month is not null")
               .groupBy("order_id").agg(F.collect_list(F.struct("month", "score", "scores"))
                                        .alias("reviews")))
    # An order has one purchase time, or a few if it was sent again with another one.
    orders = (purchases(t).select(PERSON, "order_id", TS).groupBy(PERSON, "order_id")
              .agg(F.collect_set(TS).alias("times"))
              .join(order_spend(t), "order_id", "left").join(reviews, "order_id", "left")
              .withColumn("since", month(F.array_min("times"))))

    def event(at, orders=0, spend=0, score=0, scores=0, ts=None):
        parts = [F.lit(x) if isinstance(x, int) else x for x in (orders, spend, score, scores)]
        return F.struct(at, *parts, F.lit(ts) if ts is None else ts,
                        F.lit(ts) if ts is None else ts).cast(_EVENT)

    events = orders.select(PERSON, F.explode(F.concat(
        F.array(event(F.col("since"), orders=1, spend=F.coalesce("spend", F.lit(0)))),
        F.transform("times", lambda ts: event(month(ts), ts=ts)),
        F.coalesce(F.transform("reviews", lambda r: event(
            F.greatest(r["month"], F.col("since")), score=r["score"], scores=r["scores"])),
            F.array().cast(f"array<{_EVENT}>")))).alias("e")).select(PERSON, "e.*")
    monthly = events.groupBy(PERSON, "month").agg(
        *[F.sum(c).alias(c) for c in ("orders", "spend", "score", "scores")],
        F.min("first").alias("first"), F.max("last").alias("last"))

    by_month = Window.partitionBy(PERSON).orderBy("month")
    before = by_month.rowsBetween(Window.unboundedPreceding, 0)
    after = by_month.rowsBetween(1, Window.unboundedFollowing)
    known = monthly.select(
        PERSON, F.add_months("month", 1).alias("since"),
        F.lead("month").over(by_month).alias("until"),
        *[F.sum(c).over(before).alias(c) for c in ("orders", "spend", "score", "scores")],
        F.min("first").over(before).alias("first"), F.max("last").over(before).alias("last"),
        F.min("first").over(after).alias("next"))
    until = F.least(F.coalesce("until", last_snapshot), last_snapshot)
    panel = known.where(F.col("since") <= until).withColumn("snapshot", F.explode(F.sequence(
        "since", until, F.expr("interval 1 month")))).withColumn(
        "snapshot", F.col("snapshot").cast("timestamp_ntz"))
    stayed_away = F.col("next").isNull() | (cutoff(F.col("next"), days) >= F.col("snapshot"))
    return panel.select(
        "snapshot", PERSON, F.col("orders").alias("order_count"),
        F.col("spend").cast("decimal(21,2)").alias("total_spend"),
        whole_days("first", "last").alias("tenure"),
        whole_days("last", "snapshot").alias("days_since_last"),
        F.when(F.col("scores") > 0, F.col("score") / F.col("scores")).alias("avg_review_score"),
        stayed_away.cast("int").alias(LAPSED))


# Reference SQL (DuckDB dialect): every snapshot computed on its own.
CHURN_TRAINING_PANEL_SQL = f"""WITH {PURCHASE_TABLES_SQL},
months AS (
  SELECT unnest(generate_series(date_trunc('month', (SELECT min(ts) FROM purchases)),
    (SELECT s FROM snapshot) - INTERVAL 180 DAY, INTERVAL 1 MONTH)) AS m),
known AS (
  SELECT m, customer_unique_id, order_id, min(ts) AS first, max(ts) AS last
  FROM months JOIN purchases ON ts < m GROUP BY ALL),
spend AS (
  SELECT m, customer_unique_id, count(*) AS order_count, sum(coalesce(spend, 0)) AS total_spend,
    min(first) AS first, max(last) AS last
  FROM known LEFT JOIN order_spend USING (order_id) GROUP BY ALL),
scores AS (
  SELECT m, customer_unique_id, avg(review_score) AS avg_review_score
  FROM known JOIN (SELECT DISTINCT * FROM order_reviews) USING (order_id)
  WHERE review_answer_timestamp < m GROUP BY ALL)
SELECT CAST(m AS TIMESTAMP) AS snapshot, customer_unique_id, order_count,
  CAST(total_spend AS DECIMAL(21,2)) AS total_spend,
  CAST(floor((epoch(last) - epoch(first)) / 86400) AS BIGINT) AS tenure,
  CAST(floor((epoch(m) - epoch(last)) / 86400) AS BIGINT) AS days_since_last, avg_review_score,
  CASE WHEN EXISTS (SELECT 1 FROM purchases p WHERE p.customer_unique_id = s.customer_unique_id
    AND ts >= m AND ts < m + INTERVAL 180 DAY) THEN 0 ELSE 1 END AS lapsed
FROM spend s LEFT JOIN scores USING (m, customer_unique_id)"""
