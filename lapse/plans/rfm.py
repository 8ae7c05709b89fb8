"""Recency / frequency / monetary scoring and named segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions.columns import ratio_half_up, whole_seconds
from lapse.operators.ranking import tiles
from lapse.plans.purchases import (
    PERSON, PURCHASE_TABLES_SQL, TS, purchases_with_items, rate_sql, snapshot,
)
from lapse.sources.tables import Tables

CHURN_SECONDS = 180 * 86400


def segment_of(r: Column, f: Column) -> Column:
    """Segment name from recency and frequency scores; the first matching rule wins."""
    return (F.when((r >= 4) & (f >= 4), "champions")
            .when(r >= 4, "recent")
            .when((r <= 2) & (f >= 3), "at-risk")
            .when(r <= 2, "lost")
            .otherwise("regular"))


def rfm_values(t: Tables) -> DataFrame:
    """Per person, over purchases with items: recency_seconds, frequency, monetary."""
    per_order = (purchases_with_items(t).groupBy(PERSON, "order_id")
                 .agg(F.max(TS).alias("last"), F.sum("spend").alias("spend")))
    per_person = per_order.groupBy(PERSON).agg(
        F.max("last").alias("last"), F.count(F.lit(1)).alias("frequency"),
        F.sum("spend").cast("decimal(21,2)").alias("monetary"))
    return per_person.select(PERSON, whole_seconds("last", snapshot(t)).alias("recency_seconds"),
                             "frequency", "monetary")


def rfm_segments(t: Tables, quantiles: int = 5) -> DataFrame:
    """Quintile scores (5 best) and segment per person.

    Each score is an exact equal-count tile (ties broken by person id) computed with
    the distributed ranking, never a single-partition window.
    """
    person = F.col(PERSON).asc()
    scored = tiles(rfm_values(t), [F.col("recency_seconds").desc_nulls_last(), person],
                   quantiles, "r_score")
    scored = tiles(scored, [F.col("frequency").asc_nulls_last(), person], quantiles, "f_score")
    scored = tiles(scored, [F.col("monetary").asc_nulls_last(), person], quantiles, "m_score")
    return (scored.withColumn("segment", segment_of(F.col("r_score"), F.col("f_score")))
            .select(PERSON, "recency_seconds", "frequency", "monetary",
                    "r_score", "f_score", "m_score", "segment"))


def rfm_segment_summary(t: Tables) -> DataFrame:
    """Size, churned people, total value and mean frequency of each segment."""
    agg = rfm_segments(t).groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("recency_seconds") > CHURN_SECONDS).alias("churned"),
        F.sum("monetary").alias("total_monetary"),
        F.sum("frequency").alias("_freq"))
    return (agg.withColumn("avg_frequency", ratio_half_up("_freq", "customers", 2, scale=1))
            .drop("_freq").orderBy("segment"))


# Reference SQL (DuckDB dialect).
RFM_SEGMENTS_SQL = f"""WITH {PURCHASE_TABLES_SQL},
v AS (
  SELECT customer_unique_id,
    CAST(epoch((SELECT s FROM snapshot)) - epoch(max(ts)) AS BIGINT) AS recency_seconds,
    count(DISTINCT order_id) AS frequency, sum(spend) AS monetary
  FROM purchases_with_items GROUP BY 1),
s AS (
  SELECT *,
    CAST(ntile(5) OVER (ORDER BY recency_seconds DESC NULLS LAST, customer_unique_id) AS INTEGER)
      AS r_score,
    CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS LAST, customer_unique_id) AS INTEGER)
      AS f_score,
    CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS LAST, customer_unique_id) AS INTEGER)
      AS m_score
  FROM v)
SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'champions'
               WHEN r_score >= 4 THEN 'recent'
               WHEN r_score <= 2 AND f_score >= 3 THEN 'at-risk'
               WHEN r_score <= 2 THEN 'lost' ELSE 'regular' END AS segment
FROM s"""
RFM_SEGMENT_SUMMARY_SQL = f"""SELECT segment, count(*) AS customers,
  count(*) FILTER (WHERE recency_seconds > {CHURN_SECONDS}) AS churned,
  sum(monetary) AS total_monetary,
  {rate_sql('sum(frequency)', 'count(*)', 2, 1)} AS avg_frequency
FROM ({RFM_SEGMENTS_SQL}) GROUP BY segment"""
