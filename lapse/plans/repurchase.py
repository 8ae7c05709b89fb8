"""When people buy again: survival without a second purchase, and gaps between orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.columns import elapsed_seconds, whole_days
from lapse.operators.medians import exact_medians
from lapse.operators.ranking import materialize
from lapse.plans.churn import CHURN_DAYS
from lapse.plans.purchases import PERSON, PURCHASE_TABLES_SQL, TS, purchases, snapshot
from lapse.plans.value import order_sequence
from lapse.sources.tables import Tables

_DAY = 86_400


def repurchase_survival(t: Tables) -> DataFrame:
    """Share of buyers still without a second purchase, by days since their first.

    The Kaplan-Meier estimate: people who have not returned count only as long as they
    were observed, up to the snapshot. One row per number of days at which someone
    returned. People are first reduced to one row per number of days, so the windows run
    over a table bounded by the calendar.
    """
    bought = purchases(t, exact=False).select(PERSON, F.col(TS).alias("ts"))
    first = bought.groupBy(PERSON).agg(F.min("ts").alias("first"))
    again = bought.join(first, PERSON).where("ts > first").groupBy(PERSON).agg(
        F.min("ts").alias("again"))
    days = whole_days("first", F.coalesce("again", snapshot(t)))
    observed = first.join(again, PERSON, "left").groupBy(days.alias("days")).agg(
        F.count("*").alias("people"), F.count("again").alias("returned"))
    longer = Window.orderBy(F.desc("days"))
    at_risk = observed.withColumn("at_risk", F.sum("people").over(longer))
    stayed_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "returned", stayed_away.alias("survival")).where(
        "returned > 0").orderBy("days")


def inter_order_gaps(t: Tables, days: int = CHURN_DAYS) -> DataFrame:
    """One row on the time between consecutive orders of the same person.

    A gap longer than the inactivity rule is a return of someone already called churned.
    """
    orders = order_sequence(t)
    before = orders.select(PERSON, (F.col("order_seq") + 1).alias("order_seq"),
                           F.col(TS).alias("before"))
    gaps = materialize(orders.join(before, [PERSON, "order_seq"]).select(
        PERSON, elapsed_seconds("before", TS).alias("seconds")), "gaps")
    people = gaps.groupBy(PERSON).agg(F.count("*").alias("n"))
    median = exact_medians(gaps, "seconds").select("median").scalar()
    return gaps.agg(
        people.select(F.count("*")).scalar().alias("repeating_customers"),
        F.count("*").alias("gaps"), (median / _DAY).alias("median_gap_days"),
        F.count(F.when(F.col("seconds") > days * _DAY, 1)).alias(f"gaps_over_{days}"))


# Reference SQL (DuckDB dialect).
REPURCHASE_SURVIVAL_SQL = f"""WITH {PURCHASE_TABLES_SQL},
firsts AS (SELECT customer_unique_id, min(ts) AS first FROM purchases GROUP BY 1),
seen AS (
  SELECT customer_unique_id, any_value(first) AS first, min(ts) FILTER (ts > first) AS again
  FROM purchases JOIN firsts USING (customer_unique_id) GROUP BY 1),
people AS (
  SELECT again, CAST(floor((epoch(coalesce(again, (SELECT s FROM snapshot))) - epoch(first))
    / 86400) AS BIGINT) AS days
  FROM seen),
steps AS (
  SELECT days, (SELECT count(*) FROM people q WHERE q.days >= p.days) AS at_risk,
    count(again) AS returned
  FROM people p GROUP BY days HAVING count(again) > 0)
SELECT days, at_risk, returned,
  product(1 - returned / at_risk) OVER (ORDER BY days) AS survival
FROM steps"""
INTER_ORDER_GAPS_SQL = f"""WITH {PURCHASE_TABLES_SQL},
gaps AS (
  SELECT customer_unique_id, epoch(ts) - epoch(lag(ts) OVER (
    PARTITION BY customer_unique_id ORDER BY ts, order_id)) AS seconds
  FROM purchases)
SELECT count(DISTINCT customer_unique_id) AS repeating_customers, count(*) AS gaps,
  median(seconds) / 86400 AS median_gap_days,
  count(*) FILTER (seconds > 180 * 86400) AS gaps_over_180
FROM gaps WHERE seconds IS NOT NULL"""
