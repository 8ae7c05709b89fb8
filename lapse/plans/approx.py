"""Approximate counts and quantiles for dashboards at scale.

Sketches merge partial states across partitions, so no global sort or exact distinct
set is ever built: HyperLogLog++ for distinct people, a Greenwald-Khanna summary for
spend quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.columns import month_start
from lapse.plans.churn import spend_per_person
from lapse.plans.purchases import PERSON, TS, purchases
from lapse.sources.tables import Tables

# Requested relative standard deviation of the distinct-count sketch. Spark sizes the
# sketch at 2^15 registers (about 26 KB per group) for it, a true deviation of about
# 0.57%, so a 2% error bound sits at three and a half deviations. Halving it again
# quadruples the per-group state for little gain.
DISTINCT_RSD = 0.0075
# Rank accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_monthly_active_people(t: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    rows = purchases(t, exact=False).withColumn("order_month", month_start(TS))
    return (rows.groupBy("order_month")
            .agg(F.approx_count_distinct(PERSON, rsd).cast("double")
                 .alias("active_people_estimate"))
            .orderBy("order_month"))


def approx_people_per_state(t: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (purchases(t, exact=False).groupBy("customer_state")
            .agg(F.approx_count_distinct(PERSON, rsd).cast("double").alias("people_estimate"))
            .orderBy("customer_state"))


def approx_spend_quartile_bounds(t: Tables, quantiles=(0.25, 0.5, 0.75),
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate cut points of lifetime spend per person, nulls excluded."""
    spend = spend_per_person(t).where(F.col("total_spend").isNotNull())
    bounds = spend.agg(F.percentile_approx(F.col("total_spend").cast("double"),
                                           list(quantiles), accuracy).alias("b"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"),
                         F.col("b").alias("spend"))
    return (bounds.select(F.explode(pairs).alias("p"))
            .select(F.col("p.quantile").alias("quantile"),
                    F.col("p.spend").cast("double").alias("spend")))
