"""Laws that tie the analyses together, on the dirty tables."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from lapse.functions import month_start
from lapse.operators.ranking import tiles
from lapse.plans import churn, cohorts, value
from lapse.sources.tables import Tables
from tests.conftest import data_dir
from tests.oracle import rows


def _t(spark):
    return Tables.read(spark, data_dir("odd"))


def test_cohort_laws(spark):
    t = _t(spark)
    ret = cohorts.cohort_retention(t).collect()
    assert all(r.pct_retained == 100.0 for r in ret if r.months_since == 0)
    total = churn.churn_rate_overall(t).first().total_customers
    assert sum(r.cohort_n for r in ret if r.months_since == 0) == total
    per_month = defaultdict(int)
    for r in ret:
        month = r.cohort_date.month - 1 + r.months_since + 12 * r.cohort_date.year
        per_month[(month // 12, month % 12 + 1)] += r.active_customers
    active = {(r.order_month.year, r.order_month.month): r.active_people
              for r in value.monthly_active_people(t).collect()}
    assert dict(per_month) == active


def test_revenue_and_horizon_laws(spark):
    t = _t(spark)
    cum = value.cumulative_revenue(t).collect()
    assert cum[-1].cumulative_revenue == sum(r.total_revenue for r in cum)
    change = value.monthly_revenue_change(t).collect()
    assert change[0].previous_month_revenue is None
    assert all(b.previous_month_revenue == a.total_revenue for a, b in zip(change, change[1:]))
    horizons = churn.churn_rate_by_horizon(t).collect()
    assert [r.horizon_days for r in horizons] == [90, 180, 270, 365]
    assert all(a.churned >= b.churned for a, b in zip(horizons, horizons[1:]))
    overall = churn.churn_rate_overall(t).first()
    h180 = horizons[1]
    assert (h180.total_customers, h180.churned, h180.churn_rate) == tuple(overall)


def test_results_do_not_depend_on_partition_count(spark):
    t = _t(spark)
    jobs = [value.frequency_segments, churn.churn_by_spend_tier, cohorts.cohort_retention]
    before = [rows(j(t).toPandas()) for j in jobs]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = [rows(j(_t(spark)).toPandas()) for j in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert before == after


@settings(max_examples=12, deadline=None)
@given(values=st.lists(st.integers(0, 4), min_size=0, max_size=60),
       k=st.integers(1, 6), parts=st.integers(1, 5))
def test_tiles_equal_ntile(spark, values, k, parts):
    df = spark.createDataFrame([(f"id{i:03d}", v) for i, v in enumerate(values)],
                               "id string, v int")
    order = [F.col("v").asc(), F.col("id").asc()]
    got = {r.id: r.t for r in tiles(df, order, k, "t", num_partitions=parts).collect()}
    ref = {r.id: r.t for r in df.select("id", F.ntile(k).over(Window.orderBy(*order))
                                        .alias("t")).collect()}
    assert got == ref


def test_month_start_is_midnight_of_first_day(spark):
    df = spark.createDataFrame([("2022-03-31 23:59:59",)], "s string").select(
        month_start(F.col("s").cast("timestamp_ntz")).alias("m"))
    m = df.first().m
    assert (m.year, m.month, m.day, m.hour, m.minute, m.second) == (2022, 3, 1, 0, 0, 0)
