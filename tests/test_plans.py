"""Physical plans: filters reach the scan, no Python in the hot path, layouts skip work."""

from __future__ import annotations

import pytest

from lapse import jobs
from lapse.plans import churn, cohorts, features, profile, rfm, value
from lapse.sources.tables import Tables
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    churn.churn_labels, churn.churn_by_payment_type, value.monthly_revenue_change,
    cohorts.cohort_retention, features.customer_features, profile.repeat_purchase_rate,
])
def test_no_python_and_status_pushed_down(spark, build):
    t = Tables.read(spark, data_dir("sf0.001"))
    plan = _plan(build(t))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)" in plan


def test_ranked_jobs_stay_on_the_jvm(spark):
    t = Tables.read(spark, data_dir("sf0.001"))
    for df in (rfm.rfm_segments(t), value.order_sequence(t)):
        assert not any(node in _plan(df) for node in PYTHON_NODES)


def test_layouts(spark):
    folder = data_dir("sf0.001")
    vouchers = _plan(jobs.partitioned_layout(spark, folder))
    assert "PartitionFilters: [isnotnull(payment_type" in vouchers and "= voucher)" in vouchers
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = _plan(jobs.bucketed_layout(spark, folder))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in joined and "Exchange" not in joined


def test_command_line_lists_and_runs_jobs(spark, tmp_path):
    from lapse.__main__ import available, main
    assert {"churn_by_state", "load_dataset", "rfm_segments"} <= set(available())
    out = str(tmp_path / "out")
    assert main(["churn_rate_overall", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["total_customers", "churned", "churn_rate"]
