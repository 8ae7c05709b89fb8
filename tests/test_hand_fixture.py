"""Analyses over the hand-made orders give the hand-worked answers."""

from __future__ import annotations

from datetime import datetime

import pytest

from lapse.plans import churn, cohorts, features, profile, rfm, value
from tests.hand_fixture import hand_tables


@pytest.fixture(scope="module")
def t(spark):
    return hand_tables(spark)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_snapshot_and_overall_rate(t):
    row = churn.churn_rate_overall(t).first()
    assert (row.total_customers, row.churned, row.churn_rate) == (6, 3, 50.0)
    labels = {r.customer_unique_id: r.is_churned for r in churn.churn_labels(t).collect()}
    assert labels == {"u1": 0, "u2": 0, "u3": 1, "u5": 0, "u6": 1, "u7": 1}


def test_repeat_rate(t):
    row = profile.repeat_purchase_rate(t).first()
    assert (row.total_customers, row.repeating_customers, row.repeat_pct) == (6, 3, 50.0)


def test_rates_per_state_month_and_payment(t):
    assert _rows(churn.churn_by_state(t), "customer_state", "total_customers", "churned",
                 "churn_rate") == [("MG", 2, 2, 100.0), ("RJ", 2, 0, 0.0), ("SP", 3, 2, 66.67)]
    months = _rows(churn.churn_by_first_order_month(t), "cohort_month", "total_customers",
                   "churned", "churn_rate")
    assert [(m.month, n, c, r) for m, n, c, r in months] == [
        (1, 3, 2, 66.67), (2, 1, 1, 100.0), (4, 2, 1, 50.0), (8, 1, 0, 0.0)]
    assert _rows(churn.churn_by_payment_type(t), "payment_type", "total_customers", "churned",
                 "churn_rate") == [("boleto", 2, 1, 50.0), ("credit_card", 3, 1, 33.33),
                                   ("debit_card", 1, 1, 100.0), ("voucher", 2, 2, 100.0)]


def test_spend_tiers_use_purchases_with_items(t):
    assert _rows(churn.churn_by_spend_tier(t), "spend_tier", "total_customers", "churned",
                 "churn_rate") == [(1, 2, 1, 50.0), (2, 1, 1, 100.0), (3, 1, 1, 100.0),
                                   (4, 1, 0, 0.0)]


def test_value_and_revenue(t):
    top = [(r.rank, r.customer_unique_id, float(r.total_spend))
           for r in value.top_customers_by_value(t).collect()]
    assert top == [(1, "u1", 220.0), (2, "u5", 66.0), (3, "u2", 44.0), (4, "u3", 44.0),
                   (5, "u6", 22.0)]
    change = [(r.order_month.month, float(r.total_revenue),
               None if r.mom_change is None else float(r.mom_change))
              for r in value.monthly_revenue_change(t).collect()]
    assert change == [(1, 253.0, None), (2, 22.0, -231.0), (4, 88.0, 66.0), (8, 33.0, -55.0)]
    assert [float(r.cumulative_revenue) for r in value.cumulative_revenue(t).collect()] == [
        253.0, 275.0, 363.0, 396.0]


def test_frequency_segments_members(t):
    segs = _rows(value.frequency_segments(t), "frequency_segment", "customers", "min_orders",
                 "max_orders", "avg_orders")
    assert segs == [(1, 2, 1, 1, 1.0), (2, 1, 1, 1, 1.0), (3, 1, 2, 2, 2.0), (4, 1, 2, 2, 2.0),
                    (5, 1, 3, 3, 3.0)]


def test_order_sequence_breaks_equal_times_by_id(t):
    seq = _rows(value.order_sequence(t).where("customer_unique_id = 'u6'"),
                "order_id", "order_seq")
    assert seq == [("o09", 1), ("o10", 2)]


def test_cohort_retention_counts_calendar_months(t):
    got = _rows(cohorts.cohort_retention(t), "cohort_date", "months_since",
                "active_customers", "cohort_n", "pct_retained")
    jan = [(m, a, n, p) for d, m, a, n, p in got if d == datetime(2018, 1, 1)]
    assert jan == [(0, 3, 3, 100.0), (1, 1, 3, 33.33), (7, 1, 3, 33.33), (8, 1, 3, 33.33)]
    assert {d.month for d, *_ in got} == {1, 2, 4}
    labels = {r.customer_unique_id: r.cohort_month for r in cohorts.cohort_assignment(t).collect()}
    assert labels["u1"] == "January   2018" and labels["u2"] == "April     2018"


def test_features_and_rfm(t):
    f = {r.customer_unique_id: r for r in features.customer_features(t).collect()}
    assert set(f) == {"u1", "u2", "u3", "u5", "u6"}
    expect = {"u1": (3, 220.0, 190, 68, 0), "u2": (1, 44.0, 0, 180, 0),
              "u3": (1, 44.0, 0, 180, 1), "u5": (1, 66.0, 0, 275, 1), "u6": (2, 22.0, 0, 280, 1)}
    for person, (n, spend, tenure, recency, churned) in expect.items():
        r = f[person]
        assert (r.order_count, float(r.total_spend), r.tenure, r.recency, r.is_churned) == (
            n, spend, tenure, recency, churned)
    assert f["u1"].avg_review_score == pytest.approx(10 / 3)
    assert f["u5"].avg_review_score == 4.5 and f["u6"].avg_review_score is None
    rows = features.model_input(features.customer_features(t)).collect()
    u6 = [r for r in rows if r.customer_unique_id == "u6"][0]
    assert u6.has_review == 0 and u6.avg_review_score == pytest.approx(47 / 12)
    seg = {r.customer_unique_id: (r.r_score, r.f_score, r.m_score, r.segment)
           for r in rfm.rfm_segments(t).collect()}
    assert seg == {"u1": (5, 5, 5, "champions"), "u2": (4, 1, 2, "recent"),
                   "u3": (3, 2, 3, "regular"), "u5": (2, 3, 4, "at-risk"),
                   "u6": (1, 4, 1, "at-risk")}


def test_lost_segment_rule(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1, 1), (2, 5), (3, 3)], "r int, f int")
    names = [r.s for r in df.select(rfm.segment_of(F.col("r"), F.col("f")).alias("s"))
             .orderBy("r").collect()]
    assert names == ["lost", "at-risk", "regular"]


def test_retention_matrix_shapes(t):
    retention = cohorts.cohort_retention(t)
    matrix = {r.cohort_date.month: r.retained for r in cohorts.retention_matrix(retention).collect()}
    assert len(matrix[1]) == 8 and matrix[1][0] == 33.33 and matrix[1][1] is None
    assert matrix[2] == [None] * 8 and matrix[4] == [None] * 8
    short = {r.cohort_date.month: r.retained
             for r in cohorts.retention_matrix(retention, max_months=2).collect()}
    assert short[1] == [33.33, None] and short[2] == [None, None]
    wide = cohorts.retention_wide(retention).collect()
    assert [r.cohort_date.month for r in wide] == [1, 2, 4]
    assert wide[0].m1 == 33.33 and wide[0].m7 == 33.33 and wide[1].m1 is None
