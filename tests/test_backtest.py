"""The training panel without leakage, and the backtest against a separate fit per month."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import functions as F

from lapse.plans.backtest import walk_forward_backtest
from lapse.plans.panel import KNOWN, churn_training_panel
from lapse.sources.tables import Tables
from tests.conftest import data_dir


def test_later_rows_change_only_outcomes(spark):
    t = Tables.read(spark, data_dir("odd"))
    cut = F.lit("2022-06-01").cast("timestamp_ntz")
    early = Tables.of(
        spark, customers=t.customers, order_items=t.items,
        # The latest order stays, so both panels have the same snapshots.
        shop_orders=t.orders.where((F.col("order_purchase_timestamp") < cut)
                                   | (F.col("order_status") == "canceled")),
        order_reviews=t.reviews.where(F.col("review_answer_timestamp") < cut))
    whole, cut_off = (churn_training_panel(x).where(F.col("snapshot") <= cut).drop("lapsed")
                      for x in (t, early))
    assert whole.count() > 1000
    assert whole.exceptAll(cut_off).count() == 0 and cut_off.exceptAll(whole).count() == 0


def fitted_alone(train, test):
    """Scores of the test rows by gradient steps of one model's own Newton iteration."""
    median = np.nanmedian([row[4] for row in train]) if train else 0

    def inputs(rows):
        x = np.array([row[:5] for row in rows], float)
        has = ~np.isnan(x[:, 4])
        x[~has, 4] = median
        return np.column_stack((x, has))

    x, y = inputs(train), np.array([row[5] for row in train])
    mean, dev = x.mean(axis=0), x.std(axis=0)
    dev[dev == 0] = 1
    z = np.column_stack((np.ones(len(y)), (x - mean) / dev))
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))
    w, penalty = np.zeros(z.shape[1]), np.diag([0] + [1] * (z.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.lstsq((z.T * (weight * p * (1 - p))) @ z + penalty,
                             z.T @ (weight * (p - y)) + penalty @ w, rcond=None)[0]
    return np.column_stack((np.ones(len(test)), (inputs(test) - mean) / dev)) @ w


def test_each_month_equals_its_own_fit(spark):
    panel = churn_training_panel(Tables.read(spark, data_dir("sf0.001")))
    rows = {}
    for row in panel.collect():
        known = [float("nan") if row[c] is None else float(row[c]) for c in KNOWN]
        rows.setdefault(row.snapshot, []).append((*known, row.lapsed))
    got = {row.snapshot: row for row in walk_forward_backtest(panel).collect()}
    compared = 0
    for m, test in rows.items():
        train = [row for n in rows if n + timedelta(days=180) <= m for row in rows[n]]
        assert (m in got) == bool(train)
        if not train:
            continue
        y = np.array([row[5] for row in test])
        assert (got[m].train_rows, got[m].test_rows, got[m].lapsed) == (
            len(train), len(test), y.sum())
        if 0 < y.sum() < len(y) and 0 < sum(row[5] for row in train) < len(train):
            score = fitted_alone(train, test).round(9)
            above = (score[y == 1][:, None] > score[y == 0]).mean()
            ties = (score[y == 1][:, None] == score[y == 0]).mean()
            assert abs(got[m].roc_auc - above - ties / 2) < 0.002
            compared += 1
        else:
            assert got[m].roc_auc is None
    assert compared > 5
    assert walk_forward_backtest(panel.where("snapshot < '2021-06-01'")).count() == 0
