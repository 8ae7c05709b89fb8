"""Sketch-based jobs stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from lapse.plans import approx, churn, value
from lapse.sources.tables import Tables
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_two_percent(spark, folder):
    t = Tables.read(spark, data_dir(folder))
    exact = {r.order_month: r.active_people for r in value.monthly_active_people(t).collect()}
    est = {r.order_month: r.active_people_estimate
           for r in approx.approx_monthly_active_people(t).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.02 * exact[m] for m in exact)
    exact_states = {r.customer_state: r.total_customers for r in churn.churn_by_state(t).collect()}
    est_states = {r.customer_state: r.people_estimate
                  for r in approx.approx_people_per_state(t).collect()}
    assert set(est_states) == set(exact_states)
    assert all(abs(est_states[s] - n) <= 0.02 * n for s, n in exact_states.items())


def test_quartile_bounds_rank_within_tolerance(spark):
    t = Tables.read(spark, data_dir("sf0.01"))
    spends = sorted(float(r.total_spend) for r in churn.spend_per_person(t).collect()
                    if r.total_spend is not None)
    n = len(spends)
    bounds = approx.approx_spend_quartile_bounds(t).collect()
    assert [r.quantile for r in bounds] == [0.25, 0.5, 0.75]
    assert [r.spend for r in bounds] == sorted(r.spend for r in bounds)
    for r in bounds:
        target = math.ceil(r.quantile * n)
        ranks = [i + 1 for i, v in enumerate(spends) if v == pytest.approx(r.spend)]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
