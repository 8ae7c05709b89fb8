"""One person holding a third of all orders: results stay exact.

The data set is made up for the test: 1,200 orders, 400 of them (plus exact repeats)
by one wholesale person, the rest spread over 400 people.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from lapse.plans import churn, cohorts, features, profile, rfm, value
from lapse.sources.schemas import RAW
from lapse.sources.tables import Tables
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    rng = random.Random(11)
    folder = str(tmp_path_factory.mktemp("skewed"))
    start = datetime(2021, 3, 1)
    orders, customers, items, reviews = [], [], [], []
    for i in range(1200):
        oid, cid = f"o{i:05d}", f"c{i:05d}"
        person = "whale" if i % 3 == 0 else f"p{rng.randrange(400):04d}"
        when = start + timedelta(seconds=rng.randrange(0, 900 * 86400))
        status = "delivered" if rng.random() < 0.9 else "canceled"
        orders.append((oid, cid, status, when, None, None, None, None))
        customers.append((cid, person, 1000, "city", rng.choice(["SP", "RJ", "MG"])))
        for n in range(1, rng.randrange(1, 4)):
            items.append((oid, n, "p1", "s1", None, Decimal(rng.randrange(100, 9999)) / 100,
                          Decimal("5.00")))
        if rng.random() < 0.8:
            reviews.append((f"r{i}", oid, rng.randrange(1, 6), None, None, None, None))
    whale = [o for o, c in zip(orders, customers) if c[1] == "whale"]
    orders += whale[:50]  # exact re-sent copies of the hot person's rows
    frames = {"shop_orders": orders, "customers": customers, "order_items": items,
              "order_reviews": reviews}
    for name, rows in frames.items():
        spark.createDataFrame(rows, RAW[name]).repartition(4).write.parquet(
            f"{folder}/{name}.parquet")
    return folder


CASES = [(churn, "churn_labels"), (churn, "churn_by_state"), (churn, "churn_by_spend_tier"),
         (profile, "repeat_purchase_rate"), (value, "order_sequence"),
         (value, "frequency_segments"), (value, "top_customers_by_value"),
         (cohorts, "cohort_retention"), (rfm, "rfm_segments"),
         (features, "customer_features")]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_hot_person_results_match(spark, skewed, module, name):
    t = Tables.read(spark, skewed)
    con = duck("")
    for table in ("shop_orders", "customers", "order_items", "order_reviews"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{skewed}/{table}.parquet/*.parquet'")
    assert_same(getattr(module, name)(t), getattr(module, f"{name.upper()}_SQL"), con)
