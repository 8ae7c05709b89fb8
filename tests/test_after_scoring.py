"""Drift of model inputs, forecasts of spend, and phrases of churned people."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lapse.plans.churn import churn_labels
from lapse.plans.drift import FEATURE_DRIFT_SQL, feature_drift
from lapse.plans.forecast import ACTUAL_SPEND_SQL, spend_forecast
from lapse.plans.panel import churn_training_panel
from lapse.plans.phrases import churn_phrases
from lapse.sources.tables import Tables
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drift_matches_reference_sql(spark, folder):
    path = data_dir(folder)
    panel = churn_training_panel(Tables.read(spark, path))
    assert_same(feature_drift(panel), FEATURE_DRIFT_SQL, duck(path))


def test_drift_of_missing_values(spark):
    rows = [(month, 1, None, 1, days, None if month == "2022-01-01" else 5.0)
            for month, days in (("2022-01-01", 1), ("2022-01-01", 2), ("2022-08-01", 2),
                                ("2022-08-01", 3))]
    panel = spark.createDataFrame(
        rows, "snapshot string, order_count long, total_spend decimal(21,2), tenure long, "
        "days_since_last long, avg_review_score double").withColumn(
        "snapshot", F.col("snapshot").cast("timestamp_ntz"))
    found = {row.feature: tuple(row)[2:] for row in feature_drift(panel).collect()}
    assert found == {"order_count": (2, 2, 0.0), "tenure": (2, 2, 0.0),
                     "days_since_last": (2, 2, 0.5), "total_spend": (0, 0, None),
                     "avg_review_score": (0, 2, None)}
    assert feature_drift(panel.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_forecast_rows(spark, folder, tmp_path):
    path = data_dir(folder)
    t = Tables.read(spark, path)
    stored = str(tmp_path / "forecasts")
    report = spend_forecast(t, stored).cache()
    past = report.where("actual_spend is not null")
    assert_same(past.select("snapshot", "people", "actual_spend"), ACTUAL_SPEND_SQL, duck(path))
    now = report.where("actual_spend is null").collect()
    forecasts = spark.read.parquet(stored)
    assert len(now) == 1 and now[0].people == churn_labels(t).count() == forecasts.count()
    assert forecasts.where("forecast is null or forecast < 0").count() == 0
    assert now[0].forecast_spend == pytest.approx(forecasts.agg(F.sum("forecast")).first()[0])
    report.unpersist()


def test_forecast_ignores_the_future(spark, tmp_path):
    t = Tables.read(spark, data_dir("sf0.001"))
    cut = F.lit("2022-09-01").cast("timestamp_ntz")
    early = Tables.of(
        spark, customers=t.customers, order_items=t.items, order_reviews=t.reviews,
        shop_orders=t.orders.where((F.col("order_purchase_timestamp") < cut)
                                   | (F.col("order_status") == "canceled")))
    whole, cut_off = (
        {row.snapshot: (row.people, round(row.forecast_spend, 4)) for row in spend_forecast(
            x, str(tmp_path / name)).where(F.col("snapshot") <= cut).collect()}
        for x, name in ((t, "whole"), (early, "early")))
    assert len(whole) > 5 and whole == cut_off


def test_forecast_without_history(spark, tmp_path):
    t = Tables.read(spark, data_dir("sf0.001"))
    for name, orders, rows in (
            ("none", t.orders.limit(0), 0),
            ("new", t.orders.where("order_purchase_timestamp >= '2023-08-01'"), 1)):
        few = Tables.of(spark, customers=t.customers, order_items=t.items,
                        order_reviews=t.reviews, shop_orders=orders)
        found = spend_forecast(few, str(tmp_path / name)).collect()
        assert len(found) == rows and all(
            row.people > 0 and row.forecast_spend is None for row in found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_phrases_equal_brute_force(spark, folder):
    t = Tables.read(spark, data_dir(folder))
    orders = defaultdict(set)
    for person, order in duck(data_dir(folder)).execute(
            "SELECT DISTINCT customer_unique_id, order_id FROM shop_orders JOIN customers "
            "USING (customer_id) WHERE order_status = 'delivered' "
            "AND customer_unique_id IS NOT NULL").fetchall():
        orders[order].add(person)
    churned = {row[0]: row.is_churned for row in churn_labels(t).collect()}
    users, writers = defaultdict(set), set()
    for row in t.reviews.collect():
        for text in (row.review_comment_title, row.review_comment_message):
            plain = "".join(c for c in unicodedata.normalize("NFD", text or "")
                            if unicodedata.category(c) != "Mn").lower()
            words = re.findall(r"[^\W_]+", plain)
            for person in orders[row.order_id] if words else ():
                writers.add(person)
                for phrase in {*words, *map(" ".join, zip(words, words[1:]))}:
                    users[phrase].add(person)
    lost = sum(churned[p] for p in writers)
    expected = {}
    for phrase, people in users.items():
        a = sum(churned[p] for p in people)
        b, c = len(people) - a, lost - a
        d = len(writers) - lost - b
        expected[phrase] = (len(people), a, (a + .5) * (d + .5) / ((b + .5) * (c + .5)))
    found = {row.phrase: tuple(row)[1:] for row in churn_phrases(t).collect()}
    assert found.keys() == expected.keys() and len(found) > 100
    assert all(found[k] == pytest.approx(expected[k]) for k in found)
