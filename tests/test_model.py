"""Split, scaling, weights, fits and metrics of the churn models."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapse.plans import features, metrics, model
from lapse.sources.tables import Tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def rows(spark):
    t = Tables.read(spark, data_dir("sf0.001"))
    return features.model_input(features.customer_features(t)).persist()


def test_split_counts_and_reproducibility(spark, rows):
    split = model.stratified_split(rows)
    n = rows.count()
    test = math.ceil(0.2 * n)
    counts = {(r.split, r.is_churned): r["count"] for r in
              split.groupBy("split", "is_churned").count().collect()}
    assert sum(v for (s, _), v in counts.items() if s == "test") == test
    per_class = {c: sum(v for (_, k), v in counts.items() if k == c) for c in (0, 1)}
    base = {c: test * per_class[c] // n for c in (0, 1)}
    for c in (0, 1):
        assert counts[("test", c)] - base[c] in (0, 1)
    again = model.stratified_split(rows.repartition(5))
    assert split.exceptAll(again).count() == 0 and "recency" not in rows.columns


def test_standardize_and_weights_laws(spark, rows):
    split = model.stratified_split(rows)
    z_rows, _ = model.standardize(rows, split)
    train = z_rows.where("split = 'train'")
    for z in model.Z_FEATURES:
        mean, dev = train.agg(F.avg(z), F.stddev_pop(z)).first()
        assert abs(mean) < 1e-9 and (abs(dev - 1) < 1e-9 or abs(dev) < 1e-12)
    weights = model.class_weights(train).collect()
    assert sum(r.rows * r.weight for r in weights) == pytest.approx(train.count())


def _newton(x, y, w, iters=60):
    """Minimise 0.5 |b|^2 + sum w * logloss with an unpenalised intercept."""
    xi = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(xi.shape[1])
    penalty = np.eye(xi.shape[1])
    penalty[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xi @ beta))
        grad = xi.T @ (w * (p - y)) + penalty @ beta
        hess = (xi * (w * p * (1 - p))[:, None]).T @ xi + penalty
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_logistic_matches_direct_solve(spark, rows):
    split = model.stratified_split(rows)
    z_rows, _ = model.standardize(rows, split)
    train = z_rows.where("split = 'train'")
    weights = model.class_weights(train)
    fitted = model.fit_logistic(train, weights)
    data = model.with_weights(train, weights).select(*model.Z_FEATURES, "weight", "is_churned")
    pdf = data.toPandas()
    beta = _newton(pdf[list(model.Z_FEATURES)].to_numpy(), pdf["is_churned"].to_numpy(),
                   pdf["weight"].to_numpy())
    assert fitted.intercept == pytest.approx(beta[0], abs=1e-4)
    assert np.allclose(fitted.coefficients.toArray(), beta[1:], atol=1e-4)
    coef = model.logistic_coefficients(fitted).collect()
    assert {r.feature for r in coef} == set(features.MODEL_FEATURES)


def test_forest_learns_planted_signal_and_round_trips(spark, tmp_path):
    rng = random.Random(7)
    data = []
    for i in range(400):
        tenure = rng.randrange(0, 100)
        data.append((f"p{i}", rng.randrange(1, 4), rng.random() * 100, rng.random() * 50,
                     tenure, rng.random() * 5, rng.randrange(2), int(tenure < 40)))
    df = spark.createDataFrame(data, "customer_unique_id string, order_count long, "
                               "total_spend double, avg_spend double, tenure long, "
                               "avg_review_score double, has_review int, is_churned int")
    weights = model.class_weights(df)
    stats = model.scaler_stats(df)
    forest = model.fit_forest(df, weights, trees=20, max_depth=6, stats=stats)
    scored = model.predict_forest(forest, df, stats)
    assert scored.where("probability < 0 OR probability > 1").count() == 0
    assert metrics.roc_auc(scored).first().roc_auc > 0.95
    imp = model.forest_importances(forest).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert max(imp, key=lambda r: r.importance).feature == "tenure"
    both = model.model_roundtrip(df, forest, stats, str(tmp_path / "models"))
    assert both.where("probability_saved <> probability_loaded").count() == 0
    assert both.count() == 400


def test_roc_auc_equals_pairwise_count(spark):
    rng = random.Random(3)
    pts = [(f"p{i}", rng.randrange(2), rng.choice([0.1, 0.2, 0.2, 0.5, 0.9])) for i in range(300)]
    df = spark.createDataFrame(pts, "customer_unique_id string, is_churned int, probability double")
    pos = [s for _, y, s in pts if y == 1]
    neg = [s for _, y, s in pts if y == 0]
    wins = sum(2 if p > q else 1 if p == q else 0 for p in pos for q in neg)
    den = 2 * len(pos) * len(neg)
    expected = (wins * 1000 * 2 + den) // (2 * den) / 1000
    assert metrics.roc_auc(df).first().roc_auc == expected
    empty = df.where("is_churned = 1")
    assert metrics.roc_auc(empty).first().roc_auc is None


def test_confusion_and_report(spark):
    df = spark.createDataFrame([(1, 1)] * 6 + [(1, 0)] * 2 + [(0, 1)] * 1 + [(0, 0)] * 3,
                               "is_churned int, prediction int")
    cm = {(r.actual, r.predicted): r.rows for r in metrics.confusion_matrix(df).collect()}
    assert cm == {(0, 0): 3, (0, 1): 1, (1, 0): 2, (1, 1): 6}
    rep = {r.label: r for r in metrics.classification_report(metrics.confusion_matrix(df))
           .collect()}
    assert rep["1"].precision == pytest.approx(6 / 7) and rep["1"].recall == pytest.approx(0.75)
    assert rep["0"].support == 4 and rep["accuracy"].f1 == pytest.approx(0.75)
    assert rep["accuracy"].precision is None
    f0, f1 = rep["0"].f1, rep["1"].f1
    assert rep["macro avg"].f1 == pytest.approx((f0 + f1) / 2)
    assert rep["weighted avg"].f1 == pytest.approx((4 * f0 + 8 * f1) / 12)
    none = spark.createDataFrame([(1, 1)], "is_churned int, prediction int")
    zero = {r.label: r for r in metrics.classification_report(
        metrics.confusion_matrix(none)).collect()}
    assert zero["0"].precision == 0.0 and zero["0"].f1 == 0.0


def test_scores_and_top_at_risk(spark, rows, tmp_path):
    path = str(tmp_path / "models")
    run = model.train_churn_models(rows, path, trees=10, max_depth=5)
    summary = {r.model: r for r in run.summary.collect()}
    assert set(summary) == {"logistic_regression", "random_forest"}
    for r in summary.values():
        assert r.tn + r.fp + r.fn + r.tp == r.test_rows == math.ceil(0.2 * rows.count())
    scores = model.score_customers(rows, path, scored_at="2023-08-30 00:00:00")
    written = model.write_predictions(scores, str(tmp_path / "pred"))
    assert written.count() == rows.count()
    assert written.select("scored_at").distinct().count() == 1
    preds = spark.createDataFrame([("a", 0.9001), ("b", 0.9004), ("c", 0.5)],
                                  "customer_unique_id string, churn_risk_score double") \
        .withColumn("scored_at", F.lit(None).cast("timestamp_ntz"))
    top = [(r.customer_unique_id, r.churn_risk_score)
           for r in model.top_at_risk(preds, k=2).collect()]
    assert top == [("a", 0.9), ("b", 0.9)]
    raw = [r.customer_unique_id for r in model.top_at_risk(preds, k=1, sort_raw=True).collect()]
    assert raw == ["b"]


def test_null_spend_features_are_filled_consistently(spark, tmp_path):
    t = Tables.read(spark, data_dir("odd"))
    rows = features.model_input(features.customer_features(t)).persist()
    assert rows.where("total_spend IS NULL").count() > 0
    path = str(tmp_path / "models")
    run = model.train_churn_models(rows, path, trees=10, max_depth=5)
    assert {r.model for r in run.summary.collect()} == {"logistic_regression", "random_forest"}
    scores = model.score_customers(rows, path, scored_at="2023-08-30 00:00:00")
    assert scores.count() == rows.count()
    assert scores.where("churn_risk_score IS NULL OR churn_risk_score < 0 "
                        "OR churn_risk_score > 1").count() == 0
