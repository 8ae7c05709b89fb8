"""The forest does not depend on the layout of its input, and scoring uses stored files only."""

from __future__ import annotations

import pytest

from lapse.plans import features, model, scoring
from lapse.sources.incremental import VersionedTable
from lapse.sources.tables import Tables
from tests.conftest import data_dir


def test_same_forest_from_any_layout(spark):
    rows = features.model_input(features.customer_features(Tables.read(spark, data_dir("sf0.001"))))
    rows = rows.cache()
    weights = model.class_weights(rows)
    scores = []
    for partitions in (2, 7):
        shuffled = rows.repartition(partitions, "tenure")
        stats = model.scaler_stats(rows)
        forest = model.fit_forest(shuffled, weights, trees=10, max_depth=6, stats=stats)
        scored = model.predict_forest(forest, rows, stats)
        scores.append({r[0]: r.probability for r in scored.collect()})
    rows.unpersist()
    assert scores[0] == scores[1]


def test_separate_runs_share_files(spark, tmp_path, monkeypatch):
    t = Tables.read(spark, data_dir("sf0.001"))
    paths = [str(tmp_path / name) for name in ("features", "model", "predictions")]
    stored = scoring.store_features(t, paths[0])
    scoring.train(spark, *paths[:2], trees=5)
    monkeypatch.setattr(model, "fit_forest", lambda *a, **k: pytest.fail("scoring must not fit"))
    for day in (30, 31):
        scoring.score(spark, *paths, scored_at=f"2023-08-{day} 00:00:00")
    predictions = VersionedTable(spark, paths[2]).read()
    assert predictions.count() == stored.count()
    assert {str(r[0]) for r in predictions.select("scored_at").distinct().collect()} == {
        "2023-08-31 00:00:00"}
    bands = scoring.risk_bands(spark, paths[0], paths[2]).collect()
    assert [b.risk_band for b in bands] == list(range(1, 11))
    assert sum(b.customers for b in bands) == stored.count()
    assert max(b.customers for b in bands) - min(b.customers for b in bands) <= 1
    assert all(a.min_score >= b.max_score for a, b in zip(bands, bands[1:]))
