"""How well churn could have been predicted month by month, from outcomes known at the time.

Every tested month has its own model, trained on all earlier months whose outcome was known by
then. These training sets only grow, so all models are fitted together: each pass over the
history adds up what every model needs for its next step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.operators.ranking import materialize
from lapse.plans.metrics import roc_auc
from lapse.plans.panel import KNOWN, LAPSED
from lapse.plans.purchases import PERSON

_SCORE = KNOWN.index("avg_review_score")

#: A model's inputs are what is known, and whether there was a review score.
WIDTH = len(KNOWN) + 1


def tested_snapshots(panel: DataFrame, days: int = 180) -> tuple[list[datetime], dict]:
    """All snapshots in order, and for each tested one how many of them it may learn from."""
    snapshots = sorted(row[0] for row in panel.select("snapshot").distinct().collect())
    known = {m: sum(n + timedelta(days=days) <= m for n in snapshots) for m in snapshots}
    return snapshots, {m: n for m, n in known.items() if n}


def snapshot_number(snapshots: list[datetime]) -> Column:
    """The place of column ``snapshot`` among these, from 0."""
    return F.create_map(*[x for i, m in enumerate(snapshots)
                          for x in (F.lit(m).cast("timestamp_ntz"), F.lit(i))])[F.col("snapshot")]


def _medians(panel: DataFrame, snapshots: list[datetime], learns_from: dict) -> dict:
    """The median review score of each training set, by tested snapshot."""
    counts = panel.where("avg_review_score is not null").groupBy(
        "snapshot", "avg_review_score").agg(F.count("*").alias("n"))
    tested = F.explode(F.array(*[
        F.struct(F.lit(m).cast("timestamp_ntz").alias("tested"), F.lit(first).alias("first"))
        for m, first in learns_from.items()]))
    # One row for each month and distinct score, whatever the number of people.
    rows = counts.withColumn("t", tested).where(snapshot_number(snapshots) < F.col("t.first"))
    return dict(rows.groupBy("t.tested").agg(
        F.percentile("avg_review_score", 0.5, F.col("n"))).collect())


def _inputs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each row's snapshot, its inputs (missing score: 0) and its outcome."""
    columns = [c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]
    number, known, lapsed = columns[0].astype(int), columns[1:-1], columns[-1]
    has_score = ~np.isnan(known[_SCORE])
    known[_SCORE] = np.where(has_score, known[_SCORE], 0.0)
    return number, np.stack([*known, has_score], axis=1), lapsed


class Trainer:
    """Adds up over the stored history, in one pass for all models."""

    def __init__(self, rows: DataFrame, first: np.ndarray, medians: np.ndarray):
        self.rows, self.first, self.medians = rows, first, medians
        self.mean = np.zeros((len(first), WIDTH))
        self.deviation = np.ones((len(first), WIDTH))
        self.importance = np.ones((len(first), 2))

    def _total(self, add, width: int) -> np.ndarray:
        """The sum of add(model, inputs, lapsed) over each model's training rows."""
        first, medians = self.first, self.medians

        def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(first), width))
            for batch in batches:
                number, known, lapsed = _inputs(batch)
                for model, end in enumerate(first):
                    mine = number < end
                    if mine.any():
                        inputs = known[mine]
                        inputs[:, _SCORE] += (1 - inputs[:, -1]) * medians[model]
                        sums[model] += add(model, inputs, lapsed[mine])
            yield pa.RecordBatch.from_pydict(
                {"model": np.arange(len(first)), "sums": pa.array(list(sums))})

        parts = self.rows.mapInArrow(task, "model long, sums array<double>").select(
            "model", F.posexplode("sums")).groupBy("model", "pos").agg(
            F.sum("col").alias("total")).toArrow()
        total = np.zeros((len(first), width))
        total[parts["model"].to_numpy(), parts["pos"].to_numpy()] = parts["total"].to_numpy()
        return total

    def prepare(self) -> np.ndarray:
        """Scale inputs and balance outcomes over each training set; return rows by outcome."""
        sums = self._total(lambda model, x, y: np.concatenate(
            ([len(y), y.sum()], x.sum(axis=0))), 2 + WIDTH)
        counts = np.stack((sums[:, 0] - sums[:, 1], sums[:, 1]), axis=1)
        self.mean = mean = sums[:, 2:] / sums[:, :1]
        squares = self._total(lambda model, x, y: ((x - mean[model]) ** 2).sum(axis=0), WIDTH)
        deviation = np.sqrt(squares / sums[:, :1])
        self.deviation = np.where(deviation > 0, deviation, 1.0)
        self.importance = sums[:, :1] / (2 * np.maximum(counts, 1))
        return counts

    def fit(self, passes: int = 50) -> np.ndarray:
        """Intercept and weights by model: least 0.5 |w|^2 + sum of weighted log losses.

        Newton's method; a step that makes the loss larger is halved.
        """
        mean, deviation, importance = self.mean, self.deviation, self.importance
        size = WIDTH + 1
        best, step = np.zeros((len(self.first), size)), np.zeros((len(self.first), size))
        loss = np.full(len(self.first), np.inf)
        penalty = np.diag([0.0] + [1.0] * WIDTH)
        for _ in range(passes):
            trial = best - step

            def slopes(model, x, y):
                x = np.column_stack((np.ones(len(y)), (x - mean[model]) / deviation[model]))
                score = x @ trial[model]
                weight = importance[model][y.astype(int)]
                chance = 1 / (1 + np.exp(-score.clip(-500, 500)))
                return np.concatenate((
                    [weight @ (np.logaddexp(0, score) - y * score)], x.T @ (weight * (chance - y)),
                    ((x.T * (weight * chance * (1 - chance))) @ x).reshape(-1)))

            sums = self._total(slopes, 1 + size + size * size)
            new = sums[:, 0] + 0.5 * (trial[:, 1:] ** 2).sum(axis=1)
            better = new <= loss * (1 + 1e-12)
            best[better], loss[better] = trial[better], new[better]
            for model in range(len(best)):
                if better[model]:
                    slope = sums[model, 1:1 + size] + penalty @ trial[model]
                    bend = sums[model, 1 + size:].reshape(size, size) + penalty
                    step[model] = np.linalg.lstsq(bend, slope, rcond=None)[0]
                else:
                    step[model] /= 2
            if np.abs(step).max() < 1e-8:
                break
        return best


def walk_forward_backtest(panel: DataFrame, days: int = 180) -> DataFrame:
    """One row per tested snapshot: training and test rows, how many lapsed, and the ROC AUC.

    A snapshot is tested if some earlier one's outcome was known by then. Its model is the
    weighted logistic regression of ``model.fit_logistic`` on all rows of those snapshots; a
    missing review score takes their median. The AUC is null if either side has one outcome only.
    Without enough history there is no row.
    """
    spark = panel.sparkSession
    panel = materialize(panel, "panel")
    snapshots, learns_from = tested_snapshots(panel, days)
    schema = ("snapshot timestamp_ntz, train_rows long, test_rows long, lapsed long, "
              "roc_auc double")
    if not learns_from:
        return spark.createDataFrame([], schema)
    rows = panel.select(snapshot_number(snapshots).alias("number"),
                        *[F.col(c).cast("double") for c in KNOWN], LAPSED)
    tested = sorted(learns_from)
    found = _medians(panel, snapshots, learns_from)
    medians = np.array([found.get(m, 0.0) for m in tested])
    trainer = Trainer(rows, np.array([learns_from[m] for m in tested]), medians)
    counts = trainer.prepare()
    models = trainer.fit()

    # A model is a few numbers per month, so it goes with the months' small table.
    weights = models[:, 1:] / trainer.deviation
    intercepts = models[:, 0] - (weights * trainer.mean).sum(axis=1)
    small = spark.createDataFrame(
        [(m, int(counts[i].sum()), bool(counts[i].all()), float(medians[i]), float(intercepts[i]),
          weights[i].tolist()) for i, m in enumerate(tested)],
        "snapshot timestamp_ntz, train_rows long, both boolean, score double, b double, "
        "w array<double>")
    inputs = [F.coalesce(F.col(c).cast("double"), F.col("score")) for c in KNOWN]
    inputs.append(F.col("avg_review_score").isNotNull().cast("double"))
    total = sum((x * F.col("w")[i] for i, x in enumerate(inputs)), F.col("b"))
    scored = materialize(panel.join(F.broadcast(small), "snapshot").select(
        "snapshot", PERSON, LAPSED, "train_rows", "both",
        (1 / (1 + F.exp(-total))).alias("probability")), "backtest")
    sizes = scored.groupBy("snapshot", "train_rows", "both").agg(
        F.count("*").alias("test_rows"), F.sum(LAPSED).alias("lapsed"))
    auc = roc_auc(scored, LAPSED, by=["snapshot"])
    return sizes.join(auc, "snapshot").select(
        "snapshot", "train_rows", "test_rows", "lapsed",
        F.when(F.col("both"), F.col("roc_auc")).alias("roc_auc")).orderBy("snapshot")
