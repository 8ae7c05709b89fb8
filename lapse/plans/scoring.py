"""Train once, score later: separate runs that share only stored files.

    python -m lapse.plans.scoring features FOLDER FEATURES
    python -m lapse.plans.scoring train FEATURES MODEL
    python -m lapse.plans.scoring score FEATURES MODEL PREDICTIONS
    python -m lapse.plans.scoring report FEATURES PREDICTIONS
    python -m lapse.plans.scoring top PREDICTIONS

Features and predictions are replaced as a whole; readers see the old or the new table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators.ranking import tiles
from lapse.plans import model
from lapse.plans.features import LABEL, customer_features, model_input
from lapse.plans.purchases import PERSON
from lapse.session import build_session
from lapse.sources.incremental import VersionedTable
from lapse.sources.tables import Tables


def store_features(t: Tables, features_path: str) -> DataFrame:
    """Compute the feature table and store it for later sessions."""
    return VersionedTable(t.spark, features_path).replace(customer_features(t))


def train(spark: SparkSession, features_path: str, model_path: str, trees: int = 100) -> None:
    """Fit the forest on the training rows of the stored features and store it."""
    rows = model_input(VersionedTable(spark, features_path).read())
    scaled, stats = model.standardize(rows, model.stratified_split(rows))
    training = scaled.where(F.col("split") == "train")
    forest = model.fit_forest(training, model.class_weights(training), trees=trees, stats=stats)
    model.save_models(model_path, forest, stats)


def score(spark: SparkSession, features_path: str, model_path: str, predictions_path: str,
          scored_at: str | None = None) -> DataFrame:
    """Score everyone with the stored forest and replace the stored predictions."""
    rows = model_input(VersionedTable(spark, features_path).read())
    return VersionedTable(spark, predictions_path).replace(
        model.score_customers(rows, model_path, scored_at))


def risk_bands(spark: SparkSession, features_path: str, predictions_path: str,
               bands: int = 10) -> DataFrame:
    """People, churned people and scores per band of equal size, highest risk first."""
    labels = VersionedTable(spark, features_path).read().select(PERSON, LABEL)
    ranked = tiles(VersionedTable(spark, predictions_path).read().join(labels, PERSON),
                   [F.col("churn_risk_score").desc(), F.col(PERSON).asc()], bands, "risk_band")
    return ranked.groupBy("risk_band").agg(
        F.count("*").alias("customers"), F.sum(LABEL).cast("long").alias("churned"),
        F.min("churn_risk_score").alias("min_score"), F.max("churn_risk_score").alias("max_score"),
        F.max("scored_at").alias("scored_at")).orderBy("risk_band")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lapse.plans.scoring")
    steps = parser.add_subparsers(dest="step", required=True)
    for step, paths in {"features": ("folder", "features"), "train": ("features", "model"),
                        "score": ("features", "model", "predictions"),
                        "report": ("features", "predictions"), "top": ("predictions",)}.items():
        own = steps.add_parser(step)
        for path in paths:
            own.add_argument(path)
    args = parser.parse_args(argv)
    spark = build_session()
    if args.step == "features":
        store_features(Tables.read(spark, args.folder), args.features)
    elif args.step == "train":
        train(spark, args.features, args.model)
    elif args.step == "score":
        score(spark, args.features, args.model, args.predictions)
    elif args.step == "report":
        risk_bands(spark, args.features, args.predictions).show()
    else:
        model.top_at_risk(VersionedTable(spark, args.predictions).read()).show(100, False)


if __name__ == "__main__":
    main()
