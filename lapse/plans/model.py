"""Churn models: stratified split, scaling, class weights, MLlib fits, scoring, persistence.

The model features exclude ``recency``: the label is a threshold on it, and a model
that sees it scores perfectly on paper and learns nothing. Fitting runs on executors
(MLlib aggregates gradients and tree statistics per partition); only the fitted
coefficients and trees live on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    LogisticRegression, LogisticRegressionModel, RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapse.operators.ranking import materialize, positions_within
from lapse.plans.features import LABEL, MODEL_FEATURES
from lapse.plans.metrics import confusion_matrix, roc_auc

PERSON = "customer_unique_id"
SEED = 42
Z_FEATURES = tuple(f"z_{f}" for f in MODEL_FEATURES)


def stratified_split(rows: DataFrame, test_size: float = 0.2, seed: int = SEED) -> DataFrame:
    """Assign every row to ``train`` or ``test``, keeping class shares.

    The test set has ``ceil(test_size * n)`` rows; class c gets
    ``floor(test * n_c / n)`` of them and the places left go to the largest fractional
    remainders (the higher class first on ties). Within a class, rows are taken in the
    order of a seeded hash of the person id, so membership is reproducible and does not
    depend on partitioning. Per-class allocation runs over the class-count table (one
    row per class); positions within a class use the distributed row numbering, since
    one class usually holds most rows.
    """
    exact = "decimal(38,0)"
    counts = rows.groupBy(LABEL).agg(F.count(F.lit(1)).cast(exact).alias("n_c"))
    every = Window.partitionBy(F.lit(1))
    n = F.sum("n_c").over(every)
    alloc = (counts.withColumn("n", n)
             .withColumn("test", F.ceil(F.col("n") * F.lit(test_size).cast("decimal(10,6)"))
                         .cast(exact))
             .withColumn("share", F.col("test") * F.col("n_c"))
             .withColumn("rem", F.pmod(F.col("share"), F.col("n")))
             .withColumn("base", ((F.col("share") - F.col("rem")) / F.col("n")).cast("long")))
    alloc = alloc.withColumn("left", (F.col("test") - F.sum("base").over(every)).cast("long"))
    order = Window.partitionBy(F.lit(1)).orderBy(F.desc("rem"), F.desc(LABEL))
    alloc = alloc.withColumn("test_c", F.col("base") + F.when(
        F.row_number().over(order) <= F.col("left"), 1).otherwise(0))
    keyed = rows.select(PERSON, LABEL,
                        F.xxhash64(F.lit(str(seed)), F.col(PERSON)).alias("_h"))
    placed = positions_within(keyed, [LABEL], [F.col("_h").asc(), F.col(PERSON).asc()], "_p")
    # The allocation table has one row per class, so broadcasting it is bounded.
    joined = placed.join(F.broadcast(alloc.select(LABEL, "test_c")), LABEL)
    return joined.select(PERSON, LABEL, F.when(F.col("_p") <= F.col("test_c"), "test")
                         .otherwise("train").alias("split"))


def class_balance(split: DataFrame) -> DataFrame:
    """Rows per (split, class) and each class's share of its split."""
    counts = split.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("rows"))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy("split"))
    return counts.withColumn("share", share.cast("double")).orderBy("split", LABEL)


def scaler_stats(train: DataFrame) -> DataFrame:
    """One row: mean and population deviation (0 replaced by 1) of each feature."""
    aggs = []
    for f in MODEL_FEATURES:
        dev = F.stddev_pop(F.col(f).cast("double"))
        aggs += [F.avg(F.col(f).cast("double")).alias(f"mean_{f}"),
                 F.when(dev == 0, 1.0).otherwise(dev).alias(f"dev_{f}")]
    return train.agg(*aggs)


def apply_scaler(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Add ``z_<feature>`` columns using the one-row ``stats`` as scalar subqueries."""
    zs = [((F.col(f).cast("double") - stats.select(f"mean_{f}").scalar())
           / stats.select(f"dev_{f}").scalar()).alias(f"z_{f}") for f in MODEL_FEATURES]
    return rows.select("*", *zs)


def standardize(rows: DataFrame, split: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Z-scores of every row from train-only statistics; returns (scored rows, stats)."""
    with_split = rows.join(split.select(PERSON, "split"), PERSON)
    # Stored, since sums taken again in another order can differ in their last digits.
    stats = materialize(scaler_stats(with_split.where(F.col("split") == "train")), "scaler")
    return apply_scaler(with_split, stats), stats


def class_weights(train: DataFrame, classes: int = 2) -> DataFrame:
    """Balanced weights ``n / (classes * n_c)`` per class present among training rows."""
    counts = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    n = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("weight", (n / (F.col("rows") * classes)).cast("double")) \
                 .orderBy(LABEL)


def with_weights(train: DataFrame, weights: DataFrame) -> DataFrame:
    # One row per class: a broadcast with a fixed size bound.
    return train.join(F.broadcast(weights.select(LABEL, "weight")), LABEL)


def _assemble(df: DataFrame, columns, fills: dict | None = None) -> DataFrame:
    """Add the ``features`` vector; null inputs take their value from ``fills``.

    Spend features are null for people whose item lines carry no amounts, and MLlib
    rejects null vector entries, so every model fills them the same way when fitting
    and when scoring.
    """
    if fills:
        df = df.select("*", *[F.coalesce(F.col(c), fills[c]).alias(f"_in_{c}") for c in columns])
        columns = [f"_in_{c}" for c in columns]
    out = VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)
    return out.drop(*[c for c in columns if c.startswith("_in_")])


def z_fills() -> dict:
    """A missing z-score is the training mean, 0."""
    return {z: F.lit(0.0) for z in Z_FEATURES}


def mean_fills(stats: DataFrame) -> dict:
    """Missing raw features take the training means recorded with the scaler."""
    return {f: F.coalesce(stats.select(f"mean_{f}").scalar(), F.lit(0.0))
            for f in MODEL_FEATURES}


#: Training rows per partition when fitting.
ROWS_PER_PARTITION = 100_000


def _training_rows(df: DataFrame) -> DataFrame:
    """Training rows in a layout that depends on the data alone, cached for many passes.

    Forests draw their samples by partition and by place in it. So that the same data
    give the same model on any number of cores, people are dealt by hash to a number of
    partitions that follows from the row count (at least 8), and sorted within each.
    """
    partitions = max(8, -(-df.count() // ROWS_PER_PARTITION))
    return df.repartition(partitions, PERSON).sortWithinPartitions(PERSON).persist()


def churn_probability(model, df: DataFrame) -> DataFrame:
    """Score ``df`` (with a ``features`` vector); ``probability`` becomes P(churn)."""
    return (model.transform(df)
            .withColumn("probability", vector_to_array("probability")[1])
            .drop("rawPrediction", "prediction"))


def hard_labels(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``prediction`` = 1 where the churn probability exceeds ``threshold``."""
    return scored.withColumn("prediction",
                             (F.col("probability") > F.lit(threshold)).cast("int"))


def fit_logistic(train_z: DataFrame, weights: DataFrame, max_iter: int = 1000
                 ) -> LogisticRegressionModel:
    """Weighted L2 logistic regression: minimise 0.5 |w|^2 + sum(weight * log-loss).

    MLlib minimises ``sum(weight * loss) / sum(weight) + reg / 2 * |w|^2``, so the
    same optimum comes from ``reg = 1 / sum(weight)``. Features are already z-scored,
    hence no internal standardization; the intercept is not penalised.
    """
    data = _training_rows(_assemble(with_weights(train_z, weights), Z_FEATURES, z_fills()))
    total_weight = data.agg(F.sum("weight")).first()[0]
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL, weightCol="weight",
                            maxIter=max_iter, regParam=1.0 / total_weight,
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            tol=1e-9)
    try:
        return lr.fit(data)
    finally:
        data.unpersist()


def fit_forest(train: DataFrame, weights: DataFrame, trees: int = 100, seed: int = SEED,
               max_depth: int = 12, max_bins: int = 128, stats: DataFrame | None = None
               ) -> RandomForestClassificationModel:
    """Class-weighted random forest on raw features, two features tried per split.

    MLlib bins continuous features and caps depth at 30, so trees are grown deep but
    not unbounded; both limits are parameters. Node ids are cached between levels
    (instead of shipping the growing trees to every task each pass), which halves the
    fitting time of deep forests without changing them.
    """
    stats = stats if stats is not None else scaler_stats(train)
    # Multiples of 2^-20 add up exactly, so the order of summing cannot change a split.
    weights = weights.withColumn("weight", F.round(F.col("weight") * 2 ** 20) / 2 ** 20)
    data = _training_rows(_assemble(with_weights(train, weights), MODEL_FEATURES,
                                    mean_fills(stats)))
    rf = RandomForestClassifier(featuresCol="features", labelCol=LABEL, weightCol="weight",
                                numTrees=trees, seed=seed, featureSubsetStrategy="2",
                                maxDepth=max_depth, maxBins=max_bins,
                                minInstancesPerNode=1, bootstrap=True, cacheNodeIds=True,
                                maxMemoryInMB=512)
    try:
        return rf.fit(data)
    finally:
        data.unpersist()


def predict_logistic(model: LogisticRegressionModel, rows_z: DataFrame) -> DataFrame:
    scored = churn_probability(model, _assemble(rows_z, Z_FEATURES, z_fills()))
    return hard_labels(scored.select(PERSON, LABEL, "probability"))


def predict_forest(model: RandomForestClassificationModel, rows: DataFrame,
                   stats: DataFrame) -> DataFrame:
    """Churn probability and label per row; ``stats`` are the training scaler statistics."""
    scored = churn_probability(model, _assemble(rows, MODEL_FEATURES, mean_fills(stats)))
    return hard_labels(scored.select(PERSON, LABEL, "probability"))


def logistic_coefficients(model: LogisticRegressionModel) -> DataFrame:
    """Coefficient per standardized feature (six rows, ascending)."""
    spark = SparkSession.getActiveSession()
    pairs = list(zip(MODEL_FEATURES, (float(c) for c in model.coefficients)))
    return spark.createDataFrame(pairs, "feature string, coefficient double") \
                .orderBy("coefficient")


def forest_importances(model: RandomForestClassificationModel) -> DataFrame:
    """Impurity importance per feature (six rows, descending, summing to 1)."""
    spark = SparkSession.getActiveSession()
    values = model.featureImportances.toArray()
    pairs = [(f, float(values[i])) for i, f in enumerate(MODEL_FEATURES)]
    return spark.createDataFrame(pairs, "feature string, importance double") \
                .orderBy(F.desc("importance"))


def save_models(path: str, forest: RandomForestClassificationModel,
                stats: DataFrame) -> None:
    """Write the forest and the scaler statistics under ``path``, replacing earlier ones."""
    forest.write().overwrite().save(f"{path}/forest")
    stats.write.mode("overwrite").parquet(f"{path}/scaler")


def load_forest(path: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(f"{path}/forest")


def load_scaler(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/scaler")


def model_roundtrip(rows: DataFrame, forest: RandomForestClassificationModel,
                    stats: DataFrame, path: str) -> DataFrame:
    """Save forest and scaler, load them back, and score every row with both models.

    Both models score the same assembled rows in one pass, so the two probabilities
    sit side by side without a join.
    """
    save_models(path, forest, stats)
    loaded = load_forest(path)
    scaler = load_scaler(rows.sparkSession, path)
    if scaler.exceptAll(stats).count() or stats.exceptAll(scaler).count():
        raise RuntimeError(f"scaler read back from {path} differs from the one written")
    loaded.setProbabilityCol("p_loaded").setRawPredictionCol("raw_loaded") \
          .setPredictionCol("pred_loaded")
    data = _assemble(rows, MODEL_FEATURES, mean_fills(scaler))
    saved = forest.transform(data).withColumn(
        "probability_saved", vector_to_array("probability")[1]).drop(
        "probability", "rawPrediction", "prediction")
    both = loaded.transform(saved).withColumn(
        "probability_loaded", vector_to_array("p_loaded")[1])
    return both.select(PERSON, "probability_saved", "probability_loaded")


@dataclass
class TrainingRun:
    summary: DataFrame
    coefficients: DataFrame
    importances: DataFrame
    logistic: LogisticRegressionModel
    forest: RandomForestClassificationModel
    stats: DataFrame


def evaluate(name: str, test_scored: DataFrame) -> DataFrame:
    """One summary row: test size, ROC AUC and confusion counts of one model."""
    cm = confusion_matrix(test_scored).agg(*[
        F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("rows"))
              .otherwise(0)).cast("long").alias(n)
        for n, a, p in (("tn", 0, 0), ("fp", 0, 1), ("fn", 1, 0), ("tp", 1, 1))])
    auc = roc_auc(test_scored)
    return cm.select(F.lit(name).alias("model"),
                     (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("test_rows"),
                     auc.select("roc_auc").scalar().alias("roc_auc"),
                     "tn", "fp", "fn", "tp")


def train_churn_models(rows: DataFrame, model_path: str, trees: int = 100,
                       max_depth: int = 12) -> TrainingRun:
    """Split, fit the logistic and forest models, evaluate both, persist the forest.

    ``rows`` are model-input rows; they are written once to the checkpoint folder and
    shared by both fits (no cache is left behind in a long-running session).
    """
    rows = materialize(rows, "model-rows")
    split = stratified_split(rows)
    z_rows, stats = standardize(rows, split)
    z_rows = materialize(z_rows, "model-scaled")
    train_z = z_rows.where(F.col("split") == "train")
    test_z = z_rows.where(F.col("split") == "test")
    weights = class_weights(train_z)
    logistic = fit_logistic(train_z, weights)
    forest = fit_forest(train_z, weights, trees=trees, max_depth=max_depth, stats=stats)
    save_models(model_path, forest, stats)
    summary = evaluate("logistic_regression", predict_logistic(logistic, test_z)).unionByName(
        evaluate("random_forest", predict_forest(forest, test_z, stats)))
    coefficients, importances = logistic_coefficients(logistic), forest_importances(forest)
    coefficients.write.mode("overwrite").parquet(f"{model_path}/report/coefficients")
    importances.write.mode("overwrite").parquet(f"{model_path}/report/importances")
    return TrainingRun(summary, coefficients, importances, logistic, forest, stats)


def score_customers(rows: DataFrame, model_path: str, scored_at=None) -> DataFrame:
    """Churn risk of every row from the persisted forest, with one run timestamp."""
    forest = load_forest(model_path)
    stats = load_scaler(rows.sparkSession, model_path)
    at = F.lit(scored_at).cast("timestamp_ntz") if scored_at is not None \
        else F.localtimestamp()
    scored = predict_forest(forest, rows, stats)
    return scored.select(PERSON, F.col("probability").alias("churn_risk_score"),
                         at.alias("scored_at"))


def write_predictions(predictions: DataFrame, path: str) -> DataFrame:
    """Replace the predictions table at ``path`` wholesale and return it read back."""
    predictions.write.mode("overwrite").parquet(path)
    return predictions.sparkSession.read.parquet(path)


def top_at_risk(predictions: DataFrame, k: int = 100, sort_raw: bool = False) -> DataFrame:
    """The ``k`` highest risks, scores rounded half up to 3 places, ties by person id.

    Rows are ranked by the rounded score, so people whose scores round alike are
    ordered by id; ``sort_raw=True`` ranks by the unrounded score instead.
    """
    rounded = F.round(F.col("churn_risk_score").cast("decimal(18,15)"), 3).cast("double")
    key = F.col("churn_risk_score") if sort_raw else rounded
    top = predictions.orderBy(key.desc(), F.col(PERSON).asc()).limit(k)
    return top.select(PERSON, rounded.alias("churn_risk_score"), "scored_at").orderBy(
        F.desc("churn_risk_score"), PERSON)
