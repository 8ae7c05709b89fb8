"""When a churn model is out of date: how far its inputs have moved since its training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.operators.ranking import materialize
from lapse.plans.backtest import snapshot_number, tested_snapshots
from lapse.plans.panel import CHURN_TRAINING_PANEL_SQL, KNOWN


def feature_drift(panel: DataFrame, days: int = 180) -> DataFrame:
    """One row per tested snapshot and feature: how unlike the training rows its people are.

    ``distance`` is the Kolmogorov-Smirnov distance: the largest difference, over all numbers,
    between the shares of training and of new values up to that number. Tested snapshots and
    their training rows are those of ``backtest.walk_forward_backtest``. Missing values don't
    count; the distance is null if either side has no others.

    Rows are first counted per distinct value, for all snapshots at once. The values are then
    spread over the workers in order, each adds up its own range, and what came before a range is
    added from a table with one row per range and feature.
    """
    spark = panel.sparkSession
    panel = materialize(panel.select("snapshot", *KNOWN), "panel")
    snapshots, learns_from = tested_snapshots(panel, days)
    schema = ("snapshot timestamp_ntz, feature string, train_values long, new_values long, "
              "distance double")
    if not learns_from:
        return spark.createDataFrame([], schema)
    tested = sorted(learns_from)
    sides = [f"{side}{i}" for i in range(len(tested)) for side in ("train", "new")]
    number = F.col("number")
    counts = (
        panel.select(snapshot_number(snapshots).alias("number"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
            for c in KNOWN])).alias("f"))
        .groupBy("f.feature", "f.value").agg(
            *[F.count_if(number < learns_from[m]).alias(f"train{i}")
              for i, m in enumerate(tested)],
            *[F.count_if(number == snapshots.index(m)).alias(f"new{i}")
              for i, m in enumerate(tested)]))
    # Every feature keeps its row for missing values, with counts of 0, so none is left out.
    counts = counts.select("feature", "value", *[
        F.when(F.col("value").isNotNull(), F.col(c)).otherwise(0).alias(c) for c in sides])
    features = spark.createDataFrame([(c,) for c in KNOWN], "feature string")
    counts = counts.unionByName(features, allowMissingColumns=True).fillna(0, sides)
    ranges = materialize(counts.repartitionByRange("feature", "value").withColumn(
        "part", F.spark_partition_id()), "values")

    sums = ranges.groupBy("feature", "part").agg(*[F.sum(c).alias(c) for c in sides])
    feature = Window.partitionBy("feature")
    earlier = feature.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("feature", "part", *[
        F.struct(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias("before"),
                 F.sum(c).over(feature).alias("all")).alias(f"{c}_sums") for c in sides])
    up_to_here = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(
        Window.unboundedPreceding, 0)
    shares = ranges.select("feature", "part", *[
        F.sum(c).over(up_to_here).alias(c) for c in sides]).join(
        F.broadcast(starts), ["feature", "part"])

    def share(side):
        total = F.col(f"{side}_sums")
        return F.try_divide(F.col(side) + total["before"], total["all"])

    found = shares.groupBy("feature").agg(*[
        F.struct(F.lit(m).cast("timestamp_ntz").alias("snapshot"),
                 F.max(f"train{i}_sums.all").alias("train_values"),
                 F.max(f"new{i}_sums.all").alias("new_values"),
                 F.max(F.abs(share(f"train{i}") - share(f"new{i}"))).alias("distance")
                 ).alias(f"m{i}") for i, m in enumerate(tested)])
    return found.select("feature", F.explode(F.array(
        *[f"m{i}" for i in range(len(tested))])).alias("m")).select(
        "m.snapshot", "feature", "m.train_values", "m.new_values", "m.distance")


# Reference SQL (DuckDB dialect): each tested snapshot's values beside its training rows' values.
FEATURE_DRIFT_SQL = f"""WITH panel AS ({CHURN_TRAINING_PANEL_SQL}),
snapshots AS (SELECT DISTINCT snapshot FROM panel),
sides AS (
  SELECT m.snapshot AS tested, n.snapshot AS source, m.snapshot = n.snapshot AS is_new
  FROM snapshots m JOIN snapshots n
    ON n.snapshot = m.snapshot OR n.snapshot + INTERVAL 180 DAY <= m.snapshot
  WHERE m.snapshot >= (SELECT min(snapshot) FROM snapshots) + INTERVAL 180 DAY),
values_by_snapshot AS (
  {" UNION ALL ".join(f"SELECT snapshot AS source, '{c}' AS feature, CAST({c} AS DOUBLE) AS v "
                      f"FROM panel" for c in KNOWN)}),
steps AS (
  SELECT tested, feature, v, count(v) FILTER (NOT is_new) AS train, count(v) FILTER (is_new) AS new
  FROM sides JOIN values_by_snapshot USING (source) GROUP BY ALL),
shares AS (
  SELECT tested, feature, sum(train) OVER everything AS train_values,
    sum(new) OVER everything AS new_values,
    sum(train) OVER so_far AS train_so_far, sum(new) OVER so_far AS new_so_far
  FROM steps WINDOW everything AS (PARTITION BY tested, feature),
    so_far AS (PARTITION BY tested, feature ORDER BY v NULLS FIRST))
SELECT tested AS snapshot, feature, CAST(max(train_values) AS BIGINT) AS train_values,
  CAST(max(new_values) AS BIGINT) AS new_values,
  max(abs(train_so_far / nullif(train_values, 0) - new_so_far / nullif(new_values, 0))) AS distance
FROM shares GROUP BY ALL"""
