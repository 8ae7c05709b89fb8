"""Evaluation of churn scores: exact ROC AUC, confusion matrix, classification report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.columns import ratio_half_up
from lapse.operators.ranking import positions, positions_within


def roc_auc(scored: DataFrame, label: str = "is_churned", score: str = "probability",
            id_col: str = "customer_unique_id", digits: int = 3, by: Sequence[str] = ()
            ) -> DataFrame:
    """Probability that a random positive outscores a random negative, ties counting half.

    One row, or one for each ``by`` group.

    Computed as the Mann-Whitney rank sum with mid-ranks for tied scores: rows get
    exact global positions by score (distributed, no single-partition sort), each
    distinct score contributes ``positives * (first_position + (count - 1) / 2)``, and
    ``AUC = (2 R - n1 (n1 + 1)) / (2 n1 n0)`` is rounded half up in exact integers.
    Null when either class is empty.
    """
    rows = scored.select(F.col(score).alias("s"), F.col(label).cast("long").alias("y"),
                         F.col(id_col).alias("id"), *by)
    order = [F.col("s").asc_nulls_first(), F.col("id").asc()]
    ranked = positions_within(rows, by, order, "pos") if by else positions(rows, order, "pos")
    groups = ranked.groupBy(*by, "s").agg(F.min("pos").alias("first"),
                                     F.count(F.lit(1)).alias("n"), F.sum("y").alias("p"))
    big = "decimal(38,0)"
    totals = groups.groupBy(*by).agg(
        F.sum(F.col("p").cast(big) * (F.col("first").cast(big) * 2 + F.col("n") - 1))
        .alias("two_r"),
        F.sum("p").cast(big).alias("n1"), F.sum("n").cast(big).alias("n"))
    totals = totals.withColumn("n0", F.col("n") - F.col("n1"))
    numerator = F.col("two_r") - F.col("n1") * (F.col("n1") + 1)
    denominator = F.col("n1") * F.col("n0") * 2
    return totals.select(
        *by, F.when((F.col("n1") > 0) & (F.col("n0") > 0),
               ratio_half_up(numerator, denominator, digits, scale=1)).alias("roc_auc"))


def confusion_matrix(scored: DataFrame, label: str = "is_churned",
                     prediction: str = "prediction") -> DataFrame:
    """Counts for each (actual, predicted) cell of {0, 1} x {0, 1}, zero where empty."""
    cells = [(a, p) for a in (0, 1) for p in (0, 1)]
    agg = scored.agg(*[F.count_if((F.col(label) == a) & (F.col(prediction) == p))
                       .alias(f"c{a}{p}") for a, p in cells])
    rows = F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                 F.col(f"c{a}{p}").cast("long").alias("rows")) for a, p in cells]))
    return agg.select(rows.alias("r")).select("r.*")


def classification_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages.

    Zero denominators give 0. Input is the four-row confusion matrix.
    """
    wide = confusion.agg(*[F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p),
                                        F.col("rows")).otherwise(0)).alias(f"c{a}{p}")
                           for a in (0, 1) for p in (0, 1)])

    def safe(n, d):
        return F.coalesce(F.try_divide(n.cast("double"), d.cast("double")), F.lit(0.0))

    c00, c01, c10, c11 = (F.col(c) for c in ("c00", "c01", "c10", "c11"))
    total = c00 + c01 + c10 + c11
    stats = {}
    for cls, tp, fp, fn in ((0, c00, c10, c01), (1, c11, c01, c10)):
        p, r = safe(tp, tp + fp), safe(tp, tp + fn)
        stats[cls] = (p, r, safe(p * r * 2, p + r), tp + fn)
    s0, s1 = stats[0][3], stats[1][3]

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))

    def weighted(i):
        return safe(stats[0][i] * s0 + stats[1][i] * s1, total)

    rows = [row(str(c), *stats[c]) for c in (0, 1)]
    rows.append(row("accuracy", F.lit(None), F.lit(None), safe(c00 + c11, total), total))
    rows.append(row("macro avg", *[(stats[0][i] + stats[1][i]) / 2 for i in range(3)], total))
    rows.append(row("weighted avg", *[weighted(i) for i in range(3)], total))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# Reference SQL (DuckDB dialect) over a view ``scored(customer_unique_id, is_churned,
# probability, prediction)``.
ROC_AUC_OVER_SCORED_SQL = """WITH g AS (
  SELECT probability, count(*) AS n, sum(is_churned) AS p FROM scored GROUP BY 1),
below AS (
  SELECT *, coalesce(sum(n) OVER (ORDER BY probability
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b
  FROM g),
t AS (
  SELECT sum(p * (2 * b + n + 1)) AS two_r, sum(p) AS n1, sum(n) - sum(p) AS n0 FROM below)
SELECT CASE WHEN n1 = 0 OR n0 = 0 THEN NULL ELSE
  ((CAST(two_r - n1 * (n1 + 1) AS HUGEINT) * 1000 + n1 * n0) // (2 * n1 * n0)) / 1000.0
  END AS roc_auc
FROM t"""
CONFUSION_MATRIX_OVER_SCORED_SQL = """WITH cells AS (
  SELECT a AS actual, p AS predicted FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p))
SELECT actual, predicted,
  (SELECT count(*) FROM scored s WHERE s.is_churned = actual AND s.prediction = predicted)
    AS rows
FROM cells"""
