"""Monthly cohorts: first-purchase month per person and retention by month offset."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.columns import (
    cohort_label, cohort_label_padded, month_start, months_apart, ratio_half_up,
)
from lapse.plans.purchases import PERSON, PURCHASE_TABLES_SQL, TS, purchases, rate_sql
from lapse.sources.tables import Tables


def cohort_assignment(t: Tables) -> DataFrame:
    """Each purchasing person with the month of their first purchase and its label."""
    first = purchases(t, exact=False).groupBy(PERSON).agg(F.min(TS).alias("first"))
    return first.select(PERSON, month_start("first").alias("cohort_date"),
                        cohort_label_padded("first").alias("cohort_month"))


def active_months(t: Tables) -> DataFrame:
    """Distinct (person, purchase month) pairs with the person's cohort month.

    The pairs are formed first (a partial aggregate, so repeats and heavy buyers
    collapse before the shuffle); the cohort is then the minimum month over at most
    one row per calendar month per person, so no window partition can grow with the
    number of orders.
    """
    months = (purchases(t, exact=False)
              .select(PERSON, month_start(TS).alias("month")).distinct())
    return months.withColumn("cohort_date", F.min("month").over(Window.partitionBy(PERSON)))


def cohort_retention(t: Tables) -> DataFrame:
    """Distinct active people per (cohort, months since first purchase) and share retained.

    ``cohort_n`` is the month-0 count, taken with a window over each cohort's rows (one
    per month offset, so bounded by the calendar).
    """
    pairs = active_months(t).withColumn("months_since", months_apart("month", "cohort_date"))
    counts = pairs.groupBy("cohort_date", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"))
    cohort_n = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_date"))
    return (counts.withColumn("cohort_n", cohort_n)
            .select("cohort_date", cohort_label("cohort_date").alias("cohort"),
                    "months_since", "active_customers", "cohort_n",
                    ratio_half_up("active_customers", "cohort_n").alias("pct_retained"))
            .orderBy("cohort_date", "months_since"))


def retention_matrix(retention: DataFrame, max_months: int | None = None) -> DataFrame:
    """Cohort-by-offset matrix from ``cohort_retention`` rows, without month 0.

    One row per cohort (also cohorts nobody returned to) with ``retained``, an array of
    length K (the largest offset overall) whose element i holds the share retained at
    offset i, or null where the cohort has no row. Each cohort's entries are bounded by
    the number of months in the data. ``max_months`` fixes K instead.
    """
    k = (F.lit(max_months) if max_months is not None
         else retention.select(F.coalesce(F.max("months_since"), F.lit(0))).scalar())
    per_cohort = retention.groupBy("cohort_date").agg(
        F.map_from_entries(F.collect_list(
            F.when(F.col("months_since") > 0,
                   F.struct("months_since", "pct_retained")))).alias("m"))
    offsets = F.when(k >= 1, F.sequence(F.lit(1), k)).otherwise(
        F.array().cast("array<int>"))
    retained = F.transform("offsets", lambda i: F.element_at(F.col("m"), i).cast("double"))
    return (per_cohort.withColumn("offsets", offsets)
            .select("cohort_date", retained.alias("retained")).orderBy("cohort_date"))


def retention_wide(retention: DataFrame, max_months: int | None = None) -> DataFrame:
    """The matrix as columns ``m1 .. mK`` (pivot), for tools that draw a heatmap.

    Pivot values are listed explicitly, so Spark does not scan for them; K is the largest
    offset present unless ``max_months`` caps it.
    """
    k = max_months
    if k is None:
        k = retention.agg(F.coalesce(F.max("months_since"), F.lit(0))).first()[0]
    later = retention.where(F.col("months_since") > 0)
    wide = (retention.select("cohort_date").distinct()
            .join(later.groupBy("cohort_date").pivot("months_since", list(range(1, k + 1)))
                  .agg(F.first("pct_retained")), "cohort_date", "left"))
    return wide.select("cohort_date", *[F.col(str(i)).alias(f"m{i}") for i in range(1, k + 1)]) \
        .orderBy("cohort_date")


def write_retention_matrix(t: Tables, path: str) -> DataFrame:
    """Write the heatmap's matrix to ``path`` (overwrite) and return it read back."""
    retention_matrix(cohort_retention(t)).write.mode("overwrite").parquet(path)
    return t.spark.read.parquet(path).orderBy("cohort_date")


def retention_wide(retention: DataFrame, months: int = 29) -> DataFrame:
    """The cohort matrix for heatmap tools: columns ``m1`` to ``m<months>``, null where empty.

    All columns are there, whichever offsets occur. A greater offset fails the job.
    """
    too_late = F.raise_error(F.concat(F.lit(f"more than {months} months after the cohort: "),
                                      F.col("months_since").cast("string"))).cast("double")
    cells = [F.max(F.when(F.col("months_since") > months, too_late)
                   .when(F.col("months_since") == i, F.col("pct_retained"))).alias(f"m{i}")
             for i in range(1, months + 1)]
    return retention.groupBy("cohort_date").agg(*cells).orderBy("cohort_date")


# Reference SQL (DuckDB dialect).
COHORT_ASSIGNMENT_SQL = f"""WITH {PURCHASE_TABLES_SQL},
first AS (SELECT customer_unique_id, min(ts) AS f FROM purchases GROUP BY 1)
SELECT customer_unique_id, CAST(date_trunc('month', f) AS TIMESTAMP) AS cohort_date,
  rpad(strftime(f, '%B'), 9, ' ') || ' ' || strftime(f, '%Y') AS cohort_month FROM first"""
COHORT_RETENTION_SQL = f"""WITH {PURCHASE_TABLES_SQL},
pm AS (SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', ts) AS TIMESTAMP) AS m
       FROM purchases),
coh AS (SELECT *, min(m) OVER (PARTITION BY customer_unique_id) AS cohort_date FROM pm),
counts AS (
  SELECT cohort_date,
    CAST((year(m) - year(cohort_date)) * 12 + month(m) - month(cohort_date) AS INTEGER)
      AS months_since,
    count(*) AS active_customers FROM coh GROUP BY 1, 2),
withn AS (SELECT *, max(CASE WHEN months_since = 0 THEN active_customers END)
                      OVER (PARTITION BY cohort_date) AS cohort_n FROM counts)
SELECT cohort_date, strftime(cohort_date, '%B %Y') AS cohort, months_since,
  active_customers, cohort_n, {rate_sql('active_customers', 'cohort_n')} AS pct_retained
FROM withn"""
RETENTION_MATRIX_SQL = f"""WITH r AS ({COHORT_RETENTION_SQL}),
cells AS (
  SELECT cohort_date,
    unnest(range(1, (SELECT coalesce(max(months_since), 0) FROM r) + 1)) AS i
  FROM (SELECT DISTINCT cohort_date FROM r)),
filled AS (
  SELECT c.cohort_date, c.i, r.pct_retained
  FROM cells c LEFT JOIN r ON r.cohort_date = c.cohort_date AND r.months_since = c.i),
lists AS (SELECT cohort_date, list(pct_retained ORDER BY i) AS retained FROM filled GROUP BY 1)
SELECT d.cohort_date, coalesce(l.retained, CAST([] AS DOUBLE[])) AS retained
FROM (SELECT DISTINCT cohort_date FROM r) d LEFT JOIN lists l USING (cohort_date)"""
RETENTION_WIDE_SQL = ("SELECT cohort_date, " + ", ".join(
    f"max(CASE WHEN months_since = {i} THEN pct_retained END) AS m{i}" for i in range(1, 30))
    + f" FROM ({COHORT_RETENTION_SQL}) GROUP BY 1")
