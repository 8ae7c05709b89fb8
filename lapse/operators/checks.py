"""Data checks for keys, references, required values and type domains.

Each check is a distributed aggregate returning ``(table_name, ..., violations)``;
only counts reach the driver. Child values are pre-aggregated to one row per distinct
value before any anti join, so a hot seller or product never skews the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.sources.schemas import (
    FOREIGN_KEYS, MONEY_COLUMNS, PRIMARY_KEYS, PRODUCT_MEASURES, STATE_COLUMNS,
)
from lapse.sources.tables import Tables

MONEY_LIMIT = 100_000_000  # numeric(10,2) holds at most eight digits before the point


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def key_violations(df: DataFrame, keys) -> DataFrame:
    """One row: rows with a null key part plus surplus rows of repeated complete keys."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    incomplete = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    surplus = F.when(incomplete, F.col("n")).otherwise(F.col("n") - 1)
    return per_key.agg(F.coalesce(F.sum(surplus), F.lit(0)).cast("long").alias("violations"))


def check_primary_keys(t: Tables) -> DataFrame:
    return _union([key_violations(t.table(name), keys)
                   .select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"),
                           "violations")
                   for name, keys in PRIMARY_KEYS.items()])


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str
            ) -> DataFrame:
    """Distinct non-null child values with no parent row, and how many child rows hold each."""
    values = (child.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("rows")))
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    return values.join(keys, column, "left_anti")


def check_foreign_keys(t: Tables) -> DataFrame:
    rows = []
    for child, column, parent, parent_column in FOREIGN_KEYS:
        missing = orphans(t.table(child), column, t.table(parent), parent_column)
        rows.append(missing.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long")
                                .alias("violations"))
                    .select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                            F.lit(parent).alias("parent_table"), "violations"))
    return _union(rows)


def check_not_null(t: Tables) -> DataFrame:
    return t.customers.agg(F.count_if(F.col("customer_unique_id").isNull()).alias("violations")) \
        .select(F.lit("customers").alias("table_name"),
                F.lit("customer_unique_id").alias("column_name"), "violations")


def state_too_long(c: Column) -> Column:
    """More than two characters once trailing spaces are dropped (leading ones count)."""
    return F.length(F.rtrim(c)) > 2


def has_fraction(c: Column) -> Column:
    return c != F.floor(c)


def money_overflow(c: Column) -> Column:
    return F.abs(c) >= F.lit(MONEY_LIMIT)


def check_types(t: Tables) -> DataFrame:
    """Violations per checked column: one aggregate pass per table, then one row per column."""
    plan: dict[str, list[tuple[str, str, Column]]] = {}
    for table, column in STATE_COLUMNS:
        plan.setdefault(table, []).append((column, "char_2", state_too_long(F.col(column))))
    for column in PRODUCT_MEASURES:
        plan.setdefault("products", []).append((column, "integer", has_fraction(F.col(column))))
    for table, column in MONEY_COLUMNS:
        plan.setdefault(table, []).append((column, "numeric_10_2",
                                           money_overflow(F.col(column))))
    frames = []
    for table, checks in plan.items():
        agg = t.table(table).agg(*[F.count_if(F.coalesce(bad, F.lit(False))).alias(column)
                                   for column, _, bad in checks])
        rows = F.explode(F.array(*[
            F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                     F.col(column).cast("long").alias("violations"))
            for column, rule, _ in checks]))
        frames.append(agg.select(F.lit(table).alias("table_name"), rows.alias("r"))
                      .select("table_name", "r.column_name", "r.rule", "r.violations"))
    return _union(frames)


def check_soft_links(t: Tables) -> DataFrame:
    """Product categories with no English name, and how many product rows use each."""
    missing = orphans(t.products, "product_category_name", t.categories,
                      "product_category_name")
    return missing.select("product_category_name", F.col("rows").alias("products"))


# Reference SQL (DuckDB dialect).
CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, 'primary_key' AS rule,
  CAST(coalesce(sum(CASE WHEN {' OR '.join(f'{k} IS NULL' for k in keys)} THEN n ELSE n - 1 END),
       0) AS BIGINT) AS violations
FROM (SELECT {', '.join(keys)}, count(*) AS n FROM {name} GROUP BY ALL)"""
    for name, keys in PRIMARY_KEYS.items())
CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS table_name, '{column}' AS column_name, '{parent}' AS parent_table,
  (SELECT count(*) FROM {child} c WHERE c.{column} IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{column})) AS violations"""
    for child, column, parent, pcol in FOREIGN_KEYS)
CHECK_NOT_NULL_SQL = """SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name,
  count(*) FILTER (WHERE customer_unique_id IS NULL) AS violations FROM customers"""
CHECK_TYPES_SQL = " UNION ALL ".join(
    [f"""SELECT '{tb}' AS table_name, '{c}' AS column_name, 'char_2' AS rule,
  count(*) FILTER (WHERE length(rtrim({c}, ' ')) > 2) AS violations FROM {tb}"""
     for tb, c in STATE_COLUMNS]
    + [f"""SELECT 'products', '{c}', 'integer', count(*) FILTER (WHERE {c} <> floor({c}))
FROM products""" for c in PRODUCT_MEASURES]
    + [f"""SELECT '{tb}', '{c}', 'numeric_10_2', count(*) FILTER (WHERE abs({c}) >= {MONEY_LIMIT})
FROM {tb}""" for tb, c in MONEY_COLUMNS])
CHECK_SOFT_LINKS_SQL = """SELECT product_category_name, count(*) AS products FROM products p
WHERE product_category_name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM category_translation c WHERE c.product_category_name = p.product_category_name)
GROUP BY 1"""
