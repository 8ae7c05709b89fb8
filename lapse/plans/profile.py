"""Profiles of the raw tables: sizes, spans, missing timestamps, status mix, selectivity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.columns import ratio_half_up
from lapse.plans.purchases import PERSON, PURCHASE_TABLES_SQL, purchases, rate_sql
from lapse.sources.schemas import LOAD_ORDER
from lapse.sources.tables import Tables

TS = "order_purchase_timestamp"


def order_span(t: Tables) -> DataFrame:
    """Number of distinct order rows and the earliest and latest purchase."""
    return t.orders.distinct().agg(F.count("order_id").alias("total_orders"),
                                   F.min(TS).alias("earliest_order"),
                                   F.max(TS).alias("latest_order"))


def order_null_profile(t: Tables) -> DataFrame:
    """Missing lifecycle timestamps over distinct order rows, in one aggregate."""
    checks = {"null_approved_at": "order_approved_at",
              "null_delivered_carrier": "order_delivered_carrier_date",
              "null_delivered_customer": "order_delivered_customer_date",
              "null_purchase_ts": TS}
    return t.orders.distinct().agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(name) for name, c in checks.items()])


def order_status_counts(t: Tables) -> DataFrame:
    """Distinct order rows per stored status (null is its own status)."""
    return (t.orders.distinct().groupBy("order_status")
            .agg(F.count(F.lit(1)).alias("total_orders"))
            .orderBy(F.desc("total_orders"), F.asc_nulls_first("order_status")))


def repeat_purchase_rate(t: Tables) -> DataFrame:
    """Share of purchasing people with more than one purchase row."""
    per_person = purchases(t, exact=True).groupBy(PERSON).agg(F.count(F.lit(1)).alias("n"))
    agg = per_person.agg(F.count(F.lit(1)).alias("total_customers"),
                         F.count_if(F.col("n") > 1).alias("repeating_customers"))
    return agg.withColumn("repeat_pct",
                          ratio_half_up("repeating_customers", "total_customers"))


def delivered_orders_per_customer_id(t: Tables, status: str = "delivered") -> DataFrame:
    """Order rows of one status per per-order customer id, repeats included.

    This is the selective-filter query of the layout study: with payments or orders
    stored partitioned by the filter column, the scan reads only the matching files.
    """
    return (t.orders.where(F.col("order_status") == F.lit(status))
            .groupBy("customer_id").count())


def filter_selectivity(t: Tables) -> DataFrame:
    """Share of rows per value of order status and payment type, to choose layouts."""
    def profile(df: DataFrame, column: str) -> DataFrame:
        total = df.select(F.count(F.lit(1))).scalar()
        return (df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(column).alias("column_name"), "value", "rows",
                        (F.col("rows") / total).cast("double").alias("share")))
    return profile(t.orders, "order_status").unionByName(profile(t.payments, "payment_type"))


def table_row_counts(t: Tables) -> DataFrame:
    """Rows per table, repeats included, as the loader reports them."""
    counts = [t.table(name).select(F.lit(name).alias("table_name"),
                                   F.lit(1).alias("one"))
              .groupBy("table_name").agg(F.count("one").alias("row_count"))
              for name in LOAD_ORDER]
    return reduce(DataFrame.unionByName, counts)


# Reference SQL (DuckDB dialect).
ORDER_SPAN_SQL = """SELECT count(order_id) AS total_orders,
  min(order_purchase_timestamp) AS earliest_order, max(order_purchase_timestamp) AS latest_order
FROM (SELECT DISTINCT * FROM shop_orders)"""
ORDER_NULL_PROFILE_SQL = """SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE order_approved_at IS NULL) AS null_approved_at,
  count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS null_delivered_carrier,
  count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS null_delivered_customer,
  count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS null_purchase_ts
FROM (SELECT DISTINCT * FROM shop_orders)"""
ORDER_STATUS_COUNTS_SQL = """SELECT order_status, count(*) AS total_orders
FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY order_status"""
REPEAT_PURCHASE_RATE_SQL = f"""WITH {PURCHASE_TABLES_SQL},
per AS (SELECT customer_unique_id, count(*) AS n FROM purchases GROUP BY 1)
SELECT count(*) AS total_customers, count(*) FILTER (WHERE n > 1) AS repeating_customers,
  {rate_sql('count(*) FILTER (WHERE n > 1)', 'count(*)')} AS repeat_pct FROM per"""
DELIVERED_ORDERS_PER_CUSTOMER_ID_SQL = """SELECT customer_id, count(*) AS count
FROM shop_orders WHERE order_status = 'delivered' GROUP BY customer_id"""
FILTER_SELECTIVITY_SQL = """
SELECT 'order_status' AS column_name, order_status AS value, count(*) AS rows,
  count(*) / (SELECT count(*) FROM shop_orders) AS share FROM shop_orders GROUP BY 2
UNION ALL
SELECT 'payment_type', payment_type, count(*),
  count(*) / (SELECT count(*) FROM order_payments) FROM order_payments GROUP BY 2"""
TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in LOAD_ORDER)
