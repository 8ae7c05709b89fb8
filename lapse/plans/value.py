"""Customer value, revenue over time, purchase sequences and frequency segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.columns import line_amount, month_start, ratio_half_up
from lapse.operators.ranking import positions_within, tiles
from lapse.plans.churn import spend_per_person
from lapse.plans.purchases import (
    DELIVERED, PERSON, PURCHASE_TABLES_SQL, TS, order_spend, purchases, rate_sql,
)
from lapse.sources.tables import Tables


def top_customers_by_value(t: Tables, k: int = 20) -> DataFrame:
    """The ``k`` people with the highest lifetime spend; null spend sorts as largest.

    ``orderBy().limit()`` is planned as a distributed top-k (each partition keeps its
    best ``k``), so only ``k`` rows ever meet in one place; ranks are then numbered
    over those ``k`` rows.
    """
    order = [F.col("total_spend").desc_nulls_first(), F.col(PERSON).asc()]
    top = spend_per_person(t).select(PERSON, "total_spend").orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", PERSON, "total_spend")


def monthly_revenue(t: Tables, status: str = DELIVERED) -> DataFrame:
    """``order_month, total_revenue`` over distinct order rows of ``status`` with items.

    Customers play no part. Items are pre-summed per order before the join.
    """
    orders = (t.orders.where(F.col("order_status") == F.lit(status)).distinct()
              .select("order_id", month_start(TS).alias("order_month")))
    return (orders.join(order_spend(t), "order_id").groupBy("order_month")
            .agg(F.sum("spend").cast("decimal(21,2)").alias("total_revenue")))


def monthly_revenue_change(t: Tables) -> DataFrame:
    """Revenue per month and the change from the previous month present (gaps not filled).

    The window runs over one row per month, a table bounded by the calendar.
    """
    w = Window.orderBy("order_month")
    prev = F.lag("total_revenue").over(w)
    return (monthly_revenue(t)
            .select("order_month", "total_revenue", prev.alias("previous_month_revenue"))
            .withColumn("mom_change", F.col("total_revenue") - F.col("previous_month_revenue"))
            .orderBy("order_month"))


def revenue_by_category(t: Tables, status: str = DELIVERED) -> DataFrame:
    """Revenue and number of orders of ``status`` per English product category.

    Items without a translated category share the row with a null category. Items are
    reduced to one row per order and category before they meet the orders; an order id
    with several distinct order rows counts its revenue once for each, as in
    ``monthly_revenue``.
    """
    orders = t.orders.where(F.col("order_status") == F.lit(status)).distinct().groupBy(
        "order_id").agg(F.count("*").alias("copies"))
    english = t.products.join(t.categories, "product_category_name").select(
        "product_id", F.col("product_category_name_english").alias("category"))
    lines = t.items.distinct().join(english, "product_id", "left").groupBy(
        "order_id", "category").agg(F.sum(line_amount()).alias("spend"))
    return orders.join(lines, "order_id").groupBy("category").agg(
        F.count("*").alias("orders"),
        F.sum(F.col("spend") * F.col("copies")).cast("decimal(21,2)").alias("revenue"))


def cumulative_revenue(t: Tables) -> DataFrame:
    """Revenue per month and its running total since the first month."""
    w = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return (monthly_revenue(t)
            .withColumn("cumulative_revenue", F.sum("total_revenue").over(w))
            .orderBy("order_month"))


def order_sequence(t: Tables, people: DataFrame | None = None) -> DataFrame:
    """Number each person's purchase rows 1, 2, ... by purchase time, then order id.

    With ``people``, only theirs.

    Uses the distributed row numbering, so a person with a huge share of all orders is
    spread over many tasks instead of one window partition.
    """
    rows = purchases(t, exact=True).select(PERSON, "order_id", TS)
    if people is not None:
        rows = rows.join(people, PERSON, "left_semi")
    seq = positions_within(rows, [PERSON], [F.col(TS).asc(), F.col("order_id").asc()],
                           "order_seq")
    return seq.select(PERSON, "order_id", TS, F.col("order_seq").cast("int"))


def top_order_sequence(t: Tables, k: int = 20) -> DataFrame:
    """The ``k`` purchase rows with the highest per-person order number.

    They belong to the ``k`` people with the most purchases, so only those are numbered.
    """
    top = orders_per_person(t).orderBy(F.desc("order_count"), PERSON).limit(k)
    return order_sequence(t, F.broadcast(top)).orderBy(F.desc("order_seq"), PERSON, "order_id").limit(k)


def orders_per_person(t: Tables) -> DataFrame:
    return purchases(t, exact=True).groupBy(PERSON).agg(F.count(F.lit(1)).alias("order_count"))


def frequency_segments(t: Tables, segments: int = 5) -> DataFrame:
    """Equal-count segments of people by number of purchases, described by size and range."""
    tiled = tiles(orders_per_person(t), [F.col("order_count").asc(), F.col(PERSON).asc()],
                  segments, "frequency_segment")
    agg = tiled.groupBy("frequency_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.min("order_count").alias("min_orders"), F.max("order_count").alias("max_orders"),
        F.sum("order_count").alias("_sum"))
    return (agg.withColumn("avg_orders", ratio_half_up("_sum", "customers", 2, scale=1))
            .drop("_sum").orderBy("frequency_segment"))


def monthly_active_people(t: Tables) -> DataFrame:
    """Exact distinct people and distinct orders with a purchase in each month."""
    rows = purchases(t, exact=False).withColumn("order_month", month_start(TS))
    return (rows.groupBy("order_month")
            .agg(F.count_distinct(PERSON).alias("active_people"),
                 F.count_distinct("order_id").alias("purchases"))
            .orderBy("order_month"))


# Reference SQL (DuckDB dialect).
TOP_CUSTOMERS_BY_VALUE_SQL = f"""WITH {PURCHASE_TABLES_SQL},
spend AS (SELECT customer_unique_id, sum(spend) AS total_spend FROM purchases_with_items
          GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_spend DESC NULLS FIRST, customer_unique_id)
            AS INTEGER) AS rank, customer_unique_id, total_spend
FROM spend ORDER BY total_spend DESC NULLS FIRST, customer_unique_id LIMIT 20"""
_MONTHLY_REVENUE_SQL = """monthly AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS order_month,
         sum(i.spend) AS total_revenue
  FROM (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered') o
  JOIN order_spend i USING (order_id) GROUP BY 1)"""
MONTHLY_REVENUE_CHANGE_SQL = f"""WITH {PURCHASE_TABLES_SQL}, {_MONTHLY_REVENUE_SQL}
SELECT order_month, total_revenue,
  lag(total_revenue) OVER (ORDER BY order_month) AS previous_month_revenue,
  total_revenue - lag(total_revenue) OVER (ORDER BY order_month) AS mom_change
FROM monthly"""
CUMULATIVE_REVENUE_SQL = f"""WITH {PURCHASE_TABLES_SQL}, {_MONTHLY_REVENUE_SQL}
SELECT order_month, total_revenue,
  sum(total_revenue) OVER (ORDER BY order_month ROWS UNBOUNDED PRECEDING) AS cumulative_revenue
FROM monthly"""
ORDER_SEQUENCE_SQL = f"""WITH {PURCHASE_TABLES_SQL}
SELECT customer_unique_id, order_id, ts AS order_purchase_timestamp,
  CAST(row_number() OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id) AS INTEGER)
    AS order_seq
FROM purchases"""
TOP_ORDER_SEQUENCE_SQL = f"""SELECT * FROM ({ORDER_SEQUENCE_SQL})
ORDER BY order_seq DESC, customer_unique_id, order_id LIMIT 20"""
FREQUENCY_SEGMENTS_SQL = f"""WITH {PURCHASE_TABLES_SQL},
per AS (SELECT customer_unique_id, count(*) AS order_count FROM purchases GROUP BY 1),
tiled AS (SELECT *, CAST(ntile(5) OVER (ORDER BY order_count, customer_unique_id) AS INTEGER)
                    AS frequency_segment FROM per)
SELECT frequency_segment, count(*) AS customers, min(order_count) AS min_orders,
  max(order_count) AS max_orders,
  {rate_sql('sum(order_count)', 'count(*)', 2, 1)} AS avg_orders
FROM tiled GROUP BY 1"""
MONTHLY_ACTIVE_PEOPLE_SQL = """WITH purchases AS (
  SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp AS ts
  FROM shop_orders o JOIN customers c USING (customer_id)
  WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL)
SELECT CAST(date_trunc('month', ts) AS TIMESTAMP) AS order_month,
  count(DISTINCT customer_unique_id) AS active_people, count(DISTINCT order_id) AS purchases
FROM purchases GROUP BY 1"""
REVENUE_BY_CATEGORY_SQL = """SELECT t.product_category_name_english AS category,
  count(DISTINCT o.order_id) AS orders, CAST(sum(i.price + i.freight_value) AS DECIMAL(21,2)) AS revenue
FROM (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered') o
JOIN (SELECT DISTINCT * FROM order_items) i USING (order_id)
LEFT JOIN products p USING (product_id)
LEFT JOIN category_translation t USING (product_category_name) GROUP BY 1"""
