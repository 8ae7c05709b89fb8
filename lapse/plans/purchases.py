"""The shared building blocks: snapshot, purchases and per-order spend.

A *purchase* is an order whose status is exactly ``delivered``, resolved through its
per-order ``customers`` row to the person (``customer_unique_id``). Orders without a
customer row, and customer rows without a person, drop out. The *snapshot* is the latest
purchase timestamp over all orders, whatever their status.

Spend is ``price + freight_value`` over item lines, never payment values.

Two populations exist on purpose: all purchases, and purchases that have item lines.
Analyses of spend use the second one throughout, including for last-order dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions.columns import line_amount
from lapse.sources.tables import Tables

PERSON = "customer_unique_id"
TS = "order_purchase_timestamp"
DELIVERED = "delivered"


def snapshot(t: Tables) -> Column:
    """Latest purchase timestamp over every order row (a scalar subquery)."""
    return t.orders.select(F.max(TS)).scalar()


def purchases(t: Tables, status: str = DELIVERED, exact: bool = True) -> DataFrame:
    """One row per joined (order row, customer row) pair of the given status.

    ``exact=True`` keeps distinct rows only, so repeated exports do not count twice;
    consumers that only take minima, maxima or distinct people pass ``exact=False``
    and skip that work, since repeats cannot change their answer. Each side is
    de-duplicated before the join (exact copies collapse in map-side partial
    aggregates, spread by all columns), which leaves the join on ``customer_id`` free
    to be split by adaptive execution should one id hold a large share of the rows.

    Columns: customer_unique_id, customer_id, order_id, order_purchase_timestamp,
    customer_state, plus every other order and customer column when ``exact``.
    """
    orders = t.orders.where(F.col("order_status") == F.lit(status))
    customers = t.customers.where(F.col(PERSON).isNotNull())
    if exact:
        return orders.distinct().join(customers.distinct(), "customer_id")
    orders = orders.select("order_id", "customer_id", TS)
    customers = customers.select("customer_id", PERSON, "customer_state")
    return orders.join(customers, "customer_id")


def order_spend(t: Tables) -> DataFrame:
    """Spend per order over its distinct item lines: ``order_id, spend, lines``.

    Items are the largest table, so they are dealt out by order once: dropping copies,
    summing and joining by order all use that partitioning. An order has few lines, so
    none is large. ``spend`` is null when no line has both amounts.
    """
    lines = t.items.repartition("order_id").distinct()
    return (lines.groupBy("order_id")
            .agg(F.sum(line_amount()).alias("spend"), F.count(F.lit(1)).alias("lines")))


def purchases_with_items(t: Tables, status: str = DELIVERED) -> DataFrame:
    """Distinct purchase rows that have item lines, with the order's ``spend``.

    Summing ``spend`` over these rows equals summing line amounts over the joined
    (purchase row, item line) pairs.
    """
    base = purchases(t, status, exact=True).select(PERSON, "order_id", TS, "customer_state")
    return base.join(order_spend(t), "order_id")


# Reference SQL (DuckDB dialect) for the shared building blocks, over tables registered
# under their own names. Analyses append their own query after these common tables.
PURCHASE_TABLES_SQL = """
snapshot AS (SELECT max(order_purchase_timestamp) AS s FROM shop_orders),
purchases AS (
  SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp AS ts, c.customer_state
  FROM (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered') o
  JOIN (SELECT DISTINCT * FROM customers WHERE customer_unique_id IS NOT NULL) c
    USING (customer_id)),
order_spend AS (
  SELECT order_id, sum(price + freight_value) AS spend
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
purchases_with_items AS (
  SELECT p.*, i.spend FROM purchases p JOIN order_spend i USING (order_id))
"""


def rate_sql(num: str, den: str, digits: int = 2, scale: int = 100) -> str:
    """SQL for ``scale * num / den`` rounded half up, matching ``ratio_half_up``."""
    unit = 10 ** digits
    return (f"CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"((CAST({num} AS HUGEINT) * {2 * unit * scale} + ({den})) // (2 * ({den}))) "
            f"/ {float(unit)} END")
