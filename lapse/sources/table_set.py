"""Stored tables that change together, and erasing people from them."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.functions.columns import cutoff
from lapse.session import work_folder
from lapse.sources import files


class TableSet:
    """Parquet tables under one folder whose new versions take effect in one step.

    A pointer file names the current version of every table. Readers see all tables as they
    were before a change or all as they are after it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._made: set[str] = set()

    def locations(self) -> dict[str, str]:
        text = files.read_text(self.spark, f"{self.path}/_TABLES")
        return json.loads(text) if text else {}

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{self.locations()[name]}")

    def write(self, tables: dict[str, DataFrame]) -> dict[str, str]:
        """Write new versions, which nobody reads until they are committed."""
        version = f"v-{uuid.uuid4().hex}"
        for name, rows in tables.items():
            self._made.add(f"{version}/{name}")
            rows.write.parquet(f"{self.path}/{version}/{name}")
        return {name: f"{version}/{name}" for name in tables}

    def commit(self, written: dict[str, str]) -> list[str]:
        """Make written versions the current ones and remove those they replace.

        Only versions that this object wrote are removed. Paths of older ones are returned, so
        whoever runs the job can remove them once no reader needs them.
        """
        before = self.locations()
        files.write_text(self.spark, f"{self.path}/_TABLES", json.dumps(before | written))
        replaced = {before[name] for name in written if name in before}
        for location in replaced & self._made:
            files.delete_own(self.spark, f"{self.path}/{location}")
        return [f"{self.path}/{location}" for location in sorted(replaced - self._made)]


PEOPLE_TABLES = ("customers", "shop_orders", "order_items", "order_payments", "order_reviews")


def erase_inactive_people(store: TableSet, days: int = 730) -> tuple[DataFrame, list[str]]:
    """Erase people whose latest order of any status is over ``days`` days before the snapshot.

    With them go their customer rows, the orders on these, and the items, payments and reviews
    of these orders. People without orders stay, as do rows with null or unknown ids. All five
    tables change in one step, or none if the counts don't add up or the job stops before.

    Returns rows before, erased and left per table, and the folders of older versions that
    still hold erased rows because another run wrote them.
    """
    spark = store.spark
    tables = {name: store.read(name) for name in PEOPLE_TABLES}
    customers, orders = tables["customers"], tables["shop_orders"]
    # Ids of erased people are kept only while this runs.
    work = work_folder(spark, "erased-ids")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.distinct().write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    try:
        latest = orders.groupBy("customer_id").agg(F.max("order_purchase_timestamp").alias("ts"))
        people = customers.where("customer_unique_id is not null").select(
            "customer_id", "customer_unique_id").distinct().join(latest, "customer_id").groupBy(
            "customer_unique_id").agg(F.max("ts").alias("ts"))
        snapshot = orders.select(F.max("order_purchase_timestamp")).scalar()
        gone = {"customer_unique_id": stored(people.where(
            F.col("ts") < cutoff(snapshot, days)).select("customer_unique_id"), "people")}
        gone["customer_id"] = stored(customers.join(
            gone["customer_unique_id"], "customer_unique_id", "left_semi").select("customer_id"),
            "customers")
        gone["order_id"] = stored(orders.join(
            gone["customer_id"], "customer_id", "left_semi").select("order_id"), "orders")
        keys = dict.fromkeys(PEOPLE_TABLES, "order_id") | {
            "customers": "customer_unique_id", "shop_orders": "customer_id"}
        written = store.write({name: rows.join(gone[keys[name]], keys[name], "left_anti").select(
            rows.columns) for name, rows in tables.items()})
        counts = []
        for name, rows in tables.items():
            erased = rows.join(gone[keys[name]], keys[name], "left_semi").count()
            left = spark.read.parquet(f"{store.path}/{written[name]}").count()
            counts.append((name, rows.count(), erased, left))
        if any(before != erased + left for _, before, erased, left in counts):
            raise RuntimeError(f"rows before, erased and left do not add up: {counts}")
        older = store.commit(written)
    finally:
        files.delete_own(spark, work)
    return spark.createDataFrame(
        counts, "table_name string, rows_before long, rows_erased long, rows_left long"), older


# Reference SQL (DuckDB dialect).
_ERASED = {
    "customers": "customer_unique_id IN (SELECT customer_unique_id FROM people)",
    "shop_orders": "customer_id IN (SELECT customer_id FROM gone_customers)",
} | dict.fromkeys(PEOPLE_TABLES[2:], "order_id IN (SELECT order_id FROM gone_orders)")
ERASE_INACTIVE_PEOPLE_SQL = """WITH people AS (
  SELECT customer_unique_id FROM shop_orders JOIN customers USING (customer_id)
  WHERE customer_unique_id IS NOT NULL GROUP BY 1
  HAVING max(order_purchase_timestamp)
    < (SELECT max(order_purchase_timestamp) FROM shop_orders) - INTERVAL 730 DAY),
gone_customers AS (
  SELECT customer_id FROM customers WHERE customer_unique_id IN (SELECT * FROM people)),
gone_orders AS (
  SELECT order_id FROM shop_orders WHERE customer_id IN (SELECT * FROM gone_customers))
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS rows_before,
  count(*) FILTER (coalesce({erased}, false)) AS rows_erased,
  count(*) FILTER (NOT coalesce({erased}, false)) AS rows_left FROM {name}"""
    for name, erased in _ERASED.items())
