"""Appending batches and merging re-sent orders into a stored table."""

from __future__ import annotations

import uuid
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.sources import files

ORDER_TIMESTAMPS = ("order_purchase_timestamp", "order_approved_at",
                    "order_delivered_carrier_date", "order_delivered_customer_date",
                    "order_estimated_delivery_date")


def append_rows(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Append ``batch`` to the Parquet table at ``path``, binding columns by name.

    The batch is re-ordered to the stored column order first, so a batch with its
    columns in another order can never shift values into the wrong column.
    """
    stored_columns = spark.read.parquet(path).columns
    missing = [c for c in stored_columns if c not in batch.columns]
    if missing:
        raise ValueError(f"batch lacks columns {missing}")
    batch.select(*stored_columns).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def collapse_orders(df: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per ``key``: the most complete version of a re-sent order.

    Preference: most non-null timestamps, then the greatest status, then the latest
    delivery date, then the remaining columns (so the choice is deterministic). Done as
    a ``max`` over a struct, which aggregates partially on the map side, so a key with
    very many versions never gathers in one task.
    """
    cols = df.columns
    filled = sum(F.col(c).isNotNull().cast("int") for c in ORDER_TIMESTAMPS)
    rest = [c for c in cols if c not in (key, "order_status", "order_delivered_customer_date")]
    best = F.max(F.struct(filled.alias("_filled"), F.col("order_status"),
                          F.col("order_delivered_customer_date"),
                          *[F.col(c) for c in rest]))
    return df.groupBy(key).agg(best.alias("_best")).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in cols if c != key]).select(*cols)


class VersionedTable:
    """A Parquet table replaced atomically: versions in sub-folders, one pointer file.

    Readers follow the pointer, so they see the old version or the new one, never a
    partly written table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    @property
    def _pointer(self) -> str:
        return f"{self.path}/_CURRENT"

    def current(self) -> str | None:
        name = files.read_text(self.spark, self._pointer)
        return f"{self.path}/{name.strip()}" if name else None

    def read(self) -> DataFrame:
        location = self.current()
        if location is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.parquet(location)

    def replace(self, df: DataFrame) -> DataFrame:
        name = f"v-{uuid.uuid4().hex}"
        df.write.mode("overwrite").parquet(f"{self.path}/{name}")
        files.write_text(self.spark, self._pointer, name)
        return self.read()


def upsert(table: VersionedTable, batch: DataFrame, key: str = "order_id",
           collapse=collapse_orders) -> DataFrame:
    """Merge ``batch`` into ``table`` by ``key``: batch rows replace, new keys are added.

    Both sides are first collapsed to one row per key. Applying the same batch twice
    gives the same table, since the second merge replaces rows by themselves.
    """
    incoming = collapse(batch, key)
    kept = table.read().join(incoming.select(key), key, "left_anti")
    return table.replace(kept.unionByName(incoming))
