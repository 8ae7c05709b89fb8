"""Storage layouts that let Spark skip data instead of indexing it.

* Partitioned by a filter column: an equality filter on that column reads only its
  own folder (``PartitionFilters`` in the scan), the counterpart of an index on a
  selective column.
* Bucketed and sorted by a join key: two tables bucketed alike on the key join
  without shuffling either side, the counterpart of join-key indexes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` under ``path`` with one folder per value of ``column`` (overwrite)."""
    df.write.mode("overwrite").partitionBy(column).parquet(path)


def read_partition(spark: SparkSession, path: str, schema: T.StructType, column: str,
                   value: str) -> DataFrame:
    """Rows of a partitioned folder whose ``column`` equals ``value`` exactly.

    The declared schema keeps the partition column a string (no type inference from
    folder names), and the equality becomes a partition filter.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.where(F.col(column) == F.lit(value)).select(*schema.fieldNames())


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int) -> None:
    """Save ``df`` as catalog table ``table`` at ``path``, bucketed and sorted by ``key``."""
    (df.write.mode("overwrite").format("parquet").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(table))


def bucketed_join(spark: SparkSession, orders: DataFrame, customers: DataFrame, path: str,
                  key: str = "customer_id", buckets: int | None = None) -> DataFrame:
    """Store orders and customers bucketed alike by ``key`` and join them back.

    Both sides keep their bucketing, so the sort-merge join needs no exchange; the
    merge hint keeps small test tables from being broadcast instead.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tag = uuid.uuid4().hex[:10]
    names = (f"orders_by_{key}_{tag}", f"customers_by_{key}_{tag}")
    write_bucketed(orders, names[0], f"{path}/orders", key, buckets)
    write_bucketed(customers, names[1], f"{path}/customers", key, buckets)
    o, c = spark.table(names[0]), spark.table(names[1])
    joined = o.hint("merge").join(c, o[key] == c[key])
    return joined.select(o["order_id"], o[key], c["customer_unique_id"], o["order_status"],
                         o["order_purchase_timestamp"])
