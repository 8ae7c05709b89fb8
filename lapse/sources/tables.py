"""Reading the marketplace tables from a folder of Parquet files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lapse.sources.schemas import LOAD_ORDER, RAW


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` under its declared schema, columns by name."""
    schema = schema or RAW[name]
    df = spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*schema.fieldNames())


class Tables:
    """The nine marketplace tables of one data set, read lazily.

    Build it from a folder (``Tables.read``) or from DataFrames (``Tables.of``), e.g.
    small hand-made inputs. Each table is read at most once per instance; Spark prunes
    columns and pushes filters into every scan.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames = dict(frames or {})

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Tables":
        return cls(spark, folder=folder)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, frames=frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name!r} was not given")
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("order_payments")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("order_reviews")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("category_translation")

    @cached_property
    def geolocation(self) -> DataFrame:
        return self.table("geolocation")

    def all(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in LOAD_ORDER}

    def register(self) -> None:
        """Register every table as a temporary view under its own name."""
        for name, df in self.all().items():
            df.createOrReplaceTempView(name)
