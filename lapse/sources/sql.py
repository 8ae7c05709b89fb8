"""Ad-hoc SQL over the tables registered under their own names."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame

from lapse.sources.tables import Tables


def run_sql(t: Tables, text: str) -> DataFrame:
    """Register every table as a view and run ``text`` (Spark SQL dialect)."""
    t.register()
    return t.spark.sql(text)


def run_sql_file(t: Tables, path: str) -> DataFrame:
    with open(path, encoding="utf-8") as handle:
        return run_sql(t, handle.read())


def packaged_query(name: str) -> str:
    """Text of a query shipped with the library, e.g. ``revenue_by_category``."""
    return resources.files("lapse.sources.queries").joinpath(f"{name}.sql").read_text("utf-8")
