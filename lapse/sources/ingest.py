"""Reading raw exports under declared schemas and typing product measures.

CSV exports are read as text with quoting rules that keep commas, doubled quotes and
line breaks inside a field, bound to the declared columns **by header name** (never by
position), and then cast. Every record keeps what its text has beyond its values and whether
all values fit their types, so a load can set aside the ones that don't, with their text, and
account for every row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapse.operators.checks import has_fraction
from lapse.sources.schemas import PRODUCT_MEASURES, RAW

#: Texts that exports write for a missing value; an empty field is missing too.
MISSING = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
           "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


#: Columns that records carry besides those of their table: the texts that cannot be told from
#: the values (see ``record_text``), and whether a value does not fit its type.
RECORD, UNPARSABLE = "_record", "_unparsable"


def _parsed(text: Column, kind: T.DataType) -> Column:
    """The value of a field, null if it does not fit; 40.0 is a whole number."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.IntegerType):
        number = text.try_cast("decimal(38,10)")
        return F.when(number == F.floor(number), number.try_cast("int"))
    return text.try_cast(kind)


def _untold(text: Column, value: Column, kind: T.DataType) -> Column:
    """The text of a field, null if its value is written just so."""
    told = text.eqNullSafe(value.cast("string"))
    if isinstance(kind, T.DoubleType):  # grouping makes -0.0 and 0.0 one value
        told &= value.isNull() | (value != 0)
    return F.when(~told, text)


def record_text(table: str) -> Column:
    """The CSV text of a record of ``table``, from its values and ``_record``."""
    names, untold = RAW[table].names, F.col(RECORD)
    fields = [F.coalesce(untold[i], F.col(name).cast("string")).alias(name)
              for i, name in enumerate(names)]
    return F.coalesce(untold[len(names)], F.to_csv(F.struct(*fields), {
        "quote": '"', "escape": '"', "quoteAll": "true", "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false"}))


def read_records(spark: SparkSession, path: str, table: str, multi_line: bool = False
                 ) -> DataFrame:
    """The columns of ``table`` from a headed CSV export, with ``_record`` and ``_unparsable``.

    ``multi_line`` is needed for review texts with quoted line breaks; it makes each
    file one split, so it is enabled only for that table. Text is kept as it is: spaces,
    quotes and line breaks. Empty fields and those in ``MISSING`` are null. A record is
    unparsable if a value does not fit its type or the number of fields is wrong.

    ``_record`` holds a text for each field that its value does not give back (01037, NA), and
    last the whole text of a record with a wrong number of fields. It is null for most records,
    so rows are hardly larger than their values when they are moved.
    """
    schema = RAW[table]
    options = {"header": True, "multiLine": multi_line, "quote": '"', "escape": '"'}
    header = spark.read.options(**options).csv(path).columns
    missing = [name for name in schema.names if name not in header]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    malformed = "_malformed"
    text = spark.read.options(**options, mode="PERMISSIVE", columnNameOfCorruptRecord=malformed
                              ).schema(T.StructType([T.StructField(name, T.StringType())
                                                     for name in [*header, malformed]])).csv(path)
    columns, untold, unfit = [], [], F.col(malformed).isNotNull()
    for field in schema.fields:
        given = F.when(~F.col(field.name).isin("", *MISSING), F.col(field.name))
        value = _parsed(given, field.dataType)
        unfit |= given.isNotNull() & value.isNull()
        columns.append(value.alias(field.name))
        untold.append(_untold(F.col(field.name), value, field.dataType))
    untold.append(F.col(malformed))
    record = F.when(F.coalesce(*untold).isNotNull(), F.array(*untold))
    return text.select(*columns, record.alias(RECORD), unfit.alias(UNPARSABLE))


def read_csv_export(spark: SparkSession, path: str, table: str,
                    multi_line: bool = False) -> DataFrame:
    """The typed columns of a headed CSV export; values that do not fit are null."""
    return read_records(spark, path, table, multi_line).select(*RAW[table].names)


def measure_as_int(c) -> F.Column:
    """A float-written measure as int: null when it has a fraction or no int holds it."""
    col = F.col(c) if isinstance(c, str) else c
    whole = ~has_fraction(col) & (col >= INT_MIN) & (col <= INT_MAX)
    return F.when(whole, col.cast("int"))


def typed_products(products: DataFrame) -> DataFrame:
    """Products with integer measures and ``type_error`` set when any measure had a fraction."""
    bad = [F.coalesce(has_fraction(F.col(m)), F.lit(False)) for m in PRODUCT_MEASURES]
    return products.select(
        "product_id", "product_category_name",
        *[measure_as_int(m).alias(m) for m in PRODUCT_MEASURES],
        F.greatest(*bad).alias("type_error"))


# Reference SQL (DuckDB dialect).
CSV_INGEST_SQL = "SELECT product_id, product_category_name, " + ", ".join(
    f"CASE WHEN {m} = floor({m}) THEN CAST({m} AS INTEGER) END AS {m}"
    for m in PRODUCT_MEASURES) + ", " + " OR ".join(
    f"coalesce({m} <> floor({m}), false)" for m in PRODUCT_MEASURES) + \
    " AS type_error FROM products"


# File-name suffix of each table's CSV exports: a table is read from all files named
# "*<suffix>.csv" in the export folder.
EXPORT_SUFFIXES = {
    "category_translation": "category_name_translation",
    "sellers": "sellers_dataset",
    "products": "products_dataset",
    "customers": "customers_dataset",
    "shop_orders": "orders_dataset",
    "order_items": "order_items_dataset",
    "order_payments": "order_payments_dataset",
    "order_reviews": "order_reviews_dataset",
    "geolocation": "geolocation_dataset",
}


def find_exports(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Paths of all files in ``folder`` matching ``*<suffix>.csv``, by name."""
    jvm = spark._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*{suffix}.csv")
    fs = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    paths = sorted(str(status.getPath().toString()) for status in found)
    if not paths:
        raise FileNotFoundError(f"no *{suffix}.csv in {folder}")
    return paths


def export_records(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The records of all nine tables from the CSV exports in ``folder`` (``read_records``).

    A table can come in several files, each with its own header and column order. Only
    review exports carry quoted line breaks, so only they are read multi-line (a multi-line
    CSV file cannot be split across tasks).
    """
    return {name: reduce(DataFrame.unionByName, [
        read_records(spark, path, name, multi_line=(name == "order_reviews"))
        for path in find_exports(spark, folder, suffix)])
        for name, suffix in EXPORT_SUFFIXES.items()}


def read_csv_exports(spark: SparkSession, folder: str):
    """All nine tables from the CSV exports in ``folder``, as ``Tables``."""
    from lapse.sources.tables import Tables
    return Tables.of(spark, **{name: records.select(*RAW[name].names)
                               for name, records in export_records(spark, folder).items()})
