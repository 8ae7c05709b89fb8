"""Surrogate keys for tables whose natural id repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.operators.ranking import positions


def with_surrogate_key(df: DataFrame, name: str = "review_pk") -> DataFrame:
    """Add ``name``: the integers 1..n, one per row, exact copies included.

    Rows are numbered in the order of a hash of all columns (then the columns
    themselves), so reruns over the same rows give each row content the same numbers,
    and the numbering is spread over all partitions instead of one sequence.
    """
    cols = df.columns
    order = [F.xxhash64(*cols).asc(), *(F.col(c).asc_nulls_first() for c in cols)]
    keyed = positions(df, order, name)
    return keyed.select(F.col(name).cast("long").alias(name), *cols)
