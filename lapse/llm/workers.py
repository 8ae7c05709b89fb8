"""What Python workers hold: values built once for all batches, and the rows of a batch."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

_built: tuple[Any, Any] = (None, None)


def build_once(key: str, build: Callable[[], Any]) -> Any:
    """The value of build() for this key.

    A worker serves one job after another, so it keeps the latest value only: memory that an
    earlier operator needed is free for the next one.
    """
    global _built
    if _built[0] != key:
        _built = (None, None)
        _built = (key, build())
    return _built[1]


def texts_in_small_batches(spark: SparkSession, rows: int = 500) -> None:
    """From now on, the session hands Python at most this many rows at once.

    Spark's default of 10,000 suits numbers. That many texts take a lot of memory twice, in the
    worker and outside the JVM's heap, and neither gives it back.
    """
    if not 0 < int(spark.conf.get(_BATCH_ROWS)) <= rows:
        spark.conf.set(_BATCH_ROWS, rows)
