"""Key tables whose size decides how they are joined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one or two numbers each, so some tens of megabytes.
SENT_KEYS = 1_000_000


def sent_if_small(keys: DataFrame) -> DataFrame:
    """The stored keys, marked for sending to all workers if there are few enough.

    More keys than that are joined by a shuffle or as Spark sees fit.
    """
    keys = keys.checkpoint()
    return F.broadcast(keys) if keys.count() <= SENT_KEYS else keys
