"""Exact row positions and equal-count tiles without a single-partition window.

``ROW_NUMBER() OVER (ORDER BY ...)`` and ``NTILE`` over a whole table make Spark move
every row into one partition. These operators give the same numbers with the work
spread over all partitions:

1. range-partition the rows on the sort keys and sort inside each partition;
2. number rows inside each partition (``monotonically_increasing_id`` counts up in
   partition order) and tag the partition id;
3. write the tagged rows to the shared checkpoint folder, because range bounds come
   from sampling and a recomputation could move rows between partitions;
4. add the number of rows in all earlier partitions, from a table with one row per
   partition (bounded by the partition count, so it is safe to broadcast).

Sort keys should form a total order (append a unique id), otherwise tied rows get
positions in an arbitrary but fixed order and all meet in one partition. With a unique id
at the end, the rows of one hot value spread over several.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.session import work_folder

_PART, _LOCAL, _OFFSET, _START = "_rank_part", "_rank_local", "_rank_offset", "_rank_start"


def materialize(df: DataFrame, purpose: str = "ranked") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used where later steps must see exactly the same rows, even after an executor
    loss: the written table cuts the lineage, is compressed column by column, and
    costs one job (a row checkpoint would need a cache or a second computation).
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def positions(df: DataFrame, order_by: Sequence[Column], name: str = "position",
              num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the global order ``order_by``."""
    # Without an explicit count, adaptive execution may merge neighbouring ranges; the
    # merged partitions stay in key order, so the numbering below still holds.
    ranged = (df.repartitionByRange(num_partitions, *order_by) if num_partitions
              else df.repartitionByRange(*order_by))
    ordered = ranged.sortWithinPartitions(*order_by)
    tagged = (ordered
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_LOCAL, F.monotonically_increasing_id()
                          - F.col(_PART).cast("long") * F.lit(1 << 33)))
    tagged = materialize(tagged)
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy(_PART).count()
               .select(_PART, F.coalesce(F.sum("count").over(earlier), F.lit(0))
                       .alias(_OFFSET)))
    return (tagged.join(F.broadcast(offsets), _PART)
            .withColumn(name, F.col(_LOCAL) + F.col(_OFFSET) + 1)
            .drop(_PART, _LOCAL, _OFFSET))


def positions_within(df: DataFrame, by: Sequence[str], order_by: Sequence[Column],
                     name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``by`` group.

    Equivalent to ``row_number() OVER (PARTITION BY by ORDER BY order_by)``. Rows are
    numbered globally in ``(by, order_by)`` order, then each group's first position is
    subtracted. The group starts come from a partial aggregate, and the join back is
    split by adaptive execution when one group holds a large share of the rows.
    """
    keyed = positions(df, [*(F.col(c).asc_nulls_first() for c in by), *order_by],
                      "_rank_global", num_partitions)
    starts = keyed.groupBy(*by).agg(F.min("_rank_global").alias(_START))
    cond = [keyed[c].eqNullSafe(starts[c]) for c in by]
    joined = keyed.join(starts, cond).select(
        keyed["*"], (F.col("_rank_global") - F.col(_START) + 1).alias(name))
    return joined.drop("_rank_global")


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """Tile number (1..tiles) of a 1-based position among ``total`` rows, as NTILE gives it.

    With ``q, r = divmod(total, tiles)`` the first ``r`` tiles hold ``q + 1`` rows and
    the rest ``q``.
    """
    q = F.floor(total / F.lit(tiles)).cast("long")
    r = total - q * F.lit(tiles)
    big = r * (q + 1)
    first = F.floor((position - 1) / (q + 1)).cast("long") + 1
    rest = r + F.floor((position - 1 - big) / F.greatest(q, F.lit(1))).cast("long") + 1
    return F.when(position <= big, first).otherwise(rest).cast("int")


def tiles(df: DataFrame, order_by: Sequence[Column], k: int, name: str,
          num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: ``NTILE(k) OVER (ORDER BY order_by)`` computed without one partition."""
    ranked = positions(df, order_by, "_tile_pos", num_partitions)
    total = ranked.select(F.count(F.lit(1))).scalar()
    return ranked.withColumn(name, tile_of(F.col("_tile_pos"), total, k)).drop("_tile_pos")
