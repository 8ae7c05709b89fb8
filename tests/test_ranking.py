"""Distributed positions and tiles equal ROW_NUMBER and NTILE, whatever the partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lapse.operators.ranking import positions, positions_within, tile_of, tiles


def _frame(spark, n, keys, seed):
    rng = random.Random(seed)
    rows = [(f"id{i:05d}", rng.randrange(keys), rng.choice([None, 1.5, 2.5, 3.0]))
            for i in range(n)]
    return spark.createDataFrame(rows, "id string, k int, v double")


@pytest.mark.parametrize("parts", [None, 1, 3, 16])
def test_positions_match_row_number(spark, parts):
    df = _frame(spark, 500, 7, parts or 0)
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.position for r in positions(df, order, num_partitions=parts).collect()}
    ref = {r.id: r.rn for r in df.select(
        "id", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert got == ref


def test_positions_within_hot_group(spark):
    # One group holds most rows, as a wholesale account would.
    rows = [("hot" if i % 10 else f"g{i}", f"o{i:05d}", i % 37) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, id string, t int")
    order = [F.col("t").asc(), F.col("id").asc()]
    got = {r.id: r.position for r in positions_within(df, ["g"], order, num_partitions=8)
           .collect()}
    ref = {r.id: r.rn for r in df.select(
        "id", F.row_number().over(Window.partitionBy("g").orderBy(*order)).alias("rn"))
        .collect()}
    assert got == ref


@pytest.mark.parametrize("n,k", [(0, 4), (1, 5), (3, 5), (10, 4), (39, 5), (101, 4)])
def test_tiles_match_ntile(spark, n, k):
    df = spark.createDataFrame([(f"p{i:03d}", i % 3) for i in range(n)], "id string, x int")
    order = [F.col("x").asc(), F.col("id").asc()]
    got = {r.id: r.t for r in tiles(df, order, k, "t", num_partitions=4).collect()}
    ref = {r.id: r.t for r in df.select("id", F.ntile(k).over(Window.orderBy(*order))
                                        .alias("t")).collect()}
    assert got == ref


def test_tile_formula_sizes(spark):
    df = spark.range(1, 24).select(F.col("id").alias("pos"))
    sizes = (df.select(tile_of(F.col("pos"), F.lit(23), 5).alias("t")).groupBy("t").count()
             .orderBy("t").collect())
    assert [r["count"] for r in sizes] == [5, 5, 5, 4, 4]
