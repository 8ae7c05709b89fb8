"""Column helpers: exact rounding, calendar months, labels and zone-free elapsed time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from lapse.functions import (
    cohort_label, cohort_label_padded, cutoff, months_apart, ratio_half_up, whole_days,
    whole_seconds,
)


def test_ratio_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1, 8), (1, 200), (2, 3), (0, 5), (3, 0), (1, 3)], "a long, b long")
    got = [r.r for r in df.select(ratio_half_up("a", "b").alias("r")).collect()]
    assert got == [12.5, 0.5, 66.67, 0.0, None, 33.33]
    three = df.select(ratio_half_up("a", "b", 3, scale=1).alias("r")).collect()
    assert [r.r for r in three] == [0.125, 0.005, 0.667, 0.0, None, 0.333]


def test_elapsed_time_ignores_the_session_time_zone(spark):
    rows = [(datetime(2017, 10, 14, 12, 0), datetime(2017, 10, 15, 12, 0)),
            (datetime(2018, 1, 31, 23, 0), datetime(2018, 2, 2, 1, 0)),
            (datetime(2018, 4, 20, 12, 0), datetime(2018, 10, 17, 12, 0))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        # Sao Paulo moved its clocks forward on 2017-10-15, so a zoned difference of
        # the first pair is 23 hours.
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = [(r.d, r.s) for r in df.select(whole_days("a", "b").alias("d"),
                                             whole_seconds("a", "b").alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(1, 86400), (1, 93600), (180, 180 * 86400)]


def test_months_labels_and_cutoff(spark):
    df = spark.createDataFrame([(datetime(2022, 1, 31, 23, 0), datetime(2022, 2, 1, 1, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(months_apart("b", "a").alias("m"), cohort_label_padded("b").alias("p"),
                  cohort_label("a").alias("l"),
                  cutoff(F.col("b"), 180).alias("c")).first()
    assert r.m == 1 and r.p == "February  2022" and r.l == "January 2022"
    assert r.c == datetime(2021, 8, 5, 1, 0)


def test_cutoff_is_wall_clock_days_in_any_zone(spark):
    df = spark.createDataFrame([(datetime(2018, 4, 20, 12, 0),)], "s timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        # 180 days back from here crosses the 2018-02-18 clock change in Sao Paulo.
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        c = df.select(cutoff(F.col("s"), 180).alias("c")).first().c
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert c == datetime(2017, 10, 22, 12, 0)
