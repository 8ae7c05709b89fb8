"""Compare a Spark DataFrame with the result of reference SQL run in DuckDB."""

from __future__ import annotations

import decimal

import duckdb
import numpy as np
import pandas as pd

from lapse.sources.schemas import LOAD_ORDER


def _plain(v):
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if np.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for record in df.astype(object).itertuples(index=False):
        out.append(tuple(None if (not isinstance(x, (list, tuple, np.ndarray)) and pd.isna(x))
                         else _plain(x) for x in record))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(folder: str, views: dict[str, pd.DataFrame] | None = None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    if folder:
        for name in LOAD_ORDER:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    for name, frame in (views or {}).items():
        con.register(name, frame)
    return con


def assert_same(spark_df, sql: str, con) -> None:
    got = spark_df.toPandas()
    expected = con.execute(sql).df()
    assert list(got.columns) == list(expected.columns)
    assert rows(got) == rows(expected)
