"""Compare a Spark result with the result of a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

INPUT_TABLES = [
    "ticks", "tick_lines", "mtx_cells", "mtx_shapes", "mtx_lines", "candle_specs", "mm_specs",
]


def duck_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is dt.date:
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for r in df.itertuples(index=False):
        out.append(tuple(None if (not isinstance(x, str) and pd.isna(x)) else _norm(x) for x in r))
    return out


def assert_same(spark_df, ref: pd.DataFrame, rel: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(ref.columns), (list(got.columns), list(ref.columns))
    a = sorted(rows(got), key=repr_key)
    b = sorted(rows(ref), key=repr_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)


def repr_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)
