"""Compare a Spark result with DuckDB running equivalent SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A connection with a view for every table of the folder."""
    con = duckdb.connect()
    for name in sorted(os.listdir(tables_dir)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name)}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, float(f"{v:.10g}"))
    if hasattr(v, "isoformat"):
        return (3, pd.Timestamp(v).isoformat())
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (5, tuple((k, _norm(x)) for k, x in sorted(v.items())))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return (6, int(v))
    if isinstance(v, int):
        return (2, float(f"{float(v):.10g}"))
    return (7, str(v))


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    res = con.execute(sql)
    return [tuple(_norm(x) for x in r) for r in res.fetchall()]


def assert_same(spark_df, con, sql: str, ordered: bool = False) -> None:
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    if not ordered:
        got, want = sorted(got), sorted(want)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
