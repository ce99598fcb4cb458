"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, f"{x:.9g}" if isinstance(x, float) else str(x)) for x in row)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel_tol: float = 1e-12) -> None:
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol), (ra, re_)
            else:
                assert x == y, (ra, re_)


def assert_matches_sql(df: DataFrame, sql: str, folder: str, rel_tol: float = 1e-12) -> None:
    cols, expected = duckdb_rows(sql, folder)
    assert df.columns == cols, (df.columns, cols)
    assert_same_rows(spark_rows(df), expected, rel_tol)
