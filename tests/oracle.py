"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "cohorts", "drivers", "group_members", "tickets", "risk_events", "timeline", "review_files", "output_files",
    "media_objects", "priority_votes",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def _coarse(value):
    if isinstance(value, float):
        return float(f"{value:.4g}")
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    return value


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _unmatched(got: Counter, want: Counter):
    """Rows left over after pairing rows whose floats agree to a relative 1e-7."""
    extra, missing = list((got - want).elements()), list((want - got).elements())
    pool: dict = {}
    for row in missing:
        pool.setdefault(_coarse(row), []).append(row)
    still = []
    for row in extra:
        bucket = pool.get(_coarse(row), [])
        for i, cand in enumerate(bucket):
            if _close(row, cand):
                bucket.pop(i)
                break
        else:
            still.append(row)
    return still, [r for rows in pool.values() for r in rows]


def assert_same(df, con, sql: str) -> None:
    """The Spark DataFrame and the SQL result hold the same rows, in any order."""
    cols = df.columns
    duck_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert cols == duck_cols, f"columns differ: {cols} vs {duck_cols}"
    got, want = spark_rows(df), duck_rows(con, sql)
    if got != want:
        extra, missing = _unmatched(got, want)
        if extra or missing:
            raise AssertionError(
                f"rows differ: spark {sum(got.values())} duckdb {sum(want.values())}\n"
                f"only in spark: {extra[:5]}\nonly in duckdb: {missing[:5]}"
            )
