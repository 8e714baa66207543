"""Compare a Spark result with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import re

import duckdb
import pandas as pd


def duckdb_result(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


NUMBER = re.compile(r"-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?")


def same_text(a: str, b: str, rel: float) -> bool:
    """Equal texts, where numbers within them may differ by the tolerance."""
    numbers = zip(NUMBER.findall(a), NUMBER.findall(b))
    close = all(math.isclose(float(x), float(y), rel_tol=rel) for x, y in numbers)
    return close and NUMBER.sub("#", a) == NUMBER.sub("#", b)


def _cell(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("0null",)
        return ("1num", v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("2ts", v.isoformat())
    try:
        if pd.isna(v):
            return ("0null",)
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return ("3bool", bool(v))
    if isinstance(v, int):
        return ("1num", float(v)) if abs(v) < 2**53 else ("4int", v)
    return ("5str", str(v))


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_cell(v.item() if hasattr(v, "item") else v) for v in rec))
    return sorted(out, key=repr)


def spark_result(df) -> pd.DataFrame:
    """The rows of a Spark DataFrame; integers stay integers in columns with nulls."""
    return df.toArrow().to_pandas(integer_object_nulls=True)


def same_rows(a, b, rel: float = 1e-9) -> int:
    """Assert that two Spark DataFrames hold the same rows, numbers within a tolerance."""
    return compare(spark_result(a), spark_result(b), rel)


def assert_same_rows(spark_df, sql: str, folder: str, rel: float = 1e-9) -> int:
    """Assert the Spark DataFrame and the reference SQL return the same rows."""
    return compare(spark_result(spark_df), duckdb_result(sql, folder), rel)


def compare(got: pd.DataFrame, want: pd.DataFrame, rel: float) -> int:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = rows_of(got, got.columns), rows_of(want, want.columns)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        for cx, cy in zip(x, y):
            if cx[0] == "1num" and cy[0] == "1num":
                assert math.isclose(cx[1], cy[1], rel_tol=rel, abs_tol=1e-12), (x, y)
            elif cx[0] == cy[0] == "5str" and cx != cy:
                assert same_text(cx[1], cy[1], rel), (x, y)
            else:
                assert cx == cy, (x, y)
    return len(a)
