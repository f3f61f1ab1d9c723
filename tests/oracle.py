"""Helpers to compare a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``folder``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9) -> None:
    """Equal as multisets of rows, column order as in the Spark result."""
    got = as_multiset([tuple(r) for r in spark_df.collect()], digits)
    want = as_multiset(con.execute(sql).fetchall(), digits)
    only_spark = got - want
    only_duck = want - got
    assert not only_spark and not only_duck, (
        f"only in Spark ({sum(only_spark.values())}): {list(only_spark)[:3]}; "
        f"only in DuckDB ({sum(only_duck.values())}): {list(only_duck)[:3]}"
    )
