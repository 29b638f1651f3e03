"""Compare a Spark result with the same question asked of DuckDB.

DuckDB reads the stored Parquet tables as views named after the tables, so
the SQL shares no code with the Spark plan under test.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return v
    if hasattr(v, "__float__") and not isinstance(v, (bool, str, int)):
        return round(float(v), digits)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def _alike(a, b, digits: int) -> bool:
    """Equal but for the last digit of a number, which may be rounded either way."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_alike(x, y, digits) for x, y in zip(a, b, strict=True))
    return a == b or isinstance(a, float) and isinstance(b, float) and abs(a - b) < 1.5 * 10 ** -digits


def assert_same_rows(spark_df, root: str, sql: str, digits: int = 6, ordered: bool = False):
    cols, expected = duckdb_rows(root, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got, expected = ([tuple(_norm(x, digits) for x in r) for r in rows] for rows in (spark_df.collect(), expected))
    if not ordered:
        g, e = Counter(got), Counter(expected)
        got, expected = (sorted((x - y).elements(), key=repr) for x, y in ((g, e), (e, g)))
    assert _alike(tuple(got), tuple(expected), digits), _diff(Counter(got), Counter(expected))


def _diff(g: Counter, e: Counter) -> str:
    extra = list((g - e).items())[:5]
    missing = list((e - g).items())[:5]
    return f"only in spark: {extra}\nonly in duckdb: {missing}"
