"""Row-multiset comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def canonical(value):
    if value is None:
        return ("<null>",)
    if isinstance(value, float):
        return ("<nan>",) if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (bool, int)):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(canonical(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(canonical(v) for v in value)
    return str(value)


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same_rows(df, sf_dir: str, sql: str) -> None:
    """The DataFrame holds exactly the SQL's rows (as a multiset) on the SQL's columns."""
    cols, expected = duckdb_rows(sf_dir, sql)
    rows = df.collect()
    index = [df.columns.index(c) for c in cols]
    left = sorted((tuple(canonical(r[i]) for i in index) for r in rows), key=repr)
    right = sorted((tuple(canonical(v) for v in r) for r in expected), key=repr)
    if left != right:
        missing = [r for r in right if r not in left][:3]
        extra = [r for r in left if r not in right][:3]
        raise AssertionError(f"{len(left)} vs {len(right)} rows; missing {missing}; extra {extra}")
