"""Compare a Spark result with a SQL statement run by DuckDB on the same files.

Used by the test suites: each job's SQL states what it computes in plain SQL,
and the Spark job must return the same multiset of rows and the same columns.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame

from bazaarspark.sources.tables import SHOP_TABLES, table_path


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("dec", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", float(f"{value:.9g}"))
    if isinstance(value, int):
        return ("num", float(value)) if abs(value) < 2**53 else ("int", value)
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def duckdb_rows(sql: str, source_dir: str, tables=SHOP_TABLES):
    """Run ``sql`` in DuckDB with each table registered as a view by name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(source_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare_with_sql(df: DataFrame, sql: str, source_dir: str, tables=SHOP_TABLES):
    """Return a list of differences between ``df`` and ``sql`` (empty if equal)."""
    rows = df.collect()
    cols = df.columns
    want_cols, want_rows = duckdb_rows(sql, source_dir, tables)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in want_cols]:
        problems.append(f"columns differ: spark={cols} sql={want_cols}")
    got = Counter(_norm(tuple(r)) for r in rows)
    want = Counter(_norm(tuple(r)) for r in want_rows)
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        problems.append(f"rows differ: spark={len(rows)} sql={len(want_rows)}; "
                        f"only in spark: {extra}; only in sql: {missing}")
    return problems


def assert_same_as_sql(df: DataFrame, sql: str, source_dir: str, tables=SHOP_TABLES):
    problems = compare_with_sql(df, sql, source_dir, tables)
    assert not problems, "\n".join(problems)
