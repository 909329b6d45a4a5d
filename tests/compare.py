"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

INPUT_TABLES = ("flight_legs", "flight_files", "segment_rows", "aircraft_codes", "metar_obs", "route_list",
                "pos_responses")


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        s = v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
        return s.replace("+00:00", "")
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return round(float(v), 6)
    except ImportError:
        pass
    return v


def rows_multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, tables_dir: str, sql: str, max_show: int = 5):
    """Return an empty string when equal, else a short description of the difference."""
    cols, expected = duck_rows(tables_dir, sql)
    got_cols = spark_df.columns[: len(cols)]
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = [tuple(r) for r in spark_df.select(*got_cols).collect()]
    a, b = rows_multiset(got), rows_multiset(expected)
    if a == b:
        return ""
    only_spark = list((a - b).elements())[:max_show]
    only_sql = list((b - a).elements())[:max_show]
    return (f"rows differ: spark {sum(a.values())}, sql {sum(b.values())}; "
            f"only in spark {only_spark}; only in sql {only_sql}")
