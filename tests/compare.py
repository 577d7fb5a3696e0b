"""Compare a Spark result with the same question asked of DuckDB in SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("db_instances", "db_parameters", "db_tablespaces", "db_datafiles", "db_segments",
          "redo_switches", "alert_lines", "sql_areas", "perf_counters", "job_runs",
          "feature_usage", "schema_objects", "redo_members", "audit_readings", "code_lines", "registry")
AS_OF_SQL = "(SELECT CAST(max(snap_date) + INTERVAL 1 DAY AS TIMESTAMP) FROM db_instances)"


def norm(v):
    if v is None:
        return None
    if isinstance(v, (decimal.Decimal, float)):
        # Ten figures: sums of large doubles depend on the order of their terms.
        return "nan" if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v if abs(v) >= 10**10 else float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql.replace("{as_of}", AS_OF_SQL))
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def rows_of(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, root: str, sql: str):
    scols, srows = rows_of(df)
    dcols, drows = duck(root, sql)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    s = Counter(tuple(norm(v) for v in r) for r in srows)
    d = Counter(tuple(norm(v) for v in r) for r in drows)
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    assert s == d, f"{len(srows)} spark rows vs {len(drows)} sql rows; spark only {only_s}; sql only {only_d}"
    return len(srows)
