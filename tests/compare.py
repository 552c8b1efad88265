"""Multiset comparison of a Spark result with the rows DuckDB returns for the same question."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = [
    "definition_files", "feed_pages", "job_catalog", "job_params", "run_history", "active_runs",
    "job_inventory", "folder_inventory", "job_temporary", "job_error", "job_blacklist", "blacklist_inventory",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    if Path(f"{data_dir}/embeddings.parquet").exists():
        con.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{data_dir}/embeddings.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, data_dir: str, sql: str, columns: list[str] | None = None):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    cols = columns or s_cols
    si = [s_cols.index(c) for c in cols]
    di = [d_cols.index(c) for c in cols]
    s = Counter(tuple(_norm(r[i]) for i in si) for r in s_rows)
    d = Counter(tuple(_norm(r[i]) for i in di) for r in d_rows)
    only_s = s - d
    only_d = d - s
    assert not only_s and not only_d, (
        f"{sum(only_s.values())} rows only in Spark, e.g. {list(only_s)[:3]}; "
        f"{sum(only_d.values())} only in DuckDB, e.g. {list(only_d)[:3]}"
    )
    return sum(s.values())
