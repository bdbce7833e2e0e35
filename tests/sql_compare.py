"""Comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt

import duckdb

TABLES = ("batches", "export_files", "export_records", "rosters")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()), key=repr)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)
