"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        if math.isinf(v):
            return (1, str(v))
        return (2, float(f"{v:.9g}"))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v) if abs(v) < 2**53 else v)
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (6, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (7, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return (8, str(v))


def rows_of_spark(df):
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duckdb(con, sql):
    return sorted(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def duckdb_views(folder: str):
    import duckdb
    from pathlib import Path

    con = duckdb.connect()
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con
