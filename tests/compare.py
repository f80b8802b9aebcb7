"""Row-multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``sf_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), places)
    return v


def normalise(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return con.execute(sql).fetchall()
