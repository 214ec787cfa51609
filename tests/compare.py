"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb
import pandas as pd

TABLES = ["meetings", "sessions", "drivers", "laps", "positions", "stints",
          "pit", "weather", "session_result", "championship_drivers",
          "api_responses", "driver_standings"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM "
                    f"read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in list(v))
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    try:
        from decimal import Decimal
        if isinstance(v, Decimal):
            return round(float(v), digits) + 0.0
    except ImportError:
        pass
    return v


def rows_of_spark(df, digits=6):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def rows_of_duck(con, sql, digits=6):
    res = con.execute(sql)
    return [tuple(_norm(v, digits) for v in r) for r in res.fetchall()]


def diff(a, b):
    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).items())[:5], list((cb - ca).items())[:5]
