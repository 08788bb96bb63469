"""Row comparison helpers: Spark results against DuckDB or plain-Python answers."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = [
    "feed_records",
    "socket_frames",
    "subscriptions",
    "watchlist",
    "quote_inserts",
    "stored_minute_rollup",
    "stored_hour_rollup",
    "stored_quotes",
]


def data_dirs(names=("sf0.01", "odd")) -> list[str]:
    """The test-data folders present under TEST_DATA_DIR: whole tables, then the copy with odd rows."""
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, n) for n in names if os.path.isdir(os.path.join(root, n))]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    """Runs ``sql`` with every table of ``data_dir`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return v
    if hasattr(v, "__int__") and not isinstance(v, str):
        return int(v)
    return v


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}") if math.isfinite(v) else str(v)))
        elif isinstance(v, bool):
            out.append((2, v))
        elif isinstance(v, (int,)):
            out.append((3, v))
        elif isinstance(v, datetime):
            out.append((4, v.isoformat()))
        else:
            out.append((5, str(v)))
    return tuple(out)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    return a == b


def same_rows(got, expected, rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality of two row lists, floats compared with a relative tolerance."""
    g = sorted(normalize(got), key=_key)
    e = sorted(normalize(expected), key=_key)
    if len(g) != len(e):
        return False, f"row counts differ: {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return False, f"first difference: {a} != {b}"
    return True, ""
