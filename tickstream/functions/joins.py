"""Size-checked broadcast.

A side is broadcast only when its size is known to be small; otherwise the
join is left to the planner (sort-merge with AQE skew splitting, or a
broadcast AQE chooses from run-time sizes).  The size is checked in two ways:

1. the optimizer's size estimate, read from file metadata without running a
   job; it is trusted only under ``BROADCAST_PLAN_BYTES``, far below any
   broadcast limit even if the data inflates many times when decompressed.
   Estimates through a generator (``explode``) can undercount, so callers pass
   configuration tables and their filters or projections, never the feed;
2. otherwise a row count, capped at ``max_rows + 1``, which is an action and
   meant for configuration tables and small aggregates, never for the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor.
BROADCAST_ROW_LIMIT = 100_000
# Largest optimizer size estimate trusted without counting rows.
BROADCAST_PLAN_BYTES = 1 << 20


def _estimated_bytes(df: DataFrame) -> int | None:
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it is known to be small, else ``df`` unchanged."""
    if df.isStreaming:
        return df
    estimate = _estimated_bytes(df)
    if estimate is not None and estimate <= BROADCAST_PLAN_BYTES:
        return F.broadcast(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
