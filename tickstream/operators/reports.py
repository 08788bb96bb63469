"""The service's questions over the minute and hour rollups.

Every question takes the rollup as a DataFrame (a stored table or one computed
from the feed) and an ``as_of`` instant.  Ranges apply to the bucket start.
Bounds are computed once in Python and become literals, so a stored table
partitioned by date prunes its scan.  Answers are lazy DataFrames; nothing is
collected and no symbol is looped over.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.joins import broadcast_if_small
from tickstream.functions.time import floor_hour, floor_minute, hours, minutes, to_utc, ts_lit

# The service ranks at most this many symbols of its default watchlist, the length of that list.
TOP_CAP = 4


def _check_non_negative(name: str, value: int) -> None:
    if value < 0:
        raise ValueError(f"{name} must not be negative, got {value}")


def recent_minutes_bounds(as_of, n_minutes: int) -> tuple[datetime, datetime]:
    """[M − n min, M − 1 min] with M = as_of floored to the minute: n whole minutes."""
    _check_non_negative("minutes", n_minutes)
    m = floor_minute(to_utc(as_of))
    return m - minutes(n_minutes), m - minutes(1)


def _in_recent_minutes(as_of, n_minutes: int):
    lo, hi = recent_minutes_bounds(as_of, n_minutes)
    return (F.col("timestamp") >= ts_lit(lo)) & (F.col("timestamp") <= ts_lit(hi))


def trade_count(minute_rollup: DataFrame, symbols: DataFrame, n_minutes: int, as_of=None) -> DataFrame:
    """Trades of each listed symbol in the last ``n_minutes`` whole minutes; 0 when none.

    The open minute is excluded.  The symbol list is small and size-checked,
    so it is broadcast to filter the rollup before the aggregate; the
    aggregate then has at most one row per listed symbol.
    """
    listed = broadcast_if_small(symbols.select("symbol"))
    counted = (
        minute_rollup.where(_in_recent_minutes(as_of, n_minutes))
        .join(listed, "symbol", "left_semi")
        .groupBy("symbol")
        .agg(F.sum("total_trades").alias("n"))
    )
    return listed.join(counted, "symbol", "left").select(
        "symbol", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("total_trades")
    )


def trade_count_all(minute_rollup: DataFrame, n_minutes: int, as_of=None) -> DataFrame:
    """The recent-trades count of every symbol in the rollup, 0 when it had none recently.

    One conditional aggregate, no join.
    """
    in_range = _in_recent_minutes(as_of, n_minutes)
    return minute_rollup.groupBy("symbol").agg(
        F.sum(F.when(in_range, F.col("total_trades")).otherwise(F.lit(0))).cast("bigint").alias("total_trades")
    )


def volume_since(minute_rollup: DataFrame, as_of=None, until: bool = False) -> DataFrame:
    """Volume per symbol over minute buckets after M − 1 h (strictly).

    With ``until``, buckets after M are left out; otherwise there is no upper
    bound, as the service asks, and later buckets count.
    """
    m = floor_minute(to_utc(as_of))
    cond = F.col("timestamp") > ts_lit(m - hours(1))
    if until:
        cond = cond & (F.col("timestamp") <= ts_lit(m))
    return minute_rollup.where(cond).groupBy("symbol").agg(F.sum("trades_volume").alias("total_volume"))


def watchlist_volume(minute_rollup: DataFrame, symbols: DataFrame, as_of=None, until: bool = False) -> DataFrame:
    """Each listed symbol with its last-hour volume, 0.0 when it has none; the name is kept."""
    listed = broadcast_if_small(symbols.select("symbol"))
    volumes = volume_since(minute_rollup.join(listed, "symbol", "left_semi"), as_of, until)
    return listed.join(volumes, "symbol", "left").select(
        "symbol", F.coalesce(F.col("total_volume"), F.lit(0.0)).alias("total_volume")
    )


def rank_top(volumes: DataFrame, n: int) -> DataFrame:
    """The ``n`` largest volumes, ties by symbol; rank, label 'top<rank>', volume rounded to cents.

    Ordering uses the unrounded volume; rounding (half away from zero) comes
    after.  ``orderBy().limit()`` plans as a top-k that keeps ``n`` rows per
    partition, so only those reach the single ranking task.
    """
    _check_non_negative("n", n)
    top = volumes.orderBy(F.col("total_volume").desc(), F.col("symbol").asc()).limit(n)
    order = Window.orderBy(F.col("total_volume").desc(), F.col("symbol").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "symbol",
        "total_volume",
    ).select(
        "rank",
        F.concat(F.lit("top"), F.col("rank").cast("string")).alias("label"),
        "symbol",
        F.round("total_volume", 2).alias("total_volume"),
    )


def top_symbols(
    minute_rollup: DataFrame,
    symbols: DataFrame | None,
    n: int = TOP_CAP,
    as_of=None,
    until: bool = False,
    cap: int | None = None,
) -> DataFrame:
    """Top symbols by last-hour volume.

    With ``symbols``, the candidates are that list (absent ones count 0.0) and
    at most ``cap`` are kept if it is given; with ``symbols=None`` every traded symbol ranks.
    """
    _check_non_negative("n", n)
    if symbols is None:
        candidates = volume_since(minute_rollup, as_of, until)
    else:
        candidates = watchlist_volume(minute_rollup, symbols, as_of, until)
    keep = min(n, cap) if cap is not None else n
    return rank_top(candidates, keep)


def hour_range(as_of, n_hours: int) -> tuple[datetime, datetime]:
    """[H − n h, H) with H = as_of floored to the hour: n whole hours before the current one."""
    h = floor_hour(to_utc(as_of))
    return h - hours(n_hours), h


def _last_hours(hour_rollup: DataFrame, as_of, n_hours: int) -> DataFrame:
    lo, hi = hour_range(as_of, n_hours)
    return hour_rollup.where((F.col("timestamp") >= ts_lit(lo)) & (F.col("timestamp") < ts_lit(hi)))


def hourly_trades(hour_rollup: DataFrame, as_of=None, n_hours: int = 6) -> DataFrame:
    """Trades per symbol and hour over the ``n_hours`` whole hours before the current one."""
    return _last_hours(hour_rollup, as_of, n_hours).select(
        "symbol", F.col("timestamp").alias("hour_start"), "total_trades"
    )


def hourly_volume(hour_rollup: DataFrame, as_of=None, n_hours: int = 6, per_hour: bool = True) -> DataFrame:
    """Volume per symbol and hour, or with ``per_hour=False`` one total per symbol."""
    rows = _last_hours(hour_rollup, as_of, n_hours)
    if per_hour:
        return rows.select("symbol", F.col("timestamp").alias("hour_start"), "trades_volume")
    return rows.groupBy("symbol").agg(F.sum("trades_volume").alias("trades_volume"))


def hourly_totals(hour_rollup: DataFrame, as_of=None, n_hours: int = 12) -> DataFrame:
    """Market-wide trades and volume per hour over the ``n_hours`` whole hours before the current one."""
    return (
        _last_hours(hour_rollup, as_of, n_hours)
        .groupBy(F.col("timestamp").alias("hour_start"))
        .agg(
            F.sum("total_trades").cast("bigint").alias("total_trades"),
            F.sum("trades_volume").alias("trades_volume"),
        )
    )


def two_grains(start: datetime, end: datetime) -> tuple[tuple[datetime, datetime], list[tuple[datetime, datetime]]]:
    """Splits [start, end) into its whole hours and the minutes before and after them; each range excludes its end."""
    first, last = floor_hour(start + hours(1) - timedelta(microseconds=1)), floor_hour(end)
    if first >= last:
        return (start, start), [(start, end)]
    return (first, last), [(start, first), (last, end)]


def range_totals(parts: Sequence[DataFrame]) -> DataFrame:
    """Trades and volume per symbol over rollup rows of any grain that together cover a range once."""
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy("symbol").agg(F.sum("total_trades").alias("total_trades"), F.sum("trades_volume").alias("trades_volume"))
