"""Time-bucketed rollups: trade count and notional volume per symbol and bucket.

``window`` aligns buckets to the UTC epoch, so a bucket's ``timestamp`` is its
start and empty buckets have no row.  The aggregate runs in two phases: each
input partition combines its own rows per (symbol, bucket) before the shuffle,
so a symbol that holds a third of all trades sends at most one partial row per
bucket and partition, not its raw trades.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE = "1 minute"
HOUR = "1 hour"


def notional(size: Column, price: Column) -> Column:
    """size × price as a double."""
    return size.cast("double") * price


def rollup(trades: DataFrame, duration: str, lateness: str | None = None) -> DataFrame:
    """Count and volume per (symbol, ``duration`` bucket) of trade rows.

    Rows with a NULL symbol or timestamp are dropped.  ``lateness`` declares an
    event-time watermark for streaming inputs, which bounds state and drops
    rows later than it.
    """
    valid = trades.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
    if lateness:
        valid = valid.withWatermark("timestamp", lateness)
    return (
        valid.groupBy("symbol", F.window("timestamp", duration).alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("total_trades"),
            F.sum(notional(F.col("size"), F.col("price"))).alias("trades_volume"),
        )
        .select(
            "symbol",
            F.col("total_trades").cast("bigint").alias("total_trades"),
            F.col("trades_volume").cast("double").alias("trades_volume"),
            F.col("bucket.start").alias("timestamp"),
        )
    )


def epoch_floor(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket holding ``ts``, aligned to the UTC epoch as ``window`` is."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def rollups_by_grain(trades: DataFrame, grains_s: dict[str, int]) -> DataFrame:
    """Several rollups from one pass over ``trades``, tagged by a ``grain`` column.

    Each trade is given one bucket per grain and a single two-phase aggregate
    groups by (grain, symbol, bucket), so the input is read and parsed once and
    shuffled once.  Every grain is still computed from the trades themselves.
    ``grains_s`` maps a grain name to its bucket length in seconds, e.g. {"minute": 60}.
    """
    valid = trades.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
    grains = F.array(
        *[
            F.struct(F.lit(name).alias("grain"), epoch_floor(F.col("timestamp"), secs).alias("bucket"))
            for name, secs in grains_s.items()
        ]
    )
    tagged = valid.select("symbol", notional(F.col("size"), F.col("price")).alias("notional"), F.inline(grains))
    return tagged.groupBy("grain", "symbol", "bucket").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_trades"),
        F.sum("notional").cast("double").alias("trades_volume"),
    ).select("grain", "symbol", "total_trades", "trades_volume", F.col("bucket").alias("timestamp"))


def grain(rollups: DataFrame, name: str) -> DataFrame:
    """One grain of ``rollups_by_grain`` in the rollup columns."""
    return rollups.where(F.col("grain") == name).select("symbol", "total_trades", "trades_volume", "timestamp")


def minute_rollup(trades: DataFrame, lateness: str | None = None) -> DataFrame:
    return rollup(trades, MINUTE, lateness)


def hour_rollup(trades: DataFrame, lateness: str | None = None) -> DataFrame:
    """Hour buckets computed from trades, not from minute rollups."""
    return rollup(trades, HOUR, lateness)


def candles(trades: DataFrame, order: Sequence[str], duration: str = MINUTE) -> DataFrame:
    """Opening, highest, lowest and closing price and the volume per (symbol, ``duration`` bucket).

    ``order`` names the columns that put trades of one instant in order.  The
    first and last trade are the least and greatest row of (time, order, price),
    so they are found by the same two-phase aggregate as the sums, and no
    symbol's trades are ever sorted or gathered in one task.
    """
    placed = F.struct("timestamp", *order, "price")
    return (
        trades.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("symbol", F.window("timestamp", duration).alias("bucket"))
        .agg(
            F.min(placed)["price"].alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max(placed)["price"].alias("close"),
            F.sum(notional(F.col("size"), F.col("price"))).alias("trades_volume"),
        )
        .select("symbol", F.col("bucket.start").alias("timestamp"), "open", "high", "low", "close", "trades_volume")
    )


def rolling_totals(buckets: DataFrame, span_s: int) -> DataFrame:
    """Each rollup row with the totals of its symbol over the ``span_s`` seconds that end with its bucket.

    Buckets without trades have no row and add nothing.  The window orders a symbol's
    buckets, whose number the clock bounds, and not its trades.
    """
    span = Window.partitionBy("symbol").orderBy(F.unix_seconds("timestamp")).rangeBetween(1 - span_s, 0)
    return buckets.select(
        "symbol", "timestamp", F.sum("total_trades").over(span).alias("total_trades"), F.sum("trades_volume").over(span).alias("trades_volume")
    )


def floor_to_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, whatever the session zone."""
    return F.window(ts, HOUR).start


def preview(rollups: DataFrame, n: int = 15) -> DataFrame:
    """The first ``n`` rows in key order (symbol by code point, then time): a top-k, not a sort."""
    return rollups.orderBy("symbol", "timestamp").limit(n)


def scan_symbol_range(rollups: DataFrame, symbol: str, start, end) -> DataFrame:
    """One symbol's rows with ``start <= timestamp <= end``; both ends included."""
    return rollups.where(
        (F.col("symbol") == symbol) & (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") <= F.lit(end))
    )


def scan_time_range(rollups: DataFrame, start, end) -> DataFrame:
    """All symbols' rows with ``start <= timestamp < end``."""
    return rollups.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
