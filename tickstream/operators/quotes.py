"""Buy and sell quotes per symbol and trade instant.

The quote job splits trades into their Buy and Sell sides and pairs them at
the same (symbol, instant).  The stored quote table keeps one row per key with
each side's highest price; that is a plain two-phase aggregate, so a burst of
trades at one instant is combined before the shuffle and never multiplied out.
The raw pairing is kept as its own operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.joins import broadcast_if_small

BUY = "Buy"
SELL = "Sell"


def split_sides(trades: DataFrame) -> DataFrame:
    """Trades whose side is exactly 'Buy' or 'Sell', as (symbol, time, side, price)."""
    return trades.where(F.col("side").isin(BUY, SELL)).select(
        "symbol", F.col("timestamp").alias("time"), "side", "price"
    )


def pair_sides(sides: DataFrame) -> DataFrame:
    """Every buy with every sell of the same symbol and instant, unmatched sides kept alone.

    This is a full outer equi-join on (symbol, time), written as a left outer
    join plus an anti-join: AQE can split a hot key of either across tasks, but
    not of a full outer join.  Rows with a NULL symbol or time match nothing and
    come out alone.
    """
    keys = ["symbol", "time"]
    buys = sides.where(F.col("side") == BUY).select(*keys, F.col("price").alias("buy_price"))
    sells = sides.where(F.col("side") == SELL).select(*keys, F.col("price").alias("sell_price"))
    cols = ["symbol", "time", "buy_price", "sell_price"]
    with_buys = buys.join(sells, keys, "left").select(*cols)
    sells_only = sells.join(buys.select(*keys), keys, "left_anti").withColumn("buy_price", F.lit(None).cast("double"))
    return with_buys.unionByName(sells_only.select(*cols))


def quotes(sides: DataFrame) -> DataFrame:
    """One row per (symbol, time): the highest Buy and the highest Sell price there."""
    return (
        sides.where(F.col("symbol").isNotNull() & F.col("time").isNotNull())
        .groupBy("symbol", "time")
        .agg(
            F.max(F.when(F.col("side") == BUY, F.col("price"))).alias("buy_price"),
            F.max(F.when(F.col("side") == SELL, F.col("price"))).alias("sell_price"),
        )
    )


def latest_quotes(quote_rows: DataFrame) -> DataFrame:
    """Each symbol's newest quote row, however old; either side may be NULL.

    ``max`` over a struct led by ``time`` picks the newest row in a two-phase
    aggregate, so a symbol with a third of all quotes is reduced per partition
    before the shuffle instead of being sorted in one task.
    """
    newest = F.max(F.struct("time", "buy_price", "sell_price")).alias("q")
    return quote_rows.groupBy("symbol").agg(newest).select(
        "symbol", F.col("q.time").alias("time"), F.col("q.buy_price").alias("buy_price"),
        F.col("q.sell_price").alias("sell_price"),
    )


def latest_filled(quote_rows: DataFrame) -> DataFrame:
    """Each symbol's newest non-NULL buy price and newest non-NULL sell price, looked up apart."""
    def newest(side: str):
        return F.max(F.when(F.col(side).isNotNull(), F.struct("time", side)))[side].alias(side)

    return quote_rows.groupBy("symbol").agg(newest("buy_price"), newest("sell_price"))


def current_price(quote_rows: DataFrame, symbols: DataFrame | None = None) -> DataFrame:
    """Newest buy and sell price per symbol; with ``symbols``, only those, and none if unknown.

    The symbol list is applied before the aggregate with a size-checked
    broadcast semi-join, so quotes of other symbols are dropped at the scan.
    """
    rows = quote_rows
    if symbols is not None:
        rows = rows.join(broadcast_if_small(symbols.select("symbol")), "symbol", "left_semi")
    return latest_quotes(rows).select("symbol", "buy_price", "sell_price")


def highest_prices(rows: DataFrame) -> DataFrame:
    """One row per key, each side keeping its greatest non-NULL price.

    Every column but the two prices is part of the key.  Max is idempotent and
    order-free, so repeating or splitting a batch changes nothing, and a NULL
    never erases a stored price.
    """
    prices = ["buy_price", "sell_price"]
    keys = [c for c in rows.columns if c not in prices]
    return rows.groupBy(*keys).agg(*(F.max(c).alias(c) for c in prices))
