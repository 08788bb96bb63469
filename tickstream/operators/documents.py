"""Answers rendered as the JSON documents the service returns.

Documents are built with ``to_json`` inside Spark.  Missing prices stay in the
document as JSON null (``ignoreNullFields=false``).  A report document is one
JSON array per report; its size is bounded by the report's hours times the
symbols traded, not by the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP_NULLS = {"ignoreNullFields": "false"}

# Hour starts are written as HTTP dates in GMT, e.g. "Tue, 10 Mar 2026 17:00:00 GMT".
HTTP_DATE = "EEE, dd MMM yyyy HH:mm:ss 'GMT'"

# Text of the service's answer for a symbol without quotes.
NOT_FOUND = "No information about {symbol} in the database..."


def http_date(ts: Column) -> Column:
    """An HTTP date in GMT; the session must be UTC (see ``session.use_utc``)."""
    return F.date_format(ts, HTTP_DATE)


def trade_count_documents(counts: DataFrame) -> DataFrame:
    """(symbol, doc) with doc = {"symbol": ..., "total_trades": ...}."""
    return counts.select("symbol", F.to_json(F.struct("symbol", "total_trades")).alias("doc"))


def top_symbols_document(ranked: DataFrame) -> DataFrame:
    """One row: {"top1": {"cryptocurrency", "total_volume"}, ...}; {} when nothing ranks."""
    entry = F.struct(
        F.col("label").alias("key"),
        F.struct(F.col("symbol").alias("cryptocurrency"), F.col("total_volume").alias("total_volume")).alias("value"),
    )
    return ranked.agg(F.to_json(F.map_from_entries(F.collect_list(entry))).alias("doc"))


def current_price_documents(symbols: DataFrame, prices: DataFrame) -> DataFrame:
    """(symbol, doc) per listed symbol: its prices, or the not-found message."""
    found = F.to_json(
        F.struct(
            F.col("symbol").alias("Cryptocurrency"),
            F.col("buy_price").alias("Buy Price"),
            F.col("sell_price").alias("Sell Price"),
        ),
        KEEP_NULLS,
    )
    prefix, suffix = NOT_FOUND.split("{symbol}")
    missing = F.to_json(F.struct(F.concat(F.lit(prefix), F.col("symbol"), F.lit(suffix)).alias("Message")))
    return (
        symbols.select("symbol")
        .join(prices.select("symbol", "buy_price", "sell_price", F.lit(True).alias("_found")), "symbol", "left")
        .select("symbol", F.when(F.col("_found"), found).otherwise(missing).alias("doc"))
    )


def report_document(name: str, rows: DataFrame, fields: list[str]) -> DataFrame:
    """One row (report, doc) with doc a JSON array of one object per report row."""
    cols = [http_date(F.col(f)).alias(f) if f == "hour_start" else F.col(f) for f in fields]
    return rows.agg(F.to_json(F.collect_list(F.struct(*cols)), KEEP_NULLS).alias("doc")).select(
        F.lit(name).alias("report"), "doc"
    )
