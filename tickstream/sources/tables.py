"""Readers for the tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Readers select only the columns the jobs
use, so Parquet scans read no other column chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream import schemas

FEED_RECORDS = "feed_records"
SOCKET_FRAMES = "socket_frames"
SUBSCRIPTIONS = "subscriptions"
WATCHLIST = "watchlist"
QUOTE_INSERTS = "quote_inserts"
STORED_MINUTE_ROLLUP = "stored_minute_rollup"
STORED_HOUR_ROLLUP = "stored_hour_rollup"
STORED_QUOTES = "stored_quotes"

DEFAULT_WATCHLIST = "default"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message topic: partition, offset, append time, topic and the raw value bytes."""
    return read_table(spark, data_dir, FEED_RECORDS).select(*schemas.FEED_RECORD.fieldNames())


def socket_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SOCKET_FRAMES).select(*schemas.SOCKET_FRAME.fieldNames())


def subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SUBSCRIPTIONS).select("tag", "uri", "arg", "arg_pos")


def watchlist_symbols(spark: SparkSession, data_dir: str, list_name: str = DEFAULT_WATCHLIST) -> DataFrame:
    """The distinct symbols of one named watchlist, as a one-column DataFrame."""
    return (
        read_table(spark, data_dir, WATCHLIST)
        .where(F.col("list_name") == list_name)
        .select("symbol")
        .where(F.col("symbol").isNotNull())
        .distinct()
    )


def quote_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, QUOTE_INSERTS).select(
        "line_no", "symbol", "time", "buy_price", "sell_price"
    )


def _stored_rollup(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name).select(
        "symbol",
        F.col("total_trades").cast("bigint").alias("total_trades"),
        F.col("trades_volume").cast("double").alias("trades_volume"),
        "timestamp",
    )


def stored_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute rollups kept by an earlier run, counts widened to BIGINT."""
    return _stored_rollup(spark, data_dir, STORED_MINUTE_ROLLUP)


def stored_hour_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_rollup(spark, data_dir, STORED_HOUR_ROLLUP)


def stored_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes kept by an earlier run; 32-bit prices widened exactly to DOUBLE."""
    return read_table(spark, data_dir, STORED_QUOTES).select(
        "symbol",
        "time",
        F.col("buy_price").cast("double").alias("buy_price"),
        F.col("sell_price").cast("double").alias("sell_price"),
    )
