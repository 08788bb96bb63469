"""Spark schemas of the feed, the envelope and the stored tables.

Every schema is explicit; nothing is inferred from data.  Counts, sizes and ids
are 64-bit and prices are doubles, so an exchange's large order-book ids and
big sizes survive parsing.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One record of the message topic, as a Kafka source or its Parquet copy gives it.
FEED_RECORD = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("record_offset", T.LongType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# One websocket text frame as logged before it is tagged and published.
SOCKET_FRAME = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("frame", T.StringType()),
    ]
)

# One frame as published to a topic folder: value is the envelope's JSON text.
PUBLISHED_ENVELOPE = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# One element of a channel's data array.  Text fields are read as VARIANT so
# that only JSON strings become text (a number in place of a symbol is NULL,
# not "12"); see functions.json.json_string.  The timestamp is read as text and
# parsed with a strict ISO-8601 rule afterwards (see functions.time).
ELEMENT = T.StructType(
    [
        T.StructField("symbol", T.VariantType()),
        T.StructField("id", T.LongType()),
        T.StructField("side", T.VariantType()),
        T.StructField("size", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
    ]
)


def envelope(element: T.StructType) -> T.StructType:
    """The envelope of every record, {"tag", "data": {table, action, data[]}}, with elements of the given type."""
    frame = [
        T.StructField("table", T.VariantType()),
        T.StructField("action", T.VariantType()),
        T.StructField("data", T.ArrayType(element)),
    ]
    return T.StructType([T.StructField("tag", T.VariantType()), T.StructField("data", T.StructType(frame))])


ENVELOPE = envelope(ELEMENT)

# One contract of the instrument channel; updates carry only some of the fields.
INSTRUMENT = T.StructType(
    [
        T.StructField("symbol", T.VariantType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("state", T.VariantType()),
        T.StructField("lastPrice", T.DoubleType()),
        T.StructField("markPrice", T.DoubleType()),
        T.StructField("openInterest", T.LongType()),
        T.StructField("fundingRate", T.DoubleType()),
    ]
)

# One order of the liquidation channel.
LIQUIDATION = T.StructType(
    [
        T.StructField("orderID", T.VariantType()),
        T.StructField("symbol", T.VariantType()),
        T.StructField("side", T.VariantType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("leavesQty", T.LongType()),
    ]
)

TRADE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("side", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

ROLLUP = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("total_trades", T.LongType()),
        T.StructField("trades_volume", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
ROLLUP_KEY = ["symbol", "timestamp"]

QUOTE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("buy_price", T.DoubleType()),
        T.StructField("sell_price", T.DoubleType()),
    ]
)
QUOTE_KEY = ["symbol", "time"]

# The three stored tables as one union, each row tagged with its table name.
STORED_UNION = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("total_trades", T.LongType()),
        T.StructField("trades_volume", T.DoubleType()),
        T.StructField("buy_price", T.DoubleType()),
        T.StructField("sell_price", T.DoubleType()),
    ]
)

# Names of the stored tables, as the service knows them.
MINUTE_TABLE = "ad_hoc_data"
HOUR_TABLE = "precomputed_data"
QUOTE_TABLE = "currency_price_data"

# Partition column added to every stored table: the UTC date of its time key.
DATE_PARTITION = "event_date"
