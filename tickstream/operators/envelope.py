"""From topic records to trade rows.

A record's value is UTF-8 JSON ``{"tag": connection, "data": frame}``; a
channel frame is ``{"table", "action", "data": [elements]}``.  Every step is a
column expression over one ``from_json`` with the fixed envelope schema, so a
record is parsed once and the whole chain stays in one whole-stage-codegen
stage with no shuffle.  Batch and streaming DataFrames go through the same
functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream import schemas
from tickstream.functions.json import (
    is_whole,
    json_string,
    parse_strict,
    read_whole,
    utf8_text,
)
from tickstream.functions.time import parse_iso_instant

INSTRUMENT = "instrument"
INSERT = "insert"
TRADE_CHANNEL = "trade"

POSITION = ["kafka_partition", "record_offset"]


def _position_cols(records: DataFrame) -> list[str]:
    return [c for c in POSITION if c in records.columns]


# The element array with each element kept as its raw JSON text.
_RAW_ELEMENTS = T.StructType(
    [T.StructField("data", T.StructType([T.StructField("data", T.ArrayType(T.StringType()))]))]
)


def element_array(text: Column, message: Column, element: T.StructType = schemas.ELEMENT) -> Column:
    """The record's element array, one struct per element (NULL for a non-object element).

    Spark's reader drops the whole array when one element is not an object.
    A frame whose array came back NULL is read again element by element, so the
    other elements still count; ``coalesce`` evaluates that only for those frames.
    """
    one_by_one = F.transform(
        parse_strict(text, _RAW_ELEMENTS)["data"]["data"], lambda raw: parse_strict(raw, element)
    )
    return F.coalesce(message["data"]["data"], F.when(message["data"].isNotNull(), one_by_one))


def read_records(records: DataFrame, *keep: str, element: T.StructType = schemas.ELEMENT) -> DataFrame:
    """Reads each record's value once: the columns ``keep``, ``_text`` and ``_read`` (see ``functions.json.read_whole``).

    Further steps test and unfold the message inside generators, not in filters:
    a filter would be pushed below this projection and read each record again.
    """
    texts = records.select(*keep, utf8_text(F.col("value")).alias("_text"))
    return texts.select(*keep, "_text", read_whole(F.col("_text"), schemas.envelope(element)).alias("_read"))


def _message() -> tuple[Column, Column, Column]:
    """Text, message and validity of a record of ``read_records``; only a record that is one JSON object is valid."""
    text, read = F.col("_text"), F.col("_read")
    message = read["m"][0]
    return text, message, message.isNotNull() & is_whole(read, text)


def parse_envelopes(records: DataFrame) -> DataFrame:
    """One row per record that is valid UTF-8 and one JSON object.

    ``tag`` is the top-level tag; ``channel``, ``action`` and ``n_elements``
    (the length of the element array) come from ``data`` when it is an object,
    else they are NULL.  Records that are NULL, not UTF-8 or not a JSON object
    yield no row.
    """
    return _envelopes(records).select(*_position_cols(records), "tag", "channel", "action", "n_elements")


def _envelopes(records: DataFrame, keep=None) -> DataFrame:
    """Envelope fields of valid JSON-object records; ``keep`` narrows to those passing a test.
    """
    pos = _position_cols(records)
    text, m, valid = _message()
    n = F.size(element_array(text, m))
    table, action = json_string(m["data"]["table"]), json_string(m["data"]["action"])
    row = F.struct(
        json_string(m["tag"]).alias("tag"),
        table.alias("channel"),
        action.alias("action"),
        F.when(n >= 0, n).alias("n_elements"),
    )
    cond = valid if keep is None else valid & keep(table, action)
    return read_records(records, *pos).select(*pos, F.inline(F.when(cond, F.array(row))))


def is_insert(channel: Column, action: Column, channels: Sequence[str] | None = None) -> Column:
    """An insert on a channel other than instrument; NULL channel or action fails.

    ``channels`` narrows the allowed channels, e.g. ``["trade"]`` for true trades.
    """
    cond = channel.isNotNull() & (channel != INSTRUMENT) & (action == INSERT)
    if channels is not None:
        cond = cond & channel.isin(list(channels))
    return cond


def insert_messages(records: DataFrame) -> DataFrame:
    """Records that are inserts on any channel but instrument, with their element count."""
    return _envelopes(records, keep=lambda channel, action: is_insert(channel, action)).select(
        *_position_cols(records), "tag", "channel", "n_elements"
    )


def extract_trades(
    records: DataFrame,
    channels: Sequence[str] | None = None,
    keep_source: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Trade rows: one per element of an insert message that has a size and a price.

    Elements whose size or price is missing, NULL or of the wrong JSON type
    are dropped; zero and negative values stay.  Symbol and side are kept
    exactly as sent, and a NULL symbol or timestamp is kept.  Nothing is
    deduplicated.  With ``keep_source`` the record's ``tag`` and ``channel``
    come along for subscription checks; ``keep`` names columns of ``records`` to carry along.
    """
    msg = read_records(records, *keep)
    text, m, valid = _message()
    table = json_string(m["data"]["table"])
    is_wanted = is_insert(table, json_string(m["data"]["action"]), channels) & valid
    element_col = element_array(text, m)
    source = ["tag", "channel"] if keep_source else []
    if keep_source:
        # Tag and channel travel inside the generated rows, so filters inferred
        # on them by a later join stay above the parse as well.
        tagged = F.transform(
            element_col,
            lambda e: F.struct(json_string(m["tag"]).alias("tag"), table.alias("channel"), e.alias("e")),
        )
        elements = msg.select(*keep, F.inline(F.when(is_wanted, tagged)))
    else:
        elements = msg.select(*keep, F.explode(F.when(is_wanted, element_col)).alias("e"))
    return elements.where(F.col("e.size").isNotNull() & F.col("e.price").isNotNull()).select(
        *keep,
        *source,
        json_string(F.col("e.symbol")).alias("symbol"),
        F.col("e.id").alias("id"),
        json_string(F.col("e.side")).alias("side"),
        F.col("e.size").alias("size"),
        F.col("e.price").alias("price"),
        parse_iso_instant(F.col("e.timestamp")).alias("timestamp"),
    )


# Where an element stands in the topic: append order, then its place in the record's array.
ELEMENT_ORDER = ["record_ts", "kafka_partition", "record_offset", "element_index"]


def raw_elements(records: DataFrame, channel: str, actions: Sequence[str], element: T.StructType = schemas.ELEMENT) -> DataFrame:
    """Every element of one channel's messages as a struct ``e``, with its place in the topic (``ELEMENT_ORDER``), ``action`` and ``tag``."""
    position = ELEMENT_ORDER[:-1]
    text, m, valid = _message()
    action, tag = json_string(m["data"]["action"]), json_string(m["tag"])
    wanted = (json_string(m["data"]["table"]) == channel) & action.isin(list(actions)) & valid
    placed = F.transform(
        element_array(text, m, element),
        lambda e, i: F.struct(i.alias("element_index"), action.alias("action"), tag.alias("tag"), e.alias("e")),
    )
    return read_records(records, *position, element=element).select(*position, F.inline(F.when(wanted, placed)))


def channel_elements(records: DataFrame, channel: str, actions: Sequence[str]) -> DataFrame:
    """The trade fields of ``raw_elements``, in the forms of ``extract_trades`` or else NULL; no element is left out."""
    return raw_elements(records, channel, actions).select(
        *ELEMENT_ORDER,
        "action",
        json_string(F.col("e.symbol")).alias("symbol"),
        F.col("e.id").alias("id"),
        json_string(F.col("e.side")).alias("side"),
        F.col("e.size").alias("size"),
        F.col("e.price").alias("price"),
        parse_iso_instant(F.col("e.timestamp")).alias("timestamp"),
    )


def extract_true_trades(records: DataFrame) -> DataFrame:
    """Trade rows of the trade channel only, without order-book and liquidation inserts."""
    return extract_trades(records, channels=[TRADE_CHANNEL])


# Reasons a record or element yields no trade row, in the order they are tested.
RECORD_REASONS = ["null_value", "not_json", "no_channel", "instrument", "not_insert", "no_elements"]
ELEMENT_REASONS = ["no_size", "no_price"]


def feed_rejects(records: DataFrame) -> DataFrame:
    """Every record and element that yields no trade row, each with one reason.

    Record-level rows have a NULL ``element_index``.  Records that pass every
    record-level test contribute one row per element lacking a size
    (``no_size``) or else a price (``no_price``).  One projection builds an
    array of rejects per record and one ``inline`` expands it, so the feed is
    read and parsed once.
    """
    parsed = read_records(records, *POSITION, "value")
    text, m, valid = _message()
    table, action = json_string(m["data"]["table"]), json_string(m["data"]["action"])
    elements = element_array(text, m)
    record_reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~valid, F.lit("not_json"))
        .when(m["data"].isNull() | table.isNull() | action.isNull(), F.lit("no_channel"))
        .when(table == INSTRUMENT, F.lit("instrument"))
        .when(action != INSERT, F.lit("not_insert"))
        .when(F.coalesce(F.size(elements), F.lit(-1)) <= 0, F.lit("no_elements"))
    )
    reject_type = "struct<element_index:int,reason:string>"
    element_rejects = F.filter(
        F.transform(
            elements,
            lambda e, i: F.struct(
                i.alias("element_index"),
                F.when(e.isNull() | e["size"].isNull(), F.lit("no_size"))
                .when(e["price"].isNull(), F.lit("no_price"))
                .alias("reason"),
            ),
        ),
        lambda r: r["reason"].isNotNull(),
    )
    rejects = F.when(
        F.col("_reason").isNotNull(),
        F.array(F.struct(F.lit(None).cast("int").alias("element_index"), F.col("_reason").alias("reason"))),
    ).otherwise(element_rejects.cast(f"array<{reject_type}>"))
    return (
        parsed.withColumn("_reason", record_reason)
        .select(*POSITION, F.inline(rejects))
        .select(*POSITION, "element_index", "reason")
    )
