"""The order book replayed from the feed, without replaying it in one task.

A book is a set of levels, each named by (symbol, id).  Snapshots (``partial``)
empty the books of the symbols they list and add their levels; ``insert`` adds or
replaces a level, ``update`` changes the fields it carries, ``delete`` removes it.

What is left of a level depends on few of its changes only: the last one that set
it, the last that removed it, and for each field the last that gave it a value.
All of these are greatest rows in topic order.  Partial results over any split of
the log therefore merge in any grouping, as a two-phase aggregate does, and a busy
symbol or level is reduced in every input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.operators.envelope import ELEMENT_ORDER, channel_elements
from tickstream.operators.quotes import BUY, SELL
from tickstream.operators.rollups import epoch_floor

BOOK_CHANNEL = "orderBookL2_25"
ACTIONS = ["partial", "insert", "update", "delete"]
FIELDS = ["side", "size", "price"]
_HOUR_S = 3600
_MINUTE_S = 60


def book_changes(records: DataFrame) -> DataFrame:
    """The changes of all books: topic order, action, symbol, id, side, size and price; without a symbol or id there is none."""
    changes = channel_elements(records, BOOK_CHANNEL, ACTIONS)
    return changes.where(F.col("symbol").isNotNull() & F.col("id").isNotNull()).select(*ELEMENT_ORDER, "action", "symbol", "id", *FIELDS)


def _marks() -> list:
    """Per group of changes: where the level was last set and removed, and the newest value of each field."""
    at = F.struct(*ELEMENT_ORDER)
    sets = F.col("action").isin("partial", "insert")
    newest = [
        # A change that sets the level gives every field its value, NULL included; an update gives the ones it carries.
        F.max(F.when(sets | ((F.col("action") == "update") & F.col(c).isNotNull()), F.struct(at.alias("at"), F.col(c).alias("value")))).alias(c)
        for c in FIELDS
    ]
    return [F.max(F.when(sets, at)).alias("set_at"), F.max(F.when(F.col("action") == "delete", at)).alias("gone_at"), *newest]


def _emptied(changes: DataFrame, *keys: str) -> DataFrame:
    """The last record that emptied a symbol's book, in the place before its first element."""
    start = F.struct(*ELEMENT_ORDER[:-1], F.lit(-1).alias("element_index"))
    return changes.groupBy("symbol", *keys).agg(F.max(F.when(F.col("action") == "partial", start)).alias("emptied_at"))


def _in_book():
    """Whether a level is in the book: it was set after it was last removed and after its book was last emptied."""
    set_at = F.col("set_at")
    after_removal = F.col("gone_at").isNull() | (set_at > F.col("gone_at"))
    return set_at.isNotNull() & after_removal & (F.col("emptied_at").isNull() | (set_at > F.col("emptied_at")))


def order_book(changes: DataFrame) -> DataFrame:
    """The levels left after all changes: (symbol, id, side, size, price)."""
    levels = changes.groupBy("symbol", "id").agg(*_marks())
    left = levels.join(_emptied(changes), "symbol").where(_in_book())
    return left.select("symbol", "id", *(F.col(c)["value"].alias(c) for c in FIELDS))


def top_of_book(changes: DataFrame) -> DataFrame:
    """Best bid and best ask per symbol and minute in which its book was addressed, as of the minute's end.

    Each level gets one row per minute that changes it, with its marks up to then.
    That state holds until the next such row, and meets the symbol's minutes
    in between.  They are matched by (symbol, hour) first, so the work follows the
    number of levels standing in each minute, and a busy symbol is spread over its hours.
    """
    minutes = changes.withColumn("minute", epoch_floor(F.col("record_ts"), _MINUTE_S))
    touched = minutes.groupBy("symbol", "id", "minute").agg(*_marks())
    past = Window.partitionBy("symbol", "id").orderBy("minute")
    marks = ["set_at", "gone_at", *FIELDS]
    states = touched.select(
        "symbol", "id", "minute", F.lead("minute").over(past).alias("until"), *(F.max(c).over(past).alias(c) for c in marks)
    )
    so_far = Window.partitionBy("symbol").orderBy("minute")
    asked = _emptied(minutes, "minute").withColumn("emptied_at", F.max("emptied_at").over(so_far))
    last = asked.groupBy("symbol").agg(F.max("minute").alias("last"))

    price, side = F.col("price")["value"], F.col("side")["value"]
    counts = (F.col("size")["value"] > 0) & (price > 0) & side.isin(BUY, SELL)
    standing = states.where(counts).join(last, "symbol").select(
        "symbol", "set_at", "gone_at", F.col("minute").alias("since"), "until", side.alias("side"), price.alias("price"),
        F.explode(F.sequence(epoch_floor(F.col("minute"), _HOUR_S), F.coalesce("until", "last"), F.expr("INTERVAL 1 HOUR"))).alias("hour"),
    )
    there = (F.col("since") <= F.col("minute")) & (F.col("until").isNull() | (F.col("minute") < F.col("until")))
    by_hour = asked.withColumn("hour", epoch_floor(F.col("minute"), _HOUR_S))
    best = by_hour.join(standing, ["symbol", "hour"]).where(there & _in_book()).groupBy("symbol", "minute").agg(
        F.max(F.when(F.col("side") == BUY, F.col("price"))).alias("best_bid"),
        F.min(F.when(F.col("side") == SELL, F.col("price"))).alias("best_ask"),
    )
    return asked.select("symbol", "minute").join(best, ["symbol", "minute"], "left").select(
        "symbol", F.col("minute").alias("timestamp"), "best_bid", "best_ask"
    )
