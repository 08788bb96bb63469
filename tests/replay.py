"""Plain-Python replays of a feed table, one record after the other, to compare Spark's results with."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

INSTANT = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})")


def whole_object(value):
    try:
        message = json.loads(value, parse_constant=lambda _: 1 / 0)
    except (TypeError, ValueError, ZeroDivisionError, UnicodeDecodeError):
        return None
    return message if isinstance(message, dict) else None


def text(value):
    return value if isinstance(value, str) else None


def whole_number(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def number(value):
    return float(value) if type(value) in (int, float) else None


def instant(value):
    if not isinstance(value, str) or not INSTANT.fullmatch(value):
        return None
    try:
        return datetime.fromisoformat(value).astimezone(timezone.utc)
    except ValueError:
        return None


def element(e):
    """The fields of an element in the forms that trades have, or NULL."""
    forms = {"symbol": text, "id": whole_number, "side": text, "size": whole_number, "price": number, "timestamp": instant}
    return {name: form(e.get(name)) for name, form in forms.items()}


def feed_messages(data_dir):
    """(record, tag, channel, action, elements) of all valid records in append order."""
    rows = pq.read_table(f"{data_dir}/feed_records.parquet").to_pylist()
    for r in sorted(rows, key=lambda r: (r["record_ts"], r["kafka_partition"], r["record_offset"])):
        message = whole_object(r["value"])
        frame = message and message.get("data")
        if isinstance(frame, dict) and isinstance(frame.get("data"), list):
            yield r, text(message.get("tag")), text(frame.get("table")), text(frame.get("action")), frame["data"]


def feed_trades(data_dir, channels=None):
    """(record, trade) of all trades in append order."""
    for r, _, channel, action, elements in feed_messages(data_dir):
        if channel is None or channel == "instrument" or action != "insert" or (channels and channel not in channels):
            continue
        for e in elements:
            trade = element(e) if isinstance(e, dict) else {"size": None}
            if trade["size"] is not None and trade["price"] is not None:
                yield r, trade


def minute_of(instant):
    return instant - timedelta(seconds=instant.second, microseconds=instant.microsecond)


def replay_books(data_dir):
    """The books left at the end, and the best prices of every minute in which a book was addressed."""
    books, tops = {}, {}
    for r, _, channel, action, elements in feed_messages(data_dir):
        if channel != "orderBookL2_25" or action not in ("partial", "insert", "update", "delete"):
            continue
        levels = [element(e) for e in elements if isinstance(e, dict)]
        levels = [e for e in levels if e["symbol"] is not None and e["id"] is not None]
        if action == "partial":
            for e in levels:
                books[e["symbol"]] = {}
        for e in levels:
            book = books.setdefault(e["symbol"], {})
            fields = {k: e[k] for k in ("side", "size", "price")}
            if action in ("partial", "insert"):
                book[e["id"]] = fields
            elif action == "delete":
                book.pop(e["id"], None)
            elif e["id"] in book:
                book[e["id"]].update({k: v for k, v in fields.items() if v is not None})
        for symbol in {e["symbol"] for e in levels}:
            good = [v for v in books[symbol].values() if (v["size"] or 0) > 0 and (v["price"] or 0) > 0]
            bids, asks = ([v["price"] for v in good if v["side"] == side] for side in ("Buy", "Sell"))
            tops[symbol, minute_of(r["record_ts"])] = (max(bids, default=None), min(asks, default=None))
    left = [(symbol, i, *v.values()) for symbol, book in books.items() for i, v in book.items()]
    return left, [(*key, *best) for key, best in tops.items()]
