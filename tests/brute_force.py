"""Plain-Python statements of the feed rules, used as test oracles.

Each function walks rows one by one with the standard ``json`` module and
returns plain tuples, so the Spark operators can be compared with a version
that shares none of their code.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone

ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})")
INT64 = (-(2**63), 2**63 - 1)


def _reject_constant(token):
    raise ValueError(token)


def loads(text):
    """Standard JSON only: NaN and Infinity are errors."""
    return json.loads(text, parse_constant=_reject_constant)


def decode(value):
    if value is None:
        return None
    try:
        return bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None


def json_object(value):
    text = decode(value)
    if text is None:
        return None
    try:
        obj = loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _string(x):
    return x if isinstance(x, str) else None


def _int64(x):
    if isinstance(x, bool) or not isinstance(x, int):
        return None
    return x if INT64[0] <= x <= INT64[1] else None


def _number(x):
    if isinstance(x, bool) or not isinstance(x, (int, float)):
        return None
    return float(x)


def _instant(x):
    if not isinstance(x, str) or not ISO.fullmatch(x):
        return None
    text = x.replace("Z", "+00:00")
    frac = re.search(r"\.(\d+)", text)
    if frac:
        text = text.replace(frac.group(0), "." + (frac.group(1) + "000000")[:6])
    try:
        return datetime.fromisoformat(text).astimezone(timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def envelope(value):
    """(tag, channel, action, n_elements) of a valid JSON-object record, else None."""
    obj = json_object(value)
    if obj is None:
        return None
    data = obj.get("data")
    tag = _string(obj.get("tag"))
    if not isinstance(data, dict):
        return (tag, None, None, None)
    arr = data.get("data")
    return (tag, _string(data.get("table")), _string(data.get("action")), len(arr) if isinstance(arr, list) else None)


def trades(values, channels=None, keep_source=False):
    """Trade tuples (symbol, id, side, size, price, timestamp) of raw record values."""
    out = []
    for value in values:
        obj = json_object(value)
        if obj is None or not isinstance(obj.get("data"), dict):
            continue
        data = obj["data"]
        table, action = _string(data.get("table")), _string(data.get("action"))
        if table is None or table == "instrument" or action != "insert":
            continue
        if channels is not None and table not in channels:
            continue
        arr = data.get("data")
        if not isinstance(arr, list):
            continue
        for e in arr:
            if not isinstance(e, dict):
                continue
            size, price = _int64(e.get("size")), _number(e.get("price"))
            if size is None or price is None:
                continue
            row = (
                _string(e.get("symbol")),
                _int64(e.get("id")),
                _string(e.get("side")),
                size,
                price,
                _instant(e.get("timestamp")),
            )
            out.append(((_string(obj.get("tag")), table) + row) if keep_source else row)
    return out


def feed_rejects(rows):
    """(partition, offset, element_index, reason) for (partition, offset, value) rows."""
    out = []
    for part, off, value in rows:
        if value is None:
            out.append((part, off, None, "null_value"))
            continue
        obj = json_object(value)
        if obj is None:
            out.append((part, off, None, "not_json"))
            continue
        data = obj.get("data")
        if not isinstance(data, dict) or _string(data.get("table")) is None or _string(data.get("action")) is None:
            out.append((part, off, None, "no_channel"))
            continue
        if data["table"] == "instrument":
            out.append((part, off, None, "instrument"))
            continue
        if data["action"] != "insert":
            out.append((part, off, None, "not_insert"))
            continue
        arr = data.get("data")
        if not isinstance(arr, list) or not arr:
            out.append((part, off, None, "no_elements"))
            continue
        for i, e in enumerate(arr):
            if not isinstance(e, dict) or _int64(e.get("size")) is None:
                out.append((part, off, i, "no_size"))
            elif _number(e.get("price")) is None:
                out.append((part, off, i, "no_price"))
    return out


def is_json_text(text):
    if text is None:
        return False
    try:
        loads(text)
        return True
    except ValueError:
        return False


def frame_reason(text):
    if text is None:
        return "null"
    if text.strip(" \t\n\r") == "":
        return "empty"
    return None if is_json_text(text) else "not_json"


def rollup(trade_rows, bucket: timedelta):
    """{(symbol, bucket_start): [count, volume]} over trade tuples."""
    acc = defaultdict(lambda: [0, 0.0])
    epoch = datetime(1970, 1, 1)
    for symbol, _id, _side, size, price, ts in trade_rows:
        if symbol is None or ts is None:
            continue
        start = epoch + ((ts - epoch) // bucket) * bucket
        acc[(symbol, start)][0] += 1
        acc[(symbol, start)][1] += size * price
    return dict(acc)


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
