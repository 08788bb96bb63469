"""Instrument and liquidation results against one-record-at-a-time replays of whole tables."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict

import pytest

from compare import data_dirs, same_rows
from replay import feed_messages, feed_trades, instant, number, text, whole_number
from tickstream.plans import feed_jobs


def check(df, expected):
    ok, why = same_rows([tuple(r) for r in df.collect()], expected, rel=1e-9)
    assert expected and ok, why


def instrument_elements(data_dir):
    """(symbol, time, element) of all valid instrument elements in append order."""
    for _, _, channel, action, elements in feed_messages(data_dir):
        for e in elements if channel == "instrument" and action in ("partial", "update") else []:
            if isinstance(e, dict) and text(e.get("symbol")) is not None and instant(e.get("timestamp")):
                yield e["symbol"], instant(e["timestamp"]), e


@pytest.mark.parametrize("data_dir", data_dirs())
def test_instrument_state_matches_a_replay(spark, data_dir):
    forms = {"state": text, "lastPrice": number, "markPrice": number, "openInterest": whole_number, "fundingRate": number}
    newest, values = {}, defaultdict(dict)
    for symbol, time, e in instrument_elements(data_dir):
        newest[symbol] = max(newest.get(symbol, time), time)
        for field, form in forms.items():
            value = form(e.get(field))
            if value is not None and time >= values[symbol].get(field, (time,))[0]:
                values[symbol][field] = (time, value)
    check(feed_jobs.instrument_state(spark, data_dir), [(s, t, *(values[s].get(f, (0, None))[1] for f in forms)) for s, t in newest.items()])


@pytest.mark.parametrize("data_dir", data_dirs())
def test_marks_of_trades_match_a_search(spark, data_dir):
    marks = defaultdict(dict)
    for symbol, time, e in instrument_elements(data_dir):
        if number(e.get("markPrice")) is not None:
            marks[symbol][time] = number(e["markPrice"])
    times = {s: sorted(m) for s, m in marks.items()}
    expected = []
    for _, t in feed_trades(data_dir, ["trade"]):
        known = times.get(t["symbol"], []) if t["timestamp"] else []
        at = bisect_right(known, t["timestamp"]) - 1 if known else -1
        found = (marks[t["symbol"]][known[at]], known[at]) if at >= 0 else (None, None)
        expected.append((t["symbol"], t["side"], t["size"], t["price"], t["timestamp"], *found))
    check(feed_jobs.trades_at_mark(spark, data_dir), expected)


@pytest.mark.parametrize("data_dir", data_dirs())
def test_liquidation_orders_match_a_replay(spark, data_dir):
    orders, deleted, tags = {}, {}, defaultdict(set)
    for r, tag, channel, action, elements in feed_messages(data_dir):
        for e in elements if channel == "liquidation" else []:
            order = text(e.get("orderID")) if isinstance(e, dict) else None
            if order is not None and action == "delete":
                deleted.setdefault(order, r["record_ts"])
            elif order is not None and action == "insert":
                orders.setdefault(order, (text(e.get("symbol")), text(e.get("side")), number(e.get("price")), whole_number(e.get("leavesQty")), r["record_ts"]))
                tags[order] |= {tag} - {None}
    check(feed_jobs.liquidation_orders(spark, data_dir), [(o, *first, deleted.get(o), len(tags[o])) for o, first in orders.items()])
