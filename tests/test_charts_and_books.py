"""Candles, rolling totals and order books against one-record-at-a-time replays of whole tables."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from compare import data_dirs, same_rows
from replay import feed_trades, minute_of, replay_books
from tickstream.operators import order_book
from tickstream.plans import feed_jobs


def rows(df):
    return [tuple(r) for r in df.collect()]


def check(got, expected):
    ok, why = same_rows(got, expected, rel=1e-9)
    assert ok, why


@pytest.mark.parametrize("data_dir", data_dirs())
def test_order_books_match_a_replay(spark, data_dir):
    left, tops = replay_books(data_dir)
    assert left and tops
    check(rows(feed_jobs.order_book(spark, data_dir)), left)
    check(rows(feed_jobs.top_of_book(spark, data_dir)), tops)


@pytest.mark.parametrize("data_dir", data_dirs())
def test_candles_match_a_replay(spark, data_dir):
    candles = {}
    for r, t in sorted(feed_trades(data_dir, ["trade"]), key=lambda rt: (rt[1]["timestamp"] is None, rt[1]["timestamp"])):
        if t["symbol"] is not None and t["timestamp"] is not None:
            candles.setdefault((t["symbol"], minute_of(t["timestamp"])), []).append((t["price"], t["size"] * t["price"]))
    expected = []
    for key, trades in candles.items():
        prices = [p for p, _ in trades]
        expected.append((*key, prices[0], max(prices), min(prices), prices[-1], sum(v for _, v in trades)))
    check(rows(feed_jobs.price_candles(spark, data_dir)), expected)


def test_rolling_totals_match_plain_sums(spark, sf001):
    minutes = rows(feed_jobs.minute_rollup(spark, sf001))
    by_symbol = {}
    for symbol, n, volume, at in minutes:
        by_symbol.setdefault(symbol, []).append((at, n, volume))
    day = timedelta(hours=24)
    expected = []
    for symbol, n, volume, at in minutes:
        inside = [(k, v) for t, k, v in by_symbol[symbol] if at - day < t <= at]
        expected.append((symbol, at, sum(k for k, _ in inside), sum(v for _, v in inside)))
    check(rows(feed_jobs.rolling_day_totals(spark, sf001)), expected)


def message(action, *levels):
    # A made-up order-book message.
    elements = [dict(zip(("symbol", "id", "side", "size", "price"), level, strict=False)) for level in levels]
    return bytearray(json.dumps({"tag": "t", "data": {"table": "orderBookL2_25", "action": action, "data": elements}}).encode())


def test_a_snapshot_resets_only_the_symbols_it_lists(spark):
    log = [
        message("update", ("A", 1, "Buy", 9, 9.0)),  # no such level yet
        message("partial", ("A", 1, "Buy", 5, 1.0), ("A", 2, "Sell", 5, 2.0), ("B", 1, "Buy", 5, 1.0)),
        message("insert", ("A", 3, "Sell", 1, 3.0), (None, 4, "Sell", 1, 3.0), ("A", None, "Sell", 1, 3.0)),
        message("update", ("A", 1, None, 6, None), ("B", 1, None, None, 1.5)),
        message("delete", ("A", 2)),
        message("update", ("A", 2, None, 7, None)),  # already gone
        message("insert", ("A", 2, None, 8, 2.5)),
        message("partial", ("B", 7, "Buy", 1, 1.0)),
    ]
    schema = "record_ts timestamp_ntz, kafka_partition int, record_offset long, value binary"
    records = spark.createDataFrame([(datetime(2026, 3, 9), 0, i, v) for i, v in enumerate(log)], schema)
    records = records.withColumn("record_ts", records.record_ts.cast("timestamp"))
    book = sorted(rows(order_book.order_book(order_book.book_changes(records))))
    assert book == [("A", 1, "Buy", 6, 1.0), ("A", 2, None, 8, 2.5), ("A", 3, "Sell", 1, 3.0), ("B", 7, "Buy", 1, 1.0)]


def test_first_and_last_trade_need_no_sort(spark, tiny):
    plan = feed_jobs.price_candles(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "Window" not in plan
