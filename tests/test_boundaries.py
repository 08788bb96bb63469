"""Hand-computed answers on a small feed built to sit on every range boundary.

The messages are made up for the test.  The current minute is 13:01 and the
current hour 13:00, so each trade lands just inside or just outside a range.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from tickstream.operators import envelope, quotes, reports, rollups

AS_OF = "2024-05-24T13:01:30+00:00"

# Made-up feed: one JSON record per line, then a heartbeat body and malformed text.
FEED = [
    '{"tag":"btc","data":{"table":"trade","action":"insert","data":[{"symbol":"XBTUSD","side":"Buy","size":2,"price":100.0,"timestamp":"2024-05-24T12:58:00.000Z"},{"symbol":"XBTUSD","side":"Sell","size":1,"price":101.0,"timestamp":"2024-05-24T12:58:00.000Z"}]}}',
    '{"tag":"btc","data":{"table":"trade","action":"insert","data":[{"symbol":"XBTUSD","side":"Buy","size":3,"price":102.0,"timestamp":"2024-05-24T12:59:59.999Z"},{"symbol":"XBTUSD","side":"Sell","size":1,"price":103.0,"timestamp":"2024-05-24T13:00:00.000Z"}]}}',
    '{"tag":"btc","data":{"table":"trade","action":"insert","data":[{"symbol":"XBTUSD","side":"Buy","size":1,"price":104.0,"timestamp":"2024-05-24T13:01:10.000Z","extra":true}]}}',
    '{"tag":"eth","data":{"table":"trade","action":"insert","data":[{"symbol":"ETHUSD","side":"Buy","size":10,"price":20.0,"timestamp":"2024-05-24T12:01:45.000Z"},{"symbol":"ETHUSD","side":"Sell","size":5,"price":21.0,"timestamp":"2024-05-24T12:02:00.000Z"}]}}',
    '{"tag":"eth","data":{"table":"orderBookL2_25","action":"insert","data":[{"symbol":"ETHUSD","id":17000000001,"side":"Sell","size":100,"price":22.0,"timestamp":"2024-05-24T12:30:00.000Z"}]}}',
    '{"tag":"doge","data":{"table":"trade","action":"insert","data":[{"symbol":"DOGEUSDT","side":"Buy","size":1000,"price":0.25,"timestamp":"2024-05-24T12:45:00.000Z"}]}}',
    '{"tag":"sol","data":{"table":"trade","action":"insert","data":[{"symbol":"SOLUSD","side":"Buy","size":1,"price":10.0,"timestamp":"2024-05-24T00:59:59.999Z"},{"symbol":"SOLUSD","side":"Buy","size":2,"price":10.0,"timestamp":"2024-05-24T01:00:00.000Z"}]}}',
    '{"tag":"sol","data":{"table":"trade","action":"insert","data":[{"symbol":"SOLUSD","side":"Buy","size":3,"price":10.0,"timestamp":"2024-05-24T06:59:59.999Z"},{"symbol":"SOLUSD","side":"Buy","size":4,"price":10.0,"timestamp":"2024-05-24T07:00:00.000Z"}]}}',
    '{"tag":"btc","data":{"table":"trade","action":"insert","data":[{"symbol":"XBTUSD","side":"Buy","size":9,"price":9.0}]}}',
    '{"tag":"btc","data":{"table":"instrument","action":"insert","data":[{"symbol":"XBTUSD","size":9,"price":9.0,"timestamp":"2024-05-24T12:58:00.000Z"}]}}',
    '{"tag":"btc","data":{"table":"trade","action":"partial","data":[{"symbol":"XBTUSD","size":9,"price":9.0,"timestamp":"2024-05-24T12:58:00.000Z"}]}}',
    '{"tag":"btc","data":{"action":"insert","data":[{"symbol":"XBTUSD","size":9,"price":9.0,"timestamp":"2024-05-24T12:58:00.000Z"}]}}',
    '{"tag":"btc","data":{"table":"liquidation","action":"insert","data":[{"symbol":"XBTUSD","price":9.0,"timestamp":"2024-05-24T12:58:00.000Z"},{"symbol":"XBTUSD","size":9,"timestamp":"2024-05-24T12:58:00.000Z"}]}}',
    '{"tag":"btc","data":{"table":"trade","action":"insert","data":[]}}',
    '{"tag":"btc","data":"pong"}',
    "not json",
]

WATCHLIST = ["XBTUSD", "ETHUSD", "SOLUSD", "DOGEUSD"]


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def records(spark):
    rows = [(0, i, line.encode()) for i, line in enumerate(FEED)]
    return spark.createDataFrame(rows, "kafka_partition int, record_offset long, value binary")


@pytest.fixture(scope="module")
def trades(records):
    return envelope.extract_trades(records).cache()


@pytest.fixture(scope="module")
def watchlist(spark):
    return spark.createDataFrame([(s,) for s in WATCHLIST], "symbol string")


def test_trade_rows(records, trades):
    assert trades.count() == 14
    assert trades.where("timestamp is not null").count() == 13
    assert envelope.extract_true_trades(records).count() == 13
    assert trades.where("id = 17000000001").count() == 1


def _rollup_rows(df):
    return {(r.symbol, r.total_trades, round(r.trades_volume, 6), r.timestamp) for r in df.collect()}


def test_minute_rollup(trades):
    assert _rollup_rows(rollups.minute_rollup(trades)) == {
        ("DOGEUSDT", 1, 250.0, ts("2024-05-24 12:45:00")),
        ("ETHUSD", 1, 200.0, ts("2024-05-24 12:01:00")),
        ("ETHUSD", 1, 105.0, ts("2024-05-24 12:02:00")),
        ("ETHUSD", 1, 2200.0, ts("2024-05-24 12:30:00")),
        ("SOLUSD", 1, 10.0, ts("2024-05-24 00:59:00")),
        ("SOLUSD", 1, 20.0, ts("2024-05-24 01:00:00")),
        ("SOLUSD", 1, 30.0, ts("2024-05-24 06:59:00")),
        ("SOLUSD", 1, 40.0, ts("2024-05-24 07:00:00")),
        ("XBTUSD", 2, 301.0, ts("2024-05-24 12:58:00")),
        ("XBTUSD", 1, 306.0, ts("2024-05-24 12:59:00")),
        ("XBTUSD", 1, 103.0, ts("2024-05-24 13:00:00")),
        ("XBTUSD", 1, 104.0, ts("2024-05-24 13:01:00")),
    }


def test_hour_rollup(trades):
    assert _rollup_rows(rollups.hour_rollup(trades)) == {
        ("DOGEUSDT", 1, 250.0, ts("2024-05-24 12:00:00")),
        ("ETHUSD", 3, 2505.0, ts("2024-05-24 12:00:00")),
        ("SOLUSD", 1, 10.0, ts("2024-05-24 00:00:00")),
        ("SOLUSD", 1, 20.0, ts("2024-05-24 01:00:00")),
        ("SOLUSD", 1, 30.0, ts("2024-05-24 06:00:00")),
        ("SOLUSD", 1, 40.0, ts("2024-05-24 07:00:00")),
        ("XBTUSD", 3, 607.0, ts("2024-05-24 12:00:00")),
        ("XBTUSD", 2, 207.0, ts("2024-05-24 13:00:00")),
    }


@pytest.mark.parametrize(
    "symbol, n_minutes, expected",
    [("XBTUSD", 3, 4), ("XBTUSD", 2, 2), ("XBTUSD", 0, 0), ("DOGEUSD", 60, 0)],
)
def test_trade_count(spark, trades, symbol, n_minutes, expected):
    symbols = spark.createDataFrame([(symbol,)], "symbol string")
    rows = reports.trade_count(rollups.minute_rollup(trades), symbols, n_minutes, AS_OF).collect()
    assert [(r.symbol, r.total_trades) for r in rows] == [(symbol, expected)]


def test_negative_arguments_are_rejected(trades, watchlist):
    with pytest.raises(ValueError):
        reports.trade_count(rollups.minute_rollup(trades), watchlist, -1, AS_OF)
    with pytest.raises(ValueError):
        reports.top_symbols(rollups.minute_rollup(trades), watchlist, -1, AS_OF)


def test_top_symbols(trades, watchlist):
    rows = reports.top_symbols(rollups.minute_rollup(trades), watchlist, 10, AS_OF).orderBy("rank").collect()
    assert [tuple(r) for r in rows] == [
        (1, "top1", "ETHUSD", 2305.0),
        (2, "top2", "XBTUSD", 814.0),
        (3, "top3", "DOGEUSD", 0.0),
        (4, "top4", "SOLUSD", 0.0),
    ]


def test_hourly_reports(trades):
    hours = rollups.hour_rollup(trades)
    expected = {
        ("DOGEUSDT", ts("2024-05-24 12:00:00"), 1, 250.0),
        ("ETHUSD", ts("2024-05-24 12:00:00"), 3, 2505.0),
        ("SOLUSD", ts("2024-05-24 07:00:00"), 1, 40.0),
        ("XBTUSD", ts("2024-05-24 12:00:00"), 3, 607.0),
    }
    assert {tuple(r) for r in reports.hourly_trades(hours, AS_OF).collect()} == {e[:3] for e in expected}
    assert {tuple(r) for r in reports.hourly_volume(hours, AS_OF).collect()} == {(e[0], e[1], e[3]) for e in expected}
    assert {(r.hour_start, r.total_trades, round(r.trades_volume, 6)) for r in reports.hourly_totals(hours, AS_OF).collect()} == {
        (ts("2024-05-24 01:00:00"), 1, 20.0),
        (ts("2024-05-24 06:00:00"), 1, 30.0),
        (ts("2024-05-24 07:00:00"), 1, 40.0),
        (ts("2024-05-24 12:00:00"), 7, 3362.0),
    }


def test_pairing_and_collapsed_quotes(spark):
    rows = [
        ("XBTUSD", "Buy", 100.0, "2024-05-24 12:58:00"),
        ("XBTUSD", "Buy", 100.5, "2024-05-24 12:58:00"),
        ("XBTUSD", "Sell", 101.0, "2024-05-24 12:58:00"),
        ("XBTUSD", "Sell", 101.5, "2024-05-24 12:58:00"),
        ("XBTUSD", "Buy", 102.0, "2024-05-24 12:59:00"),
        ("ETHUSD", "Sell", 21.0, "2024-05-24 12:02:00"),
        ("ETHUSD", "buy", 99.0, "2024-05-24 12:03:00"),
        (None, "Buy", 1.0, "2024-05-24 12:03:00"),
    ]
    trades = spark.createDataFrame(
        [(s, side, p, ts(t)) for s, side, p, t in rows], "symbol string, side string, price double, timestamp timestamp"
    )
    sides = quotes.split_sides(trades)
    assert sides.count() == 7
    pairs = quotes.pair_sides(sides).collect()
    assert len(pairs) == 7
    assert sum(1 for r in pairs if r.symbol is None and r.buy_price == 1.0 and r.sell_price is None) == 1
    collapsed = {tuple(r) for r in quotes.quotes(sides).collect()}
    assert collapsed == {
        ("ETHUSD", ts("2024-05-24 12:02:00"), None, 21.0),
        ("XBTUSD", ts("2024-05-24 12:58:00"), 100.5, 101.5),
        ("XBTUSD", ts("2024-05-24 12:59:00"), 102.0, None),
    }
    latest = {tuple(r) for r in quotes.current_price(quotes.quotes(sides)).collect()}
    assert ("XBTUSD", 102.0, None) in latest
    filled = {tuple(r) for r in quotes.latest_filled(quotes.quotes(sides)).collect()}
    assert ("XBTUSD", 102.0, 101.5) in filled


def test_seed_quotes_answer_each_symbol(spark):
    seed = [
        ("DOGEUSD", "2024-05-24 13:01:00", 0.32, 0.33),
        ("ETHUSD", "2024-05-24 13:01:00", 4000.0, 4020.0),
        ("XBTUSD", "2024-05-24 13:01:00", 50000.0, 50200.0),
        ("SOLUSD", "2024-05-24 13:01:00", 50100.0, 50300.0),
    ]
    rows = spark.createDataFrame(
        [(s, ts(t), b, a) for s, t, b, a in seed], "symbol string, time timestamp, buy_price double, sell_price double"
    )
    asked = spark.createDataFrame([("XBTUSD",), ("ADAUSD",)], "symbol string")
    assert [tuple(r) for r in quotes.current_price(rows, asked).collect()] == [("XBTUSD", 50000.0, 50200.0)]
