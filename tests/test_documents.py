"""JSON documents of the service's answers, including the empty ones."""

from __future__ import annotations

import json
from datetime import datetime

from tickstream.operators import documents, reports, rollups


def test_empty_answers_render_as_empty_documents(spark):
    ranked = spark.createDataFrame([], "rank int, label string, symbol string, total_volume double")
    assert [json.loads(r.doc) for r in documents.top_symbols_document(ranked).collect()] == [{}]
    rows = spark.createDataFrame([], "hour_start timestamp, total_trades bigint, trades_volume double")
    (row,) = documents.report_document("total/12-hours", rows, ["hour_start", "total_trades", "trades_volume"]).collect()
    assert row.report == "total/12-hours" and json.loads(row.doc) == []


def test_report_document_uses_http_dates(spark):
    rows = spark.createDataFrame([(datetime(2026, 3, 10, 17), 3, 1.5)], "hour_start timestamp, total_trades bigint, trades_volume double")
    (row,) = documents.report_document("total/12-hours", rows, ["hour_start", "total_trades", "trades_volume"]).collect()
    assert json.loads(row.doc) == [{"hour_start": "Tue, 10 Mar 2026 17:00:00 GMT", "total_trades": 3, "trades_volume": 1.5}]


def test_price_document_keeps_null_sides_and_names_missing_symbols(spark):
    symbols = spark.createDataFrame([("XBTUSD",), ("DOGEUSD",)], "symbol string")
    prices = spark.createDataFrame([("XBTUSD", None, 2.0)], "symbol string, buy_price double, sell_price double")
    docs = {r.symbol: json.loads(r.doc) for r in documents.current_price_documents(symbols, prices).collect()}
    assert docs == {
        "XBTUSD": {"Cryptocurrency": "XBTUSD", "Buy Price": None, "Sell Price": 2.0},
        "DOGEUSD": {"Message": "No information about DOGEUSD in the database..."},
    }


def test_rounding_is_half_away_from_zero_after_ranking(spark):
    volumes = spark.createDataFrame([("A", 2.675), ("B", 2.6749), ("C", -1.005)], "symbol string, total_volume double")
    rows = [tuple(r) for r in reports.rank_top(volumes, 3).orderBy("rank").collect()]
    assert rows == [(1, "top1", "A", 2.68), (2, "top2", "B", 2.67), (3, "top3", "C", -1.01)]


def test_grains_in_one_pass_equal_separate_rollups(spark):
    rows = [("X", 1, 2.0, datetime(2024, 5, 24, 12, 0, 59)), ("X", 2, 3.0, datetime(2024, 5, 24, 12, 1)),
            ("Y", 1, 1.0, datetime(2024, 5, 24, 13, 59, 59, 999000)), (None, 1, 1.0, datetime(2024, 5, 24, 13)),
            ("Y", 1, 1.0, None)]
    trades = spark.createDataFrame(rows, "symbol string, size bigint, price double, timestamp timestamp")
    both = rollups.rollups_by_grain(trades, {"minute": 60, "hour": 3600})
    for name, duration in (("minute", rollups.MINUTE), ("hour", rollups.HOUR)):
        assert {tuple(r) for r in rollups.grain(both, name).collect()} == {
            tuple(r) for r in rollups.rollup(trades, duration).collect()
        }
