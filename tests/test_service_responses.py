"""All of the service's responses, from small stored tables written by the test."""

from __future__ import annotations

import json
from datetime import datetime

from compare import same_rows
from tickstream import schemas
from tickstream.__main__ import main
from tickstream.operators import quotes, reports, rollups
from tickstream.plans import feed_jobs, service_jobs, settings, store_jobs
from tickstream.plans.store_jobs import table_paths
from tickstream.sources import store, tables


def test_every_question_is_answered_from_the_stored_tables(spark, scratch):
    paths = table_paths(scratch)
    at = datetime(2026, 3, 10, 22, 59)
    minutes = [("A%d", 2, 10.0, datetime(2026, 3, 10, 23, 29)), ("A%d", 3, 5.0, at), ("B", 9, 1.0, datetime(2026, 3, 10, 21, 59))]
    hours = [("A%d", 3, 5.0, datetime(2026, 3, 10, 22)), ("B", 9, 1.0, datetime(2026, 3, 10, 12))]
    store.overwrite_table(spark.createDataFrame(minutes, schemas.ROLLUP), paths[schemas.MINUTE_TABLE], store.MINUTE_SPEC)
    store.overwrite_table(spark.createDataFrame(hours, schemas.ROLLUP), paths[schemas.HOUR_TABLE], store.HOUR_SPEC)
    store.overwrite_table(spark.createDataFrame([("A%d", at, 1.5, None)], schemas.QUOTE), paths[schemas.QUOTE_TABLE], store.QUOTE_SPEC)
    symbols = spark.createDataFrame([("A%d",), ("B",)], "symbol string")
    got = {r.route: (r.status, json.loads(r.doc)) for r in service_jobs.responses(spark, scratch, symbols, settings.REPLAY_AS_OF).collect()}
    got["/total/12-hours"][1].sort(key=lambda r: r["hour_start"])
    start = "Tue, 10 Mar 2026 %d:00:00 GMT"
    assert got == {
        "/A%d/trades/90": (200, {"symbol": "A%d", "total_trades": 5}),
        "/B/trades/90": (200, {"symbol": "B", "total_trades": 0}),
        "/A%d/price": (200, {"Cryptocurrency": "A%d", "Buy Price": 1.5, "Sell Price": None}),
        "/B/price": (404, {"Message": "No information about B in the database..."}),
        "/trades/hour/4": (200, {"top1": {"cryptocurrency": "A%d", "total_volume": 15.0}, "top2": {"cryptocurrency": "B", "total_volume": 0.0}}),
        "/transactions/6-hours": (200, [{"symbol": "A%d", "hour_start": start % 22, "total_trades": 3}]),
        "/volume/6-hours": (200, [{"symbol": "A%d", "hour_start": start % 22, "trades_volume": 5.0}]),
        "/total/12-hours": (200, [
            {"hour_start": start % 12, "total_trades": 9, "trades_volume": 1.0},
            {"hour_start": start % 22, "total_trades": 3, "trades_volume": 5.0},
        ]),
    }


def test_ingest_and_respond_from_the_command_line(spark, sf001, scratch, capsys):
    main(["ingest", "--root", scratch, "--feed", f"{sf001}/feed_records.parquet"])
    main(["ingest", "--root", scratch, "--feed", f"{sf001}/feed_records.parquet"])  # nothing new
    capsys.readouterr()
    main(["respond", "--root", scratch, "--symbols", "XBTUSD", "ETHUSD", "--as-of", settings.REPLAY_AS_OF])
    got = {route: json.loads(doc) for _, route, doc in (line.split(" ", 2) for line in capsys.readouterr().out.splitlines())}
    assert len(got) == 8
    counts = {r.symbol: r.total_trades for r in feed_jobs.trade_count(spark, sf001).collect()}
    assert got["/XBTUSD/trades/90"] == {"symbol": "XBTUSD", "total_trades": counts["XBTUSD"]} and counts["XBTUSD"] > 0
    price = {r.symbol: r for r in feed_jobs.current_price(spark, sf001).collect()}["ETHUSD"]
    assert got["/ETHUSD/price"] == {"Cryptocurrency": "ETHUSD", "Buy Price": price.buy_price, "Sell Price": price.sell_price}
    totals = [r.total_trades for r in feed_jobs.hourly_totals(spark, sf001).orderBy("hour_start").collect()]
    assert [r["total_trades"] for r in sorted(got["/total/12-hours"], key=lambda r: datetime.strptime(r["hour_start"], "%a, %d %b %Y %H:%M:%S GMT"))] == totals


def test_served_answers_equal_those_from_merged_tables(spark, sf001):
    hours_kept, quotes_kept = store_jobs.upsert_hour_rollup(spark, sf001), store_jobs.upsert_quotes(spark, sf001)
    symbols = tables.watchlist_symbols(spark, sf001)
    as_of, n = settings.REPLAY_AS_OF, settings.REPORT_HOURS
    cases = [
        (service_jobs.served_hourly_trades, reports.hourly_trades(hours_kept, as_of, n)),
        (service_jobs.served_hourly_volume, reports.hourly_volume(hours_kept, as_of, n)),
        (service_jobs.served_current_price, quotes.current_price(quotes_kept, symbols)),
        (feed_jobs.subscribed_rollup, rollups.minute_rollup(feed_jobs.subscribed_trades(spark, sf001))),
    ]
    for job, expected in cases:
        ok, why = same_rows([tuple(r) for r in job(spark, sf001).collect()], [tuple(r) for r in expected.collect()])
        assert ok, (job.__name__, why)
