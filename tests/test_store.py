"""Keyed upserts into date-partitioned Parquet tables."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.parquet as pq

from compare import same_rows
from tickstream.sources import store


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def rollup_df(spark, rows):
    return spark.createDataFrame(
        [(s, n, v, ts(t)) for s, n, v, t in rows],
        "symbol string, total_trades bigint, trades_volume double, timestamp timestamp",
    )


def quote_df(spark, rows):
    return spark.createDataFrame(
        [(s, ts(t), b, a) for s, t, b, a in rows],
        "symbol string, time timestamp, buy_price double, sell_price double",
    )


def rows_of(spark, path, spec):
    return {tuple(r) for r in store.read_table_rows(spark, path, spec).collect()}


STORED = [
    ("XBTUSD", 5, 50.0, "2024-05-23 10:00:00"),
    ("XBTUSD", 7, 70.0, "2024-05-24 12:00:00"),
    ("ETHUSD", 1, 10.0, "2024-05-24 12:00:00"),
]
BATCH = [
    ("XBTUSD", 2, 20.0, "2024-05-24 12:00:00"),
    ("SOLUSD", 3, 30.0, "2024-05-24 13:00:00"),
]
MERGED = {
    ("XBTUSD", 5, 50.0, ts("2024-05-23 10:00:00")),
    ("XBTUSD", 2, 20.0, ts("2024-05-24 12:00:00")),
    ("ETHUSD", 1, 10.0, ts("2024-05-24 12:00:00")),
    ("SOLUSD", 3, 30.0, ts("2024-05-24 13:00:00")),
}


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(root, n)
                out[full] = os.stat(full).st_mtime_ns
    return out


def test_upsert_replaces_keys_and_keeps_untouched_partitions(spark, scratch):
    path = f"{scratch}/hours"
    store.overwrite_table(rollup_df(spark, STORED), path, store.HOUR_SPEC)
    untouched = _files(f"{path}/event_date=2024-05-23")
    store.upsert(spark, path, rollup_df(spark, BATCH), store.HOUR_SPEC, batch_id="b1")
    assert rows_of(spark, path, store.HOUR_SPEC) == MERGED
    assert _files(f"{path}/event_date=2024-05-23") == untouched
    # The batch replaces a stored row even when the stored totals are larger.
    assert ("XBTUSD", 7, 70.0, ts("2024-05-24 12:00:00")) not in rows_of(spark, path, store.HOUR_SPEC)


def test_upsert_is_idempotent(spark, scratch):
    path = f"{scratch}/hours"
    store.overwrite_table(rollup_df(spark, STORED), path, store.HOUR_SPEC)
    store.upsert(spark, path, rollup_df(spark, BATCH), store.HOUR_SPEC, batch_id="b1")
    store.upsert(spark, path, rollup_df(spark, BATCH), store.HOUR_SPEC, batch_id="b1")
    store.upsert(spark, path, rollup_df(spark, BATCH), store.HOUR_SPEC, batch_id="b2")
    assert rows_of(spark, path, store.HOUR_SPEC) == MERGED


def test_upsert_into_missing_table_creates_it(spark, scratch):
    path = f"{scratch}/minutes"
    store.upsert(spark, path, rollup_df(spark, BATCH), store.MINUTE_SPEC, batch_id="first")
    assert rows_of(spark, path, store.MINUTE_SPEC) == {
        ("XBTUSD", 2, 20.0, ts("2024-05-24 12:00:00")),
        ("SOLUSD", 3, 30.0, ts("2024-05-24 13:00:00")),
    }


def test_replay_repairs_a_half_written_commit(spark, scratch, monkeypatch):
    path = f"{scratch}/hours"
    store.overwrite_table(rollup_df(spark, STORED), path, store.HOUR_SPEC)
    # Keep the staged copy, as a crash between the two steps would.
    monkeypatch.setattr(store, "_remove_own", lambda spark, path: None)
    store.upsert(spark, path, rollup_df(spark, BATCH), store.HOUR_SPEC, batch_id="b1")
    # Damage a touched partition, as a crash in the middle of the second step would.
    damaged = store.HOUR_SPEC.with_partitions(rollup_df(spark, [("JUNK", 1, 1.0, "2024-05-24 09:00:00")]))
    (
        damaged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*store.HOUR_SPEC.partitions).parquet(path)
    )
    store.upsert(spark, path, rollup_df(spark, BATCH), store.HOUR_SPEC, batch_id="b1")
    assert rows_of(spark, path, store.HOUR_SPEC) == MERGED


def test_quote_merge_keeps_each_sides_highest_price(spark, scratch):
    path = f"{scratch}/quotes"
    stored = [("XBTUSD", "2024-05-24 12:58:00", 100.0, None), ("ETHUSD", "2024-05-24 12:58:00", 5.0, 6.0)]
    batch = [("XBTUSD", "2024-05-24 12:58:00", None, 101.0), ("ETHUSD", "2024-05-24 12:58:00", 4.0, None)]
    store.overwrite_table(quote_df(spark, stored), path, store.QUOTE_SPEC)
    for batch_id in ("a", "a", "b"):
        store.upsert(spark, path, quote_df(spark, batch), store.QUOTE_SPEC, batch_id=batch_id)
    assert rows_of(spark, path, store.QUOTE_SPEC) == {
        ("XBTUSD", ts("2024-05-24 12:58:00"), 100.0, 101.0),
        ("ETHUSD", ts("2024-05-24 12:58:00"), 5.0, 6.0),
    }


def test_quote_batches_rewrite_no_file_and_compaction_changes_no_answer(spark, scratch):
    path = f"{scratch}/quotes"
    rows = [("XBTUSD", "2024-05-24 12:58:00", 100.0, None), ("ETHUSD", "2024-05-24 12:59:00", 5.0, 6.0)]
    store.overwrite_table(quote_df(spark, rows), path, store.QUOTE_SPEC)
    before = _files(path)
    late = [("XBTUSD", "2024-05-24 12:58:00", 99.0, 101.0)]
    for batch_id in ("a", "a"):
        store.upsert(spark, path, quote_df(spark, late), store.QUOTE_SPEC, batch_id=batch_id)
    assert before.items() <= _files(path).items()
    store.compact(spark, path, f"{path}_compacted", store.QUOTE_SPEC)
    expected = {("XBTUSD", ts("2024-05-24 12:58:00"), 100.0, 101.0), ("ETHUSD", ts("2024-05-24 12:59:00"), 5.0, 6.0)}
    assert rows_of(spark, path, store.QUOTE_SPEC) == rows_of(spark, f"{path}_compacted", store.QUOTE_SPEC) == expected
    assert spark.read.parquet(f"{path}_compacted").count() == 2
    # Date bounds still reach the scan below the grouping.
    scan = store.scan_range(spark, path, store.QUOTE_SPEC, ts("2024-05-24 12:59:00"))
    assert [r.symbol for r in scan.collect()] == ["ETHUSD"]
    assert "PartitionFilters: [isnotnull(event_date" in scan._jdf.queryExecution().executedPlan().toString()


def test_overwrite_replaces_everything(spark, scratch):
    path = f"{scratch}/hours"
    store.overwrite_table(rollup_df(spark, STORED), path, store.HOUR_SPEC)
    store.overwrite_table(rollup_df(spark, BATCH), path, store.HOUR_SPEC)
    assert rows_of(spark, path, store.HOUR_SPEC) == {
        ("XBTUSD", 2, 20.0, ts("2024-05-24 12:00:00")),
        ("SOLUSD", 3, 30.0, ts("2024-05-24 13:00:00")),
    }


def test_range_scan_prunes_partitions(spark, scratch):
    path = f"{scratch}/hours"
    store.overwrite_table(rollup_df(spark, STORED + BATCH), path, store.HOUR_SPEC)
    scan = store.scan_range(spark, path, store.HOUR_SPEC, ts("2024-05-24 11:00:00"), ts("2024-05-24 13:00:00"))
    assert {r.symbol for r in scan.collect()} == {"XBTUSD", "ETHUSD"}
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_create_if_absent_makes_an_empty_readable_table(spark, scratch):
    path = f"{scratch}/quotes"
    assert store.create_if_absent(spark, path, store.QUOTE_SPEC)
    assert not store.create_if_absent(spark, path, store.QUOTE_SPEC)
    assert store.read_table_rows(spark, path, store.QUOTE_SPEC).count() == 0
    store.upsert(spark, path, quote_df(spark, [("XBTUSD", "2024-05-24 12:58:00", 1.0, None)]), store.QUOTE_SPEC, "a")
    assert rows_of(spark, path, store.QUOTE_SPEC) == {("XBTUSD", ts("2024-05-24 12:58:00"), 1.0, None)}


def test_one_symbol_is_read_from_few_row_groups(spark, scratch, monkeypatch):
    monkeypatch.setitem(store.SYMBOL_SCANS, "parquet.block.size", "4096")
    rows = spark.range(60_000).selectExpr("concat('S', id % 100) symbol", "id total_trades", "1.0D trades_volume", "timestamp_seconds(1716552000 + id div 100) timestamp")
    store.overwrite_table(rows.repartition(8), f"{scratch}/t", store.MINUTE_SPEC)
    groups = [g for f in _files(f"{scratch}/t") for m in [pq.read_metadata(f)] for g in map(m.row_group, range(m.num_row_groups))]
    ranges = [(g.column(0).statistics.min, g.column(0).statistics.max) for g in groups]
    assert len(ranges) > 20 and sum(low <= "S42" <= high for low, high in ranges) <= len(ranges) // 8
    assert store.read_table_rows(spark, f"{scratch}/t", store.MINUTE_SPEC).where("symbol = 'S42'").count() == 600


def test_long_ranges_read_hours_and_few_minutes(spark, sf001):
    from tickstream.operators import reports
    from tickstream.plans import feed_jobs, service_jobs

    day = service_jobs.served_day_totals(spark, sf001)
    minutes = feed_jobs.minute_rollup(spark, sf001).where("timestamp >= '2026-03-09 23:30' and timestamp < '2026-03-10 23:30'")
    ok, why = same_rows([tuple(r) for r in day.collect()], [tuple(r) for r in reports.range_totals([minutes]).collect()])
    assert ok, why
    hour = ts("2026-03-09 10:00:00")
    half, later = hour.replace(minute=30), hour.replace(hour=12)
    assert reports.two_grains(hour, later) == ((hour, later), [(hour, hour), (later, later)])
    assert reports.two_grains(half, later) == ((hour.replace(hour=11), later), [(half, hour.replace(hour=11)), (later, later)])
    assert reports.two_grains(hour, half) == ((hour, hour), [(hour, half)])
