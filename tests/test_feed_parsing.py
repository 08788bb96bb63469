"""Feed parsing against the plain-Python statement of the rules, on whole tables."""

from __future__ import annotations

import json
from collections import Counter
from datetime import timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from compare import data_dirs
from tickstream.operators import envelope, frames
from tickstream.sources import tables

DIRS = data_dirs()


def _raw(data_dir, name):
    return pq.read_table(tables.table_path(data_dir, name)).to_pydict()


def _trade_key(row):
    *head, price, ts = row
    return (*head, round(price, 9), ts.replace(tzinfo=None) if ts is not None and ts.tzinfo else ts)


def _canon(obj) -> str:
    """JSON text with sorted keys and every number as a float, so 2060 and 2060.0 compare equal."""

    def numbers(x):
        if isinstance(x, bool) or x is None or isinstance(x, str):
            return x
        if isinstance(x, (int, float)):
            return float(x)
        if isinstance(x, list):
            return [numbers(v) for v in x]
        return {k: numbers(v) for k, v in x.items()}

    return json.dumps(numbers(obj), sort_keys=True)


def _counter(rows):
    return Counter(_trade_key(tuple(r)) for r in rows)


@pytest.mark.parametrize("data_dir", DIRS)
def test_extract_trades_matches_rules(spark, data_dir):
    raw = _raw(data_dir, tables.FEED_RECORDS)
    got = envelope.extract_trades(tables.feed_records(spark, data_dir)).collect()
    assert _counter(got) == _counter(bf.trades(raw["value"]))


@pytest.mark.parametrize("data_dir", DIRS)
def test_true_trades_are_a_subset(spark, data_dir):
    raw = _raw(data_dir, tables.FEED_RECORDS)
    records = tables.feed_records(spark, data_dir)
    true_trades = _counter(envelope.extract_true_trades(records).collect())
    assert true_trades == _counter(bf.trades(raw["value"], channels={"trade"}))
    assert not (true_trades - _counter(envelope.extract_trades(records).collect()))


@pytest.mark.parametrize("data_dir", DIRS)
def test_envelopes_and_inserts(spark, data_dir):
    raw = _raw(data_dir, tables.FEED_RECORDS)
    positions = list(zip(raw["kafka_partition"], raw["record_offset"], raw["value"]))
    expected = Counter((p, o) + e for p, o, v in positions if (e := bf.envelope(v)) is not None)
    records = tables.feed_records(spark, data_dir)
    assert Counter(tuple(r) for r in envelope.parse_envelopes(records).collect()) == expected
    inserts = Counter(
        (p, o, tag, ch, n) for (p, o, tag, ch, act, n), c in expected.items() for _ in range(c)
        if ch is not None and ch != "instrument" and act == "insert"
    )
    assert Counter(tuple(r) for r in envelope.insert_messages(records).collect()) == inserts


@pytest.mark.parametrize("data_dir", DIRS)
def test_feed_rejects_reasons_and_law(spark, data_dir):
    raw = _raw(data_dir, tables.FEED_RECORDS)
    rows = list(zip(raw["kafka_partition"], raw["record_offset"], raw["value"]))
    records = tables.feed_records(spark, data_dir)
    got = Counter(tuple(r) for r in envelope.feed_rejects(records).collect())
    assert got == Counter(bf.feed_rejects(rows))
    # Trade rows plus element-level rejects cover every element of records without a record-level reason.
    record_level = {(p, o) for p, o, i, _ in got if i is None}
    n_elements = sum(
        len(json.loads(v)["data"]["data"]) for p, o, v in rows if v is not None and (p, o) not in record_level
    )
    element_level = sum(c for (p, o, i, _), c in got.items() if i is not None)
    assert envelope.extract_trades(records).count() + element_level == n_elements


@pytest.mark.parametrize("data_dir", DIRS)
def test_frames_split_into_published_and_rejected(spark, data_dir):
    raw = _raw(data_dir, tables.SOCKET_FRAMES)
    frame_rows = tables.socket_frames(spark, data_dir)
    rejects = Counter(tuple(r) for r in frames.frame_rejects(frame_rows).select("frame_id", "reason").collect())
    expected = Counter(
        (fid, reason) for fid, f in zip(raw["frame_id"], raw["frame"]) if (reason := bf.frame_reason(f)) is not None
    )
    assert rejects == expected
    published = frames.frames_to_envelopes(frame_rows).collect()
    assert len(published) + sum(rejects.values()) == len(raw["frame_id"])
    want = Counter(
        (tag, _canon({"tag": tag, "data": json.loads(f)}))
        for tag, f in zip(raw["tag"], raw["frame"]) if bf.frame_reason(f) is None
    )
    got = Counter((r.tag, _canon(json.loads(r.value))) for r in published)
    assert got == want


def test_timestamps_are_utc_instants(spark):
    # Made-up records covering each accepted timestamp form and some rejected ones.
    texts = [
        "2024-05-24T12:58:00.123Z",
        "2024-05-24T12:58:00Z",
        "2024-05-24T14:58:00.5+02:00",
        "2024-05-24 12:58:00Z",
        "2024-02-30T00:00:00Z",
        "2024-05-24T12:58:00",
    ]
    values = [
        json.dumps({"tag": "t", "data": {"table": "trade", "action": "insert",
                                         "data": [{"symbol": "S", "size": 1, "price": 1.0, "timestamp": t}]}}).encode()
        for t in texts
    ]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "kafka_partition int, record_offset long, value binary")
    got = sorted(
        (r.timestamp.replace(tzinfo=timezone.utc) if r.timestamp else None for r in envelope.extract_trades(df).collect()),
        key=lambda t: (t is None, t),
    )
    expected = sorted((bf._instant(t) for t in texts), key=lambda t: (t is None, t))
    assert [g.replace(tzinfo=None) if g else None for g in got] == expected


def test_merge_feeds_tags_each_connection_and_keeps_duplicates(spark):
    from datetime import datetime

    # Made-up frames from two connections; the second connection repeats a frame.
    at = datetime(2024, 5, 24, 12)
    btc = spark.createDataFrame([(at, '{"table":"trade"}')], "received_at timestamp, frame string")
    eth = spark.createDataFrame([(at, "pong"), (at, "[]"), (at, "[]")], "received_at timestamp, frame string")
    merged = frames.merge_feeds([("btc", btc), ("eth", eth)])
    assert sorted((r.tag, r.frame) for r in merged.collect()) == [
        ("btc", '{"table":"trade"}'), ("eth", "[]"), ("eth", "[]"), ("eth", "pong"),
    ]
    published = sorted((r.tag, r.value) for r in frames.frames_to_envelopes(merged.withColumn("frame_id", F.lit(1))).collect())
    assert published == [("btc", '{"tag":"btc","data":{"table":"trade"}}'), ("eth", '{"tag":"eth","data":[]}'),
                         ("eth", '{"tag":"eth","data":[]}')]


ODD_RECORDS = [
    # Made-up records: a non-object element among objects, text after the object, and neighbours.
    '{"tag":"a","data":{"table":"trade","action":"insert","data":[{"symbol":"X","size":1,"price":2.0},7,null,{"symbol":"Y","size":2,"price":3.0}]}}',
    '{"tag":"a","data":{"table":"trade","action":"insert","data":[{"symbol":"Z","size":1,"price":2.0}]}} trailing',
    '{"tag":"a","data":{"table":"trade","action":"insert","data":[{"symbol":"W","size":1,"price":2.0}]}}   \n',
    '{"tag":"a","data":{"table":"trade","action":"insert","data":[{"symbol":"V","size":1.5,"price":2.0},"x"]}}',
    '{"tag":"a","data":{"table":"orderBookL2_25","action":"insert","data":"not an array"}}',
    '[{"tag":"a","data":{"table":"trade","action":"insert","data":[{"symbol":"U","size":1,"price":2.0}]}}]',
    '{"tag":7,"data":{"table":"trade","action":"insert","data":[{"symbol":12,"side":true,"size":1,"price":2.0}]}}',
    '{"tag":"b","data":{"table":5,"action":"insert","data":[{"symbol":"T","size":1,"price":2.0}]}}',
    '{"tag":"b","data":{"table":"trade","action":["insert"],"data":[{"symbol":"S","size":1,"price":2.0}]}}',
    '{"tag":"b","data":{"table":"trade","action":"insert","data":[{"symbol":{"x":1},"side":"Sell","size":1,"price":2.0,"timestamp":1716555480}]}}',
]


def test_odd_records_follow_the_rules(spark):
    rows = [(0, i, v.encode()) for i, v in enumerate(ODD_RECORDS)] + [(0, 99, None)]
    df = spark.createDataFrame(rows, "kafka_partition int, record_offset long, value binary")
    values = [v for _, _, v in rows]
    assert _counter(envelope.extract_trades(df).collect()) == _counter(bf.trades(values))
    assert Counter(tuple(r) for r in envelope.feed_rejects(df).collect()) == Counter(bf.feed_rejects(rows))
    expected_env = Counter((p, o) + e for p, o, v in rows if (e := bf.envelope(v)) is not None)
    assert Counter(tuple(r) for r in envelope.parse_envelopes(df).collect()) == expected_env
