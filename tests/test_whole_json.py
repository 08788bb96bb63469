"""Whole-text JSON checks, on made-up records and frames that are broken on purpose."""

from __future__ import annotations

import json

import pytest

from tickstream.operators import envelope, frames

TRADE = '{"tag":"btc","data":{"table":"trade","action":"insert","data":[{"symbol":"X","side":"Buy","size":1,"price":2.5,"timestamp":"2026-03-09T00:00:00Z"}]}}'
CASES = [
    (TRADE, 1),
    (f" {TRADE}\n", 1),
    (TRADE + '{"x":1}', 0),
    (TRADE + " oops }", 0),
    (TRADE + "}", 0),
    (TRADE + "," + TRADE, 0),
    (TRADE[:-1] + ',"tag":"eth"}', 1),
    (TRADE.replace('"tag"', '"keys":["a"] , "tag"'), 1),
    (TRADE + '],"m":[' + TRADE, 0),
    (TRADE + '] , "x":[1', 0),
    (TRADE.replace("00Z", "00Z\\n"), 1),
]


@pytest.mark.parametrize("text, n", CASES)
def test_records_are_one_whole_object(spark, text, n):
    df = spark.createDataFrame([(0, 1, bytearray(text.encode()))], "kafka_partition int, record_offset long, value binary")
    assert envelope.extract_trades(df).count() == envelope.parse_envelopes(df).count() == envelope.insert_messages(df).count() == n
    assert [r.reason for r in envelope.feed_rejects(df).collect()] == ["not_json"] * (1 - n)


def test_time_text_with_a_line_break_is_no_time(spark):
    df = spark.createDataFrame([(bytearray(CASES[-1][0].encode()),)], "value binary")
    assert envelope.extract_trades(df).first().timestamp is None


def test_frames_are_published_unchanged(spark):
    good = ['{"a":1,"a":2}', '{"n":123456789012345678901234567890123456789012}', " [] ", '"ping"', "17"]
    bad = ['{"a":1}],"x":[1', '1],"m":[2', '{"a":1} trailing', "[] []", '{"a":1}}', "pong", '{"a":']
    df = spark.createDataFrame([(i, "t", None, f) for i, f in enumerate(good + bad)], "frame_id long, tag string, received_at timestamp, frame string")
    assert {r.value for r in frames.frames_to_envelopes(df).collect()} == {'{"tag":"t","data":' + f.strip() + "}" for f in good}
    assert {r.frame_id for r in frames.frame_rejects(df).collect()} == set(range(len(good), len(good + bad)))
    assert json.loads(frames.frames_to_envelopes(df.withColumn("tag", df.tag.substr(5, 1))).first().value)["tag"] == ""
