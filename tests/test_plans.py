"""Physical plans: no Python in the hot path, pruned scans, two-phase aggregates, checked broadcasts."""

from __future__ import annotations

import re

import pytest

from tickstream.plans import feed_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

JOBS = [
    feed_jobs.extract_trades,
    feed_jobs.parse_envelopes,
    feed_jobs.insert_messages,
    feed_jobs.subscribed_trades,
    feed_jobs.pair_sides,
    feed_jobs.quote_rows,
    feed_jobs.latest_quotes,
    feed_jobs.current_price,
    feed_jobs.minute_rollup,
    feed_jobs.hour_rollup,
    feed_jobs.trade_count,
    feed_jobs.top_symbols,
    feed_jobs.hourly_totals,
    feed_jobs.report_documents,
    feed_jobs.rollup_consistency_check,
    feed_jobs.price_candles,
    feed_jobs.rolling_day_totals,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, tiny, job):
    plan = plan_of(job(spark, tiny))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_feed_scan_reads_only_the_value_column(spark, tiny):
    plan = plan_of(feed_jobs.extract_trades(spark, tiny))
    assert "ReadSchema: struct<value:binary>" in plan


def test_rollups_aggregate_before_the_shuffle(spark, tiny):
    plan = plan_of(feed_jobs.minute_rollup(spark, tiny))
    assert "partial_count" in plan and "partial_sum" in plan


def test_latest_quote_is_an_aggregate_not_a_sort(spark, tiny):
    plan = plan_of(feed_jobs.latest_quotes(spark, tiny))
    assert "partial_max" in plan and "Window" not in plan


def test_subscriptions_are_broadcast(spark, tiny):
    plan = plan_of(feed_jobs.subscribed_trades(spark, tiny))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_top_symbols_is_a_top_k(spark, tiny):
    plan = plan_of(feed_jobs.top_symbols_all(spark, tiny))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", JOBS + [feed_jobs.extract_true_trades, feed_jobs.split_sides], ids=lambda j: j.__name__)
def test_each_record_is_parsed_at_most_once(spark, tiny, job):
    # A filter pushed below the parsing projection would read each record a second time.  The other readings
    # that a plan may name sit behind a WHEN, for the few records whose text or element array needs them.
    plan = plan_of(job(spark, tiny))
    readings = re.findall(r"(WHEN (?:(?!from_json).)* THEN (?:\(|transform\()?|lambdafunction\()?from_json\(", plan)
    assert sum(not guarded for guarded in readings) <= 1, plan
