"""Every job with a DuckDB statement, compared with it over whole tables."""

from __future__ import annotations

import pytest

from compare import duckdb_rows, same_rows
from tickstream.plans import duckdb_sql as sql
from tickstream.plans import  service_jobs


SERVED = {
    "served_hourly_totals": (service_jobs.served_hourly_totals, sql.SERVED_HOURLY_TOTALS_SQL),
    "served_trade_count": (service_jobs.served_trade_count, sql.SERVED_TRADE_COUNT_SQL),
    "served_top_symbols": (service_jobs.served_top_symbols, sql.SERVED_TOP_SYMBOLS_SQL),
}


@pytest.mark.parametrize("name", sorted(SERVED))
def test_served_answers_match_sql(spark, sf001, name):
    job, statement = SERVED[name]
    got = [tuple(r) for r in job(spark, sf001).collect()]
    ok, why = same_rows(got, duckdb_rows(sf001, statement), rel=1e-6)
    assert ok, why


def test_served_scan_reads_only_dates_in_range(spark, sf001):
    from tickstream import schemas

    paths = {name: service_jobs.merged_table(spark, sf001, name) for name in (schemas.MINUTE_TABLE, schemas.HOUR_TABLE)}
    df = service_jobs.hourly_totals_served(spark, paths[schemas.HOUR_TABLE], "2026-03-10T23:30:30Z")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2026-03-10" in plan
