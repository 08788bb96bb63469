"""The service's questions answered from the stored tables.

The feed jobs recompute rollups from the topic; a deployed service instead
reads the stored minute, hour and quote tables that the ingest writers keep.
The rollups are small (bounded by symbols × buckets) and all are partitioned by
UTC date, so each question about a range reads only the dates it covers.

``merged_table`` brings the one table that a question needs up to date as one
batch: it restores an earlier run's table and merges the topic into it, exactly
as the streaming writers would.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream import schemas
from tickstream.functions.time import floor_minute, hours, minutes, to_utc
from tickstream.operators import documents, envelope, quotes, reports, rollups
from tickstream.plans import settings
from tickstream.plans.store_jobs import table_paths
from tickstream.session import use_utc, work_dir
from tickstream.sources import store, tables, versions
from tickstream.streaming import live

Scan = Callable[[datetime, datetime | None], DataFrame]


def merged_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Restores one stored table of ``data_dir``, merges the topic into it and returns its path."""
    use_utc(spark)
    path = table_paths(work_dir(spark, "served"))[name]
    merge_trades(spark, data_dir, name, envelope.extract_trades(tables.feed_records(spark, data_dir)), path)
    return path


def merge_trades(spark: SparkSession, data_dir: str, name: str, trades: DataFrame, path: str) -> None:
    """Restores one stored table of ``data_dir`` at ``path`` and merges ``trades`` into it."""
    stored, spec, rows = {
        schemas.MINUTE_TABLE: (tables.stored_minute_rollup, store.MINUTE_SPEC, rollups.minute_rollup),
        schemas.HOUR_TABLE: (tables.stored_hour_rollup, store.HOUR_SPEC, rollups.hour_rollup),
        schemas.QUOTE_TABLE: (tables.stored_quotes, store.QUOTE_SPEC, lambda trades: quotes.quotes(quotes.split_sides(trades))),
    }[name]
    store.overwrite_table(stored(spark, data_dir), path, spec)
    store.upsert(spark, path, rows(trades), spec, "ingest")


def recent_trades(spark: SparkSession, minute_table: str, symbols: DataFrame, n_minutes: int, as_of) -> DataFrame:
    """Q1 over the stored minute table, reading only the dates of the last ``n_minutes``."""
    lo, hi = reports.recent_minutes_bounds(as_of, n_minutes)
    rows = store.scan_range(spark, minute_table, store.MINUTE_SPEC, lo, hi + minutes(1))
    return reports.trade_count(rows, symbols, n_minutes, as_of)


def responses(spark: SparkSession, root: str, symbols: DataFrame, as_of) -> DataFrame:
    """The service's response to each question, from the minute, hour and quote tables under ``root``; see ``respond``."""
    use_utc(spark)
    paths = table_paths(root)
    minutes_kept = partial(store.scan_range, spark, paths[schemas.MINUTE_TABLE], store.MINUTE_SPEC)
    hours_kept = partial(store.scan_range, spark, paths[schemas.HOUR_TABLE], store.HOUR_SPEC)
    return respond(minutes_kept, hours_kept, store.read_table_rows(spark, paths[schemas.QUOTE_TABLE], store.QUOTE_SPEC), symbols, as_of)


def live_responses(spark: SparkSession, root: str, symbols: DataFrame, as_of) -> DataFrame:
    """The service's response to each question, all from one published version of the tables that ``ingest`` keeps.

    Prices come from the table of newest quotes, which has one row per symbol.
    """
    use_utc(spark)
    version = versions.latest(spark, root)

    def kept(table: versions.Table) -> Scan:
        def scan(start: datetime, end: datetime | None) -> DataFrame:
            rows = versions.read(spark, root, table, version, start, end)
            return rows.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end) if end else F.lit(True)))

        return scan

    return respond(kept(live.MINUTES), kept(live.HOURS), versions.read(spark, root, live.NEWEST, version), symbols, as_of)


def respond(minutes_kept: Scan, hours_kept: Scan, quote_rows: DataFrame, symbols: DataFrame, as_of) -> DataFrame:
    """The service's response to each question: route, status and doc.

    The two rollups are functions from a start and an end (excluded, or None) to their rows in that range.
    ``symbols`` has one column, ``symbol``.  Each symbol gets its recent trades
    and its current price; the price of a symbol without quotes has status 404.
    """
    lo, hi = reports.recent_minutes_bounds(as_of, settings.RECENT_MINUTES)
    counts = reports.trade_count(minutes_kept(lo, hi + minutes(1)), symbols, settings.RECENT_MINUTES, as_of)
    prices = quotes.current_price(quote_rows, symbols)
    last_hour = minutes_kept(floor_minute(to_utc(as_of)) - hours(1), None)
    top = reports.top_symbols(last_hour, symbols, settings.TOP_N, as_of, cap=reports.TOP_CAP)
    reported = hours_kept(*reports.hour_range(as_of, settings.REPORT_HOURS))
    totals = reports.hourly_totals(hours_kept(*reports.hour_range(as_of, settings.TOTAL_HOURS)), as_of, settings.TOTAL_HOURS)

    def per_symbol(docs: DataFrame, route: str, status) -> DataFrame:
        return docs.select(F.format_string(route, "symbol").alias("route"), status.alias("status"), "doc")

    def report(name: str, rows: DataFrame, fields: list[str]) -> DataFrame:
        doc = documents.report_document(name, rows, fields)
        return doc.select(F.concat(F.lit("/"), "report").alias("route"), found.alias("status"), "doc")

    found = F.lit(200)
    missing = F.get_json_object("doc", "$.Message").isNotNull()
    answers = [
        per_symbol(documents.trade_count_documents(counts), f"/%s/trades/{settings.RECENT_MINUTES}", found),
        per_symbol(documents.current_price_documents(symbols, prices), "/%s/price", F.when(missing, 404).otherwise(200)),
        documents.top_symbols_document(top).select(F.lit(f"/trades/hour/{settings.TOP_N}").alias("route"), found.alias("status"), "doc"),
        report("transactions/6-hours", reports.hourly_trades(reported, as_of, settings.REPORT_HOURS), ["symbol", "hour_start", "total_trades"]),
        report("volume/6-hours", reports.hourly_volume(reported, as_of, settings.REPORT_HOURS), ["symbol", "hour_start", "trades_volume"]),
        report("total/12-hours", totals, ["hour_start", "total_trades", "trades_volume"]),
    ]
    out = answers[0]
    for answer in answers[1:]:
        out = out.unionByName(answer)
    return out


def service_responses(spark: SparkSession, data_dir: str, as_of=settings.REPLAY_AS_OF) -> DataFrame:
    """Merges the topic into the three stored tables, parsing it once, and answers all six questions from them."""
    use_utc(spark)
    root = work_dir(spark, "service_responses")
    envelope.extract_trades(tables.feed_records(spark, data_dir)).write.parquet(f"{root}/trades")
    trades = spark.read.schema(schemas.TRADE).parquet(f"{root}/trades")
    for name, path in table_paths(root).items():
        merge_trades(spark, data_dir, name, trades, path)
    return responses(spark, root, tables.watchlist_symbols(spark, data_dir), as_of)


def top_symbols_served(spark: SparkSession, minute_table: str, symbols: DataFrame, n: int, as_of) -> DataFrame:
    """Q2 over the stored minute table; the range has no upper bound, so it reads from M − 1 h on."""
    m = floor_minute(to_utc(as_of))
    rows = store.scan_range(spark, minute_table, store.MINUTE_SPEC, m - hours(1), None)
    return reports.top_symbols(rows, symbols, n, as_of, cap=reports.TOP_CAP)


def hourly_totals_served(spark: SparkSession, hour_table: str, as_of, n_hours: int = settings.TOTAL_HOURS) -> DataFrame:
    """Q6 over the stored hour table, reading only the dates of the last ``n_hours``."""
    lo, hi = reports.hour_range(as_of, n_hours)
    return reports.hourly_totals(store.scan_range(spark, hour_table, store.HOUR_SPEC, lo, hi), as_of, n_hours)


def served_hourly_totals(spark: SparkSession, data_dir: str, as_of=settings.REPLAY_AS_OF) -> DataFrame:
    """Market totals per hour over the twelve hours before ``as_of``, read from the stored hour table."""
    return hourly_totals_served(spark, merged_table(spark, data_dir, schemas.HOUR_TABLE), as_of)


def served_top_symbols(spark: SparkSession, data_dir: str, as_of=settings.REPLAY_AS_OF) -> DataFrame:
    """Top watchlist symbols by last-hour volume, read from the stored minute table."""
    table = merged_table(spark, data_dir, schemas.MINUTE_TABLE)
    return top_symbols_served(
        spark, table, tables.watchlist_symbols(spark, data_dir), settings.TOP_N, as_of
    )


def served_trade_count(spark: SparkSession, data_dir: str, as_of=settings.REPLAY_AS_OF) -> DataFrame:
    """Recent trades of each watchlist symbol, read from the stored minute table."""
    table = merged_table(spark, data_dir, schemas.MINUTE_TABLE)
    return recent_trades(
        spark, table, tables.watchlist_symbols(spark, data_dir), settings.RECENT_MINUTES, as_of
    )


def served_current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest buy and sell price of each watchlist symbol, read from the stored quote table."""
    rows = store.read_table_rows(spark, merged_table(spark, data_dir, schemas.QUOTE_TABLE), store.QUOTE_SPEC)
    return quotes.current_price(rows, tables.watchlist_symbols(spark, data_dir))


def _report_hours(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    lo, hi = reports.hour_range(as_of, settings.REPORT_HOURS)
    return store.scan_range(spark, merged_table(spark, data_dir, schemas.HOUR_TABLE), store.HOUR_SPEC, lo, hi)


def served_hourly_trades(spark: SparkSession, data_dir: str, as_of=settings.REPLAY_AS_OF) -> DataFrame:
    """Trades per symbol and hour over the six whole hours before the current one, from the stored hour table."""
    return reports.hourly_trades(_report_hours(spark, data_dir, as_of), as_of, settings.REPORT_HOURS)


def served_hourly_volume(spark: SparkSession, data_dir: str, as_of=settings.REPLAY_AS_OF) -> DataFrame:
    """Volume per symbol and hour over the six whole hours before the current one, from the stored hour table."""
    return reports.hourly_volume(_report_hours(spark, data_dir, as_of), as_of, settings.REPORT_HOURS)


def range_totals(spark: SparkSession, minute_table: str, hour_table: str, start, end) -> DataFrame:
    """Trades and volume per symbol in [start, end), whole minutes: hours from the hour table, the rest from the minute table.

    A range of days reads at most two hours of minutes.  The hour table must hold the sums of the minute table.
    """
    whole_hours, rest = reports.two_grains(to_utc(start), to_utc(end))
    parts = [store.scan_range(spark, minute_table, store.MINUTE_SPEC, *r) for r in rest if r[0] < r[1]]
    if whole_hours[0] < whole_hours[1]:
        parts.append(store.scan_range(spark, hour_table, store.HOUR_SPEC, *whole_hours))
    return reports.range_totals(parts)


def served_day_totals(spark: SparkSession, data_dir: str, as_of=settings.REPLAY_AS_OF) -> DataFrame:
    """Trades and volume of each symbol in the 24 hours before the current minute, from both rollups of the topic."""
    use_utc(spark)
    paths = table_paths(work_dir(spark, "day_totals"))
    trades = envelope.extract_trades(tables.feed_records(spark, data_dir)).persist()
    try:
        store.overwrite_table(rollups.minute_rollup(trades), paths[schemas.MINUTE_TABLE], store.MINUTE_SPEC)
        store.overwrite_table(rollups.hour_rollup(trades), paths[schemas.HOUR_TABLE], store.HOUR_SPEC)
    finally:
        trades.unpersist()
    end = floor_minute(to_utc(as_of))
    return range_totals(spark, paths[schemas.MINUTE_TABLE], paths[schemas.HOUR_TABLE], end - hours(24), end)
