"""Jobs that maintain the stored tables: rebuilds, keyed upserts, seed quotes and scans.

Stored tables live under the session's shared checkpoint folder (see
``session.work_dir``) as Parquet partitioned by UTC date.  An earlier run's
tables are first restored there from their Parquet copies; the jobs then merge
the feed into them exactly as a micro-batch would.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream import schemas
from tickstream.functions.time import parse_quote_time, to_utc
from tickstream.operators import envelope, quotes, rollups
from tickstream.plans import settings
from tickstream.session import use_utc, work_dir
from tickstream.sources import store, tables

# Default ranges of the stored-table scans: the stored tables' last hours.
SCAN_SYMBOL = "XBTUSD"
SCAN_SYMBOL_FROM = "2026-03-08T23:00:00+00:00"
SCAN_SYMBOL_TO = "2026-03-09T00:10:00+00:00"
SCAN_TIME_FROM = "2026-03-08T20:00:00+00:00"
SCAN_TIME_TO = "2026-03-09T00:00:00+00:00"


def _feed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return envelope.extract_trades(tables.feed_records(spark, data_dir))


def stored_union(minute_rows: DataFrame, hour_rows: DataFrame, quote_rows: DataFrame) -> DataFrame:
    """The three stored tables as one DataFrame, each row tagged with its table name."""
    null_d = F.lit(None).cast("double")
    null_l = F.lit(None).cast("bigint")

    def rollup_rows(df: DataFrame, target: str) -> DataFrame:
        return df.select(
            F.lit(target).alias("target"), "symbol", "timestamp", "total_trades", "trades_volume",
            null_d.alias("buy_price"), null_d.alias("sell_price"),
        )

    quote_part = quote_rows.select(
        F.lit(schemas.QUOTE_TABLE).alias("target"), "symbol", F.col("time").alias("timestamp"),
        null_l.alias("total_trades"), null_d.alias("trades_volume"), "buy_price", "sell_price",
    )
    return (
        rollup_rows(minute_rows, schemas.MINUTE_TABLE)
        .unionByName(rollup_rows(hour_rows, schemas.HOUR_TABLE))
        .unionByName(quote_part)
    )


def table_paths(root: str) -> dict[str, str]:
    return {name: f"{root}/{name}" for name in (schemas.MINUTE_TABLE, schemas.HOUR_TABLE, schemas.QUOTE_TABLE)}


def rebuild_tables(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Replays ``records`` as one batch and overwrites the three stored tables under ``root``.

    The trades are parsed once and written to the checkpoint folder, which
    cuts the lineage so the three aggregates do not re-parse the topic.
    Running it twice gives the same tables.  Returns the tables read back.
    """
    trades = envelope.extract_trades(records).checkpoint(eager=True)
    paths = table_paths(root)
    store.overwrite_table(rollups.minute_rollup(trades), paths[schemas.MINUTE_TABLE], store.MINUTE_SPEC)
    store.overwrite_table(rollups.hour_rollup(trades), paths[schemas.HOUR_TABLE], store.HOUR_SPEC)
    store.overwrite_table(quotes.quotes(quotes.split_sides(trades)), paths[schemas.QUOTE_TABLE], store.QUOTE_SPEC)
    return read_tables(spark, root)


def read_tables(spark: SparkSession, root: str) -> DataFrame:
    paths = table_paths(root)
    return stored_union(
        store.read_table_rows(spark, paths[schemas.MINUTE_TABLE], store.MINUTE_SPEC),
        store.read_table_rows(spark, paths[schemas.HOUR_TABLE], store.HOUR_SPEC),
        store.read_table_rows(spark, paths[schemas.QUOTE_TABLE], store.QUOTE_SPEC),
    )


def rebuild_from_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds all three stored tables from the whole topic, replacing their contents."""
    use_utc(spark)
    root = work_dir(spark, "rebuild")
    return rebuild_tables(spark, tables.feed_records(spark, data_dir), root)


def _restore_and_upsert(
    spark: SparkSession, stored: DataFrame, updates: DataFrame, spec: store.TableSpec, job: str
) -> DataFrame:
    path = f"{work_dir(spark, job)}/{spec.name}"
    store.overwrite_table(stored, path, spec)
    store.upsert(spark, path, updates, spec, batch_id="feed")
    return store.read_table_rows(spark, path, spec)


def upsert_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the feed's minute rollup into the stored minute table; feed rows replace stored ones."""
    updates = rollups.minute_rollup(_feed_trades(spark, data_dir))
    return _restore_and_upsert(
        spark, tables.stored_minute_rollup(spark, data_dir), updates, store.MINUTE_SPEC, "upsert_minute_rollup"
    )


def upsert_hour_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the feed's hour rollup into the stored hour table."""
    updates = rollups.hour_rollup(_feed_trades(spark, data_dir))
    return _restore_and_upsert(
        spark, tables.stored_hour_rollup(spark, data_dir), updates, store.HOUR_SPEC, "upsert_hour_rollup"
    )


def upsert_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the feed's quotes into the stored quote table, each side keeping its highest price."""
    updates = quotes.quotes(quotes.split_sides(_feed_trades(spark, data_dir)))
    return _restore_and_upsert(spark, tables.stored_quotes(spark, data_dir), updates, store.QUOTE_SPEC, "upsert_quotes")


# ---- hand-written quotes ----------------------------------------------------------------------


def seed_lines(inserts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid quote rows, rejected lines with a reason) of hand-written quote lines."""
    parsed = inserts.withColumn("_time", parse_quote_time(F.col("time")))
    valid = parsed.where(F.col("_time").isNotNull()).select(
        "symbol", F.col("_time").alias("time"), F.col("buy_price").cast("double"), F.col("sell_price").cast("double")
    )
    rejected = parsed.where(F.col("_time").isNull()).select(
        "line_no", "symbol", "time", F.lit("bad_time").alias("reason")
    )
    return valid, rejected


def load_seed_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads hand-written quote lines into the stored quote table; bad times are quarantined."""
    use_utc(spark)
    root = work_dir(spark, "load_seed_quotes")
    valid, rejected = seed_lines(tables.quote_inserts(spark, data_dir))
    store.write_quarantine(rejected, f"{root}/rejected_quote_lines")
    path = f"{root}/{schemas.QUOTE_TABLE}"
    store.overwrite_table(tables.stored_quotes(spark, data_dir), path, store.QUOTE_SPEC)
    store.upsert(spark, path, valid, store.QUOTE_SPEC, batch_id="seed")
    return store.read_table_rows(spark, path, store.QUOTE_SPEC)


def seeded_current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-price answer over the quote table after the hand-written quotes are loaded."""
    table = load_seed_quotes(spark, data_dir)
    return quotes.current_price(table, tables.watchlist_symbols(spark, data_dir))


# ---- scans of stored tables -------------------------------------------------------------------


def preview_rollup(spark: SparkSession, data_dir: str, n: int = settings.PREVIEW_ROWS) -> DataFrame:
    """The stored minute table's first rows in key order."""
    use_utc(spark)
    return rollups.preview(tables.stored_minute_rollup(spark, data_dir), n)


def _instant(value) -> datetime:
    return to_utc(value)


def scan_symbol_range(
    spark: SparkSession, data_dir: str, symbol: str = SCAN_SYMBOL, start=SCAN_SYMBOL_FROM, end=SCAN_SYMBOL_TO
) -> DataFrame:
    """One symbol's stored minute rows over a closed time range."""
    use_utc(spark)
    return rollups.scan_symbol_range(
        tables.stored_minute_rollup(spark, data_dir), symbol, _instant(start), _instant(end)
    )


def scan_time_range(spark: SparkSession, data_dir: str, start=SCAN_TIME_FROM, end=SCAN_TIME_TO) -> DataFrame:
    """All symbols' stored hour rows over a half-open time range."""
    use_utc(spark)
    return rollups.scan_time_range(tables.stored_hour_rollup(spark, data_dir), _instant(start), _instant(end))
