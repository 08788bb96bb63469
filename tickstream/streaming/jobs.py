"""Structured Streaming writers and the ingest entry point.

Three writers share one source definition: the minute rollup, the hour
rollup and the quotes.  Each is its own streaming query with its own
checkpoint, so each recovers on its own.

- Rollups are stateful aggregates in ``update`` mode: each trigger emits the
  running totals of the buckets it touched, and ``foreachBatch`` upserts them
  by key.  Late rows are counted in their own bucket whenever they arrive.
  With ``lateness`` set, a watermark bounds the state and drops later rows.
  ``complete`` mode, which re-emits every total on each trigger and so writes
  the whole table each time, is available as well.
- Quotes need no streaming state: each micro-batch's trades are collapsed to
  one row per (symbol, instant) and appended.  Readers take each side's ``max``,
  which is idempotent, so replays and batch splits do not change their answers.
- The trades table is a plain append through the Parquet file sink, whose
  commit log makes it exactly-once across restarts.

Upserts are keyed by the query's name and id and the batch id (see ``sources.store``),
so a batch replayed after a crash rewrites the same rows.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickstream.operators import quotes, rollups
from tickstream.sources import store

BatchWriter = Callable[[DataFrame, int], None]

AVAILABLE_NOW = {"availableNow": True}
POLL_SECONDS = 2


def batch_name(batch: DataFrame, query_name: str, batch_id: int) -> str:
    """Names a micro-batch by its query's own id, which a new checkpoint changes.

    Batch numbers start again at 0 with a new checkpoint; without the id, a copy
    staged by an earlier query could be taken for the new query's batch.
    """
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query_name}-{query_id or 'batch'}-{batch_id}"


def upsert_writer(path: str, spec: store.TableSpec, query_name: str) -> BatchWriter:
    """A ``foreachBatch`` function that upserts each micro-batch into the table at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch.sparkSession, path, batch, spec, batch_id=batch_name(batch, query_name, batch_id))

    return write


def quote_writer(path: str, query_name: str) -> BatchWriter:
    """A ``foreachBatch`` function that appends a micro-batch's quotes to the quote table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = quotes.quotes(quotes.split_sides(batch))
        store.upsert(batch.sparkSession, path, rows, store.QUOTE_SPEC, batch_id=batch_name(batch, query_name, batch_id))

    return write


def _start(df: DataFrame, name: str, checkpoint: str, writer: BatchWriter, output_mode: str, trigger: dict) -> StreamingQuery:
    return (
        df.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(writer)
        .trigger(**trigger)
        .start()
    )


def start_rollup(
    trades: DataFrame,
    duration: str,
    table_path: str,
    spec: store.TableSpec,
    checkpoint: str,
    name: str,
    trigger: dict = AVAILABLE_NOW,
    lateness: str | None = None,
    output_mode: str = "update",
    writer: BatchWriter | None = None,
) -> StreamingQuery:
    """Starts a rollup stream of ``trades`` upserted into ``table_path``."""
    agg = rollups.rollup(trades, duration, lateness)
    return _start(agg, name, checkpoint, writer or upsert_writer(table_path, spec, name), output_mode, trigger)


def start_quotes(
    trades: DataFrame, table_path: str, checkpoint: str, name: str = "quotes", trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Starts the quote stream: each micro-batch appended to the quote table."""
    return _start(trades, name, checkpoint, quote_writer(table_path, name), "append", trigger)


def start_trades_table(
    trades: DataFrame, path: str, checkpoint: str, trigger: dict = AVAILABLE_NOW, name: str = "trades"
) -> StreamingQuery:
    """Starts appending trade rows to a Parquet table through the exactly-once file sink."""
    return (
        trades.writeStream.queryName(name)
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def start_ingest(
    trades: DataFrame,
    tables: dict[str, str],
    checkpoints: dict[str, str],
    trigger: dict = AVAILABLE_NOW,
    lateness: str | None = None,
    name_suffix: str = "",
) -> list[StreamingQuery]:
    """Starts the minute, hour and quote writers from one trades definition.

    ``tables`` and ``checkpoints`` are keyed by the stored table names; every
    writer gets its own checkpoint.  ``trades`` may be parsed from the topic
    or read from a trades table kept by ``start_trades_table``, which parses
    the topic once for all three writers.
    """
    from tickstream import schemas

    spark = trades.sparkSession
    for name, spec in ((schemas.MINUTE_TABLE, store.MINUTE_SPEC), (schemas.HOUR_TABLE, store.HOUR_SPEC),
                       (schemas.QUOTE_TABLE, store.QUOTE_SPEC)):
        store.create_if_absent(spark, tables[name], spec)
    minute = start_rollup(
        trades, rollups.MINUTE, tables[schemas.MINUTE_TABLE], store.MINUTE_SPEC,
        checkpoints[schemas.MINUTE_TABLE], f"minute_rollup{name_suffix}", trigger, lateness,
    )
    hour = start_rollup(
        trades, rollups.HOUR, tables[schemas.HOUR_TABLE], store.HOUR_SPEC,
        checkpoints[schemas.HOUR_TABLE], f"hour_rollup{name_suffix}", trigger, lateness,
    )
    quote = start_quotes(
        trades, tables[schemas.QUOTE_TABLE], checkpoints[schemas.QUOTE_TABLE], f"quotes{name_suffix}", trigger
    )
    return [minute, hour, quote]


def _wait_released(spark: SparkSession, queries: list[StreamingQuery], timeout_s: float = 60.0) -> None:
    """Waits until stopped queries have left the session's active list, so they can be restarted."""
    ids = {q.id for q in queries}
    deadline = time.monotonic() + timeout_s
    while any(q.id in ids for q in spark.streams.active) and time.monotonic() < deadline:
        time.sleep(0.1)


def await_all(spark: SparkSession, queries: list[StreamingQuery], until_any_stops: bool = False) -> None:
    """Waits until every query stops; the first failure stops the rest and is raised.

    Pass ``until_any_stops`` with a continuous trigger, where no query ends by
    itself: the first one that is stopped then stops the others too.
    """
    active = list(queries)
    while active:
        still = []
        failure = None
        for q in active:
            if q.isActive:
                still.append(q)
            elif q.exception() is not None and failure is None:
                failure = q.exception()
        if failure is not None:
            for q in still:
                q.stop()
            _wait_released(spark, queries)
            raise failure
        if until_any_stops and len(still) < len(queries):
            for q in still:
                q.stop()
            _wait_released(spark, queries)
            return
        active = still
        if active:
            # A timeout keeps a termination that lands between two checks from being missed.
            try:
                spark.streams.awaitAnyTermination(POLL_SECONDS)
            except StreamingQueryException:
                pass  # the failed query is found and raised by the next check
            spark.streams.resetTerminated()
