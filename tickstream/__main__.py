"""Command line: run the ingest writers or answer a question.

    python -m tickstream ingest --root /shared/market --feed /data/topic
    python -m tickstream ingest --root /shared/market --kafka broker:9092 --topic crypto --trigger "10 seconds"
    python -m tickstream ask hourly_totals --data /data/feed [--as-of 2026-03-10T23:30:30Z]
    python -m tickstream respond --root /shared/market --symbols XBTUSD ETHUSD

``ingest`` keeps the minute, hour, quote and newest-quote tables under ``--root``
current.  It reads each record once and publishes every micro-batch to all tables
in one commit; rerunning it resumes where it stopped.  ``ask`` prints the answer of one of the
batch jobs.  ``respond`` answers all of the service's questions from the tables that
``ingest`` keeps, without reading the topic.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import UTC, datetime

from tickstream.operators import envelope
from tickstream.plans import feed_jobs, service_jobs
from tickstream.session import build_session, use_utc
from tickstream.sources import stream
from tickstream.streaming import jobs, live


def _ingest(args: argparse.Namespace) -> None:
    spark = build_session(app_name="tickstream-ingest")
    use_utc(spark)
    if args.kafka:
        records = stream.kafka_stream(spark, args.kafka, args.topic, max_offsets_per_trigger=args.max_records)
    else:
        records = stream.record_stream(spark, args.feed)
    trigger = {"processingTime": args.trigger} if args.trigger else jobs.AVAILABLE_NOW
    root = args.root.rstrip("/")
    query = live.start(envelope.extract_trades(records), root, "ingest", live.keep_tables, trigger=trigger)
    jobs.await_all(spark, [query], until_any_stops=args.trigger is not None)


def _ask(args: argparse.Namespace) -> None:
    job = getattr(feed_jobs, args.question)
    spark = build_session(app_name=f"tickstream-{args.question}")
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(job).parameters else {}
    answer = job(spark, args.data, **kwargs).persist()
    answer.show(answer.count() if args.rows is None else args.rows, truncate=False)


def _respond(args: argparse.Namespace) -> None:
    spark = build_session(app_name="tickstream-respond")
    symbols = spark.createDataFrame([(s,) for s in args.symbols], "symbol string")
    as_of = args.as_of or datetime.now(UTC)
    for row in service_jobs.live_responses(spark, args.root.rstrip("/"), symbols, as_of).toLocalIterator():
        print(row.status, row.route, row.doc)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickstream")
    sub = parser.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest", help="keep the stored tables up to date from the topic")
    ingest.add_argument("--root", required=True, help="folder of the stored tables and checkpoints")
    ingest.add_argument("--feed", help="Parquet folder of topic records")
    ingest.add_argument("--kafka", help="Kafka bootstrap servers")
    ingest.add_argument("--topic", default="crypto", help="Kafka topic")
    ingest.add_argument("--max-records", type=int, help="records per micro-batch from Kafka")
    ingest.add_argument("--trigger", help='processing-time trigger, e.g. "10 seconds"; default: what is available now')
    ingest.set_defaults(run=_ingest)

    ask = sub.add_parser("ask", help="print the answer of a batch job over a data folder")
    questions = [n for n, f in inspect.getmembers(feed_jobs, inspect.isfunction)
                 if not n.startswith("_") and f.__module__ == feed_jobs.__name__]
    ask.add_argument("question", choices=questions)
    ask.add_argument("--data", required=True, help="folder holding feed_records.parquet and the other tables")
    ask.add_argument("--as-of", help="evaluation instant, e.g. 2026-03-10T23:30:30Z")
    ask.add_argument("--rows", type=int, help="print only so many rows; default: all")
    ask.set_defaults(run=_ask)

    respond = sub.add_parser("respond", help="answer all questions from the tables that ingest keeps")
    respond.add_argument("--root", required=True, help="folder of the stored tables")
    respond.add_argument("--symbols", nargs="+", required=True, help="symbols to report and rank")
    respond.add_argument("--as-of", help="evaluation instant; default: now")
    respond.set_defaults(run=_respond)

    args = parser.parse_args(argv)
    if args.command == "ingest" and not (args.feed or args.kafka):
        parser.error("ingest needs --feed or --kafka")
    args.run(args)


if __name__ == "__main__":
    main()
