"""Batch jobs over a data folder's message topic.

Each job takes the session and the folder holding the tables, reads what it
needs, and returns a lazy DataFrame (or writes a table and returns it read
back).  They are the batch form of the service's questions and of the feed's
transforms; the streaming jobs in ``tickstream.streaming`` keep the same
tables up to date incrementally.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tickstream.functions.time import to_utc
from tickstream.operators import checks, contracts, documents, envelope, quotes, reports, rollups, subscriptions
from tickstream.operators import order_book as order_books
from tickstream.plans import settings
from tickstream.session import checkpoint_root, use_utc, work_dir
from tickstream.sources import store, tables


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.feed_records(spark, data_dir)


def _trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelope.extract_trades(_feed(spark, data_dir))


def _minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.minute_rollup(_trades(spark, data_dir))


def _hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.hour_rollup(_trades(spark, data_dir))


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.quotes(quotes.split_sides(_trades(spark, data_dir)))


def _watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.watchlist_symbols(spark, data_dir)


# ---- parsing -------------------------------------------------------------------------------


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's connection tag, channel, action and element count."""
    return envelope.parse_envelopes(_feed(spark, data_dir))


def insert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that are inserts on a channel other than instrument."""
    return envelope.insert_messages(_feed(spark, data_dir))


def extract_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade rows of every non-instrument insert with a size and a price."""
    return _trades(spark, data_dir)


def extract_true_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade rows of the trade channel alone."""
    return envelope.extract_true_trades(_feed(spark, data_dir))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the feed's quarantine table (records and elements with no trade row) and returns it."""
    path = f"{work_dir(spark, 'feed_rejects')}/quarantine"
    store.write_quarantine(envelope.feed_rejects(_feed(spark, data_dir)), path)
    return spark.read.parquet(path)


def subscription_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each connection's subscription arguments as (tag, arg_pos, channel, symbol)."""
    return subscriptions.subscription_list(tables.subscriptions(spark, data_dir))


def subscribed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades whose connection subscribed to their channel and symbol."""
    trades = envelope.extract_trades(_feed(spark, data_dir), keep_source=True)
    subs = subscriptions.subscription_list(tables.subscriptions(spark, data_dir))
    return subscriptions.subscribed_trades(trades, subs)


# ---- rollups -------------------------------------------------------------------------------


def minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade count and notional volume per symbol and UTC minute."""
    return _minutes(spark, data_dir)


def hour_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade count and notional volume per symbol and UTC hour, from trades."""
    return _hours(spark, data_dir)


def rollup_by_duration(spark: SparkSession, data_dir: str, duration: str = settings.CHOSEN_DURATION) -> DataFrame:
    """The rollup with a chosen bucket length, aligned to the UTC epoch."""
    return rollups.rollup(_trades(spark, data_dir), duration)


def true_trade_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute rollup of the trade channel alone, without order-book inserts."""
    return rollups.minute_rollup(envelope.extract_true_trades(_feed(spark, data_dir)))


def subscribed_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute rollup of the trades that their connection subscribed to."""
    return rollups.minute_rollup(subscribed_trades(spark, data_dir))


def rollup_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute rollups summed per hour against hour rollups, for every (symbol, hour).

    The trades are parsed once, into a checkpoint in the shared folder, and both
    rollups are made from it by the functions that keep the stored tables.
    """
    checkpoint_root(spark)
    trades = _trades(spark, data_dir).checkpoint(eager=True)
    return checks.rollup_consistency(rollups.minute_rollup(trades), rollups.hour_rollup(trades))


# ---- quotes --------------------------------------------------------------------------------


def split_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades split into exact Buy and Sell sides."""
    return quotes.split_sides(_trades(spark, data_dir))


def pair_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buy paired with every sell at the same symbol and instant; unmatched sides alone.

    The pairing reads the sides in two joins, so they are parsed once and
    checkpointed to the shared folder first; the joins then read that copy.
    """
    checkpoint_root(spark)
    sides = quotes.split_sides(_trades(spark, data_dir)).checkpoint(eager=True)
    return quotes.pair_sides(sides)


def quote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quote per symbol and instant with each side's highest price."""
    return _quotes(spark, data_dir)


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol's newest quote row."""
    return quotes.latest_quotes(_quotes(spark, data_dir))


def current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest buy and sell price of each watchlist symbol; none for a symbol without quotes."""
    return quotes.current_price(_quotes(spark, data_dir), _watchlist(spark, data_dir))


def current_price_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's newest non-NULL buy and sell price, each side on its own."""
    return quotes.latest_filled(_quotes(spark, data_dir))


def current_price_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-price answer as the service's JSON document, with the not-found message."""
    symbols = _watchlist(spark, data_dir)
    prices = quotes.current_price(_quotes(spark, data_dir), symbols)
    return documents.current_price_documents(symbols, prices)


# ---- recent-activity questions over minute rollups ------------------------------------------


def trade_count(
    spark: SparkSession, data_dir: str, n_minutes: int = settings.RECENT_MINUTES, as_of=settings.REPLAY_AS_OF
) -> DataFrame:
    """Trades in the last whole minutes for each watchlist symbol (0 when none)."""
    return reports.trade_count(_minutes(spark, data_dir), _watchlist(spark, data_dir), n_minutes, as_of)


def trade_count_all_symbols(
    spark: SparkSession, data_dir: str, n_minutes: int = settings.RECENT_MINUTES, as_of=settings.REPLAY_AS_OF
) -> DataFrame:
    """The recent-trades count of every symbol at once."""
    return reports.trade_count_all(_minutes(spark, data_dir), n_minutes, as_of)


def trade_count_document(spark: SparkSession, data_dir: str, as_of=settings.REPLAY_AS_OF) -> DataFrame:
    """The recent-trades answer as JSON documents, one per watchlist symbol."""
    return documents.trade_count_documents(trade_count(spark, data_dir, as_of=as_of))


def symbol_volume_since(spark: SparkSession, data_dir: str, as_of=settings.REPLAY_AS_OF) -> DataFrame:
    """Volume per symbol over the minute buckets after the hour before ``as_of``, no upper bound."""
    return reports.volume_since(_minutes(spark, data_dir), as_of)


def watchlist_volume(spark: SparkSession, data_dir: str, as_of=settings.REPLAY_AS_OF) -> DataFrame:
    """Each watchlist symbol's last-hour volume, 0.0 when it has none."""
    return reports.watchlist_volume(_minutes(spark, data_dir), _watchlist(spark, data_dir), as_of)


def top_symbols(spark: SparkSession, data_dir: str, n: int = settings.TOP_N, as_of=settings.REPLAY_AS_OF) -> DataFrame:
    """Top watchlist symbols by last-hour volume, with rank labels and rounded volumes."""
    return reports.top_symbols(_minutes(spark, data_dir), _watchlist(spark, data_dir), n, as_of, cap=reports.TOP_CAP)


def top_symbols_until(spark: SparkSession, data_dir: str, n: int = settings.TOP_N, as_of=settings.REPLAY_AS_OF) -> DataFrame:
    """As ``top_symbols``, with buckets after ``as_of`` left out."""
    return reports.top_symbols(_minutes(spark, data_dir), _watchlist(spark, data_dir), n, as_of, until=True, cap=reports.TOP_CAP)


def top_symbols_all(spark: SparkSession, data_dir: str, n: int = settings.TOP_N_ALL, as_of=settings.REPLAY_AS_OF) -> DataFrame:
    """Every traded symbol ranked by last-hour volume, top ``n``."""
    return reports.top_symbols(_minutes(spark, data_dir), None, n, as_of)


def top_symbols_document(spark: SparkSession, data_dir: str, as_of=settings.REPLAY_AS_OF) -> DataFrame:
    """The top-symbols answer as one JSON object keyed by rank label."""
    return documents.top_symbols_document(top_symbols(spark, data_dir, as_of=as_of))


# ---- hourly reports over hour rollups -----------------------------------------------------------


def hourly_trades(spark: SparkSession, data_dir: str, as_of=settings.REPLAY_AS_OF) -> DataFrame:
    """Trades per symbol and hour over the six whole hours before the current one."""
    return reports.hourly_trades(_hours(spark, data_dir), as_of, settings.REPORT_HOURS)


def hourly_trades_excluding_previous_hour(spark: SparkSession, data_dir: str, as_of=settings.REPLAY_AS_OF) -> DataFrame:
    """Trades per symbol and hour for the six hours before the previous hour."""
    earlier = to_utc(as_of) - timedelta(hours=1)
    return reports.hourly_trades(_hours(spark, data_dir), earlier, settings.REPORT_HOURS)


def hourly_volume(spark: SparkSession, data_dir: str, as_of=settings.REPLAY_AS_OF) -> DataFrame:
    """Volume per symbol and hour over the six whole hours before the current one."""
    return reports.hourly_volume(_hours(spark, data_dir), as_of, settings.REPORT_HOURS)


def volume_by_symbol(spark: SparkSession, data_dir: str, as_of=settings.REPLAY_AS_OF) -> DataFrame:
    """Total volume per symbol over the six whole hours before the current one."""
    return reports.hourly_volume(_hours(spark, data_dir), as_of, settings.REPORT_HOURS, per_hour=False)


def hourly_totals(spark: SparkSession, data_dir: str, as_of=settings.REPLAY_AS_OF) -> DataFrame:
    """Market-wide trades and volume per hour over the twelve whole hours before the current one."""
    return reports.hourly_totals(_hours(spark, data_dir), as_of, settings.TOTAL_HOURS)


def _shared_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour rollup, written once to the shared checkpoint folder for reports that read it twice.

    It is bounded by symbols × hours, so the copy is small; reading it back
    costs far less than parsing the topic again, and it survives executor loss.
    """
    checkpoint_root(spark)
    return _hours(spark, data_dir).checkpoint(eager=True)


def report_documents(spark: SparkSession, data_dir: str, as_of=settings.REPLAY_AS_OF) -> DataFrame:
    """The three hourly reports as the JSON arrays the service returns."""
    hours = _shared_hours(spark, data_dir)
    return (
        documents.report_document(
            "transactions/6-hours", reports.hourly_trades(hours, as_of, settings.REPORT_HOURS),
            ["symbol", "hour_start", "total_trades"],
        )
        .unionByName(
            documents.report_document(
                "volume/6-hours", reports.hourly_volume(hours, as_of, settings.REPORT_HOURS),
                ["symbol", "hour_start", "trades_volume"],
            )
        )
        .unionByName(
            documents.report_document(
                "total/12-hours", reports.hourly_totals(hours, as_of, settings.TOTAL_HOURS),
                ["hour_start", "total_trades", "trades_volume"],
            )
        )
    )


def report_consistency_check(spark: SparkSession, data_dir: str, as_of=settings.REPLAY_AS_OF) -> DataFrame:
    """Per-symbol hourly reports summed per hour against the market totals, for shared hours."""
    hours = _shared_hours(spark, data_dir)
    lo, _ = reports.hour_range(as_of, settings.REPORT_HOURS)
    totals = reports.hourly_totals(hours, as_of, settings.TOTAL_HOURS)
    shared = totals.where(totals["hour_start"] >= lo)
    return checks.report_consistency(
        reports.hourly_trades(hours, as_of, settings.REPORT_HOURS),
        reports.hourly_volume(hours, as_of, settings.REPORT_HOURS),
        shared,
    )


# ---- charts and order books ------------------------------------------------------------------


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening, highest, lowest and closing price with the volume of each symbol and minute, from the trade channel."""
    trades = envelope.channel_elements(_feed(spark, data_dir), envelope.TRADE_CHANNEL, [envelope.INSERT])
    return rollups.candles(trades.where("size is not null and price is not null"), envelope.ELEMENT_ORDER)


def rolling_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and volume of each symbol over the 24 hours up to every minute with trades."""
    return rollups.rolling_totals(_minutes(spark, data_dir), span_s=24 * 3600)


def _book_changes(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The feed's order-book changes, parsed once into the job's folder for the steps that each read them."""
    path = f"{work_dir(spark, job)}/changes"
    order_books.book_changes(_feed(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every symbol's order book as it stands when the feed ends."""
    return order_books.order_book(_book_changes(spark, data_dir, "order_book"))


def top_of_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best bid and best ask of every symbol at the end of each minute in which its book was addressed."""
    return order_books.top_of_book(_book_changes(spark, data_dir, "top_of_book"))


# ---- contracts -------------------------------------------------------------------------------


def instrument_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state of every contract, put together from snapshots and partial updates."""
    return contracts.instrument_state(contracts.instrument_changes(_feed(spark, data_dir)))


def trades_at_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade of the trade channel beside the mark price that its contract had at that moment."""
    feed = _feed(spark, data_dir)
    return contracts.trades_at_mark(envelope.extract_true_trades(feed), contracts.instrument_changes(feed))


def liquidation_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each liquidation order once, though almost every connection delivers it."""
    return contracts.liquidation_orders(_feed(spark, data_dir))
