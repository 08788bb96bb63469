"""Time helpers: the evaluation instant, bucket floors and strict timestamp text.

Questions are answered "as of" an instant.  ``as_of`` is a parameter instead of
the wall clock so that answers are repeatable; bounds derived from it are plain
Python values that Spark folds into literals and pushes into scans.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant: date 'T' time, optional fraction, then 'Z' or a +hh:mm / -hh:mm offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

# Hand-written quote time: 'YYYY-MM-DD HH:MM:SS' with an optional '.fff' fraction, in UTC.
QUOTE_TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?\z"


def to_utc(value: str | datetime | None) -> datetime:
    """An aware UTC datetime from text, a datetime (naive means UTC) or ``None`` (now)."""
    if value is None:
        return datetime.now(timezone.utc)
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def floor_minute(value: datetime) -> datetime:
    return value.replace(second=0, microsecond=0)


def floor_hour(value: datetime) -> datetime:
    return value.replace(minute=0, second=0, microsecond=0)


def ts_lit(value: datetime) -> Column:
    """A TIMESTAMP literal for an aware datetime; the instant is kept exactly."""
    return F.lit(value)


def minutes(n: int) -> timedelta:
    return timedelta(minutes=n)


def hours(n: int) -> timedelta:
    return timedelta(hours=n)


def parse_iso_instant(text: Column) -> Column:
    """Strict ISO-8601 text to TIMESTAMP; any other form, or an impossible date, is NULL."""
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def parse_quote_time(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.fff]' read as a UTC instant; anything else is NULL.

    The text carries no zone, so it is given an explicit 'Z' before the cast
    and the session zone plays no part.
    """
    return F.when(
        text.rlike(QUOTE_TIME_TEXT),
        F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z")).try_cast("timestamp"),
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
