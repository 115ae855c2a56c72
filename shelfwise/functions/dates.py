"""Clock handling: one fixed ``as_of`` instant per run, compared in UTC.

All arithmetic is done on epoch microseconds and epoch days, so results do
not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default clock for ages and staleness; a run passes its own start time.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)

_MICROS_PER_DAY = 86_400_000_000


def as_utc(value: dt.datetime | str | None) -> dt.datetime:
    """Normalise an ``as_of`` argument to an aware UTC datetime (None means now)."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant(value: dt.datetime) -> Column:
    """A timestamp literal for an aware datetime."""
    return F.lit(as_utc(value)).cast("timestamp")


def utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def epoch_micros(col: Column) -> Column:
    """Microseconds since the epoch of a timestamp, or of a date at UTC midnight."""
    return F.when(col.isNull(), F.lit(None).cast("long")).otherwise(F.unix_micros(col.cast("timestamp")))


def date_epoch_micros(col: Column) -> Column:
    return F.unix_date(col).cast("long") * F.lit(_MICROS_PER_DAY)


def whole_days_since(col: Column, as_of: dt.datetime, is_date: bool = False) -> Column:
    """Whole 24-hour periods from ``col`` to ``as_of``, floored (negative in the future).

    Dates count from their UTC midnight.
    """
    start = date_epoch_micros(col) if is_date else F.unix_micros(col)
    as_of_micros = int(as_utc(as_of).timestamp()) * 1_000_000 + as_utc(as_of).microsecond
    return F.floor((F.lit(as_of_micros) - start) / F.lit(_MICROS_PER_DAY)).cast("int")


def days_to_date(col: Column, as_of: dt.datetime) -> Column:
    """Calendar days from a date to the UTC date of ``as_of``."""
    return F.datediff(F.lit(as_utc(as_of).date()), col)


def staleness_cutoff(as_of: dt.datetime, days: int = 365) -> dt.datetime:
    """Midnight (UTC) of the date ``days`` days before ``as_of``."""
    return utc_midnight(as_utc(as_of).date() - dt.timedelta(days=days))


def utc_date(col: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))
