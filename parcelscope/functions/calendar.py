"""Calendar arithmetic that does not depend on the session time zone.

Dates and timestamps are read as UTC: a day is a count of days since the epoch and
an hour a multiple of 3,600,000,000 microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_year(date) -> Column:
    """ISO 8601 week-numbering year of a date (2025-12-29 is in 2026)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(date)).cast("int")


def iso_week(date) -> Column:
    """ISO 8601 week of a date, Monday-based, week 1 holding the first Thursday."""
    return F.weekofyear(_col(date)).cast("int")


def monday(date) -> Column:
    """The Monday on which the ISO week of a date begins."""
    return F.date_sub(_col(date), F.weekday(_col(date)))


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts) -> Column:
    """A timestamp truncated to its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def date_start_micros(date) -> Column:
    """Microseconds since the epoch of a date's UTC midnight."""
    return F.unix_date(_col(date)).cast("long") * F.lit(MICROS_PER_DAY)


def event_start(date, hour) -> Column:
    """The start of the stored hour on the stored date, read as UTC; null unless the
    date is known and the hour lies in 0..23."""
    h = _col(hour)
    ok = _col(date).isNotNull() & h.between(0, 23)
    return F.when(ok, F.timestamp_micros(date_start_micros(date) + h.cast("long") * F.lit(MICROS_PER_HOUR)))
