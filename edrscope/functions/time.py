"""UTC calendar parts of a timestamp, independent of the session time zone.

Event times are instants. Dates, hours and minute buckets are derived from microseconds since
the epoch so that a report never depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_MINUTE = 60 * 1_000_000
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day of ``ts`` in UTC, 0 to 23."""
    return F.floor(F.pmod(F.unix_micros(_col(ts)), F.lit(_MICROS_PER_DAY)) / _MICROS_PER_HOUR).cast("int")


def utc_minute(ts: Column | str) -> Column:
    """Minute of the hour of ``ts`` in UTC, 0 to 59."""
    return F.floor(F.pmod(F.unix_micros(_col(ts)), F.lit(_MICROS_PER_HOUR)) / _MICROS_PER_MINUTE).cast("int")


def floor_to(ts: Column | str, micros: int) -> Column:
    """``ts`` floored to a multiple of ``micros`` since the epoch."""
    u = F.unix_micros(_col(ts))
    return F.timestamp_micros(u - F.pmod(u, F.lit(micros)))


def minute_start(ts: Column | str) -> Column:
    """``ts`` floored to the minute."""
    return floor_to(ts, _MICROS_PER_MINUTE)


def hour_start(ts: Column | str) -> Column:
    """``ts`` floored to the hour."""
    return floor_to(ts, _MICROS_PER_HOUR)
