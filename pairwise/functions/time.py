"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp, as a date."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_quarter(ts) -> Column:
    """The first day of the UTC calendar quarter of a timestamp."""
    return F.trunc(utc_day(ts), "quarter")


def utc_hour_start(ts) -> Column:
    """The start of the UTC hour of a timestamp."""
    micros = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR)
    return F.timestamp_micros(micros.cast("long"))


def utc_instant(year: int, month: int, day: int) -> Column:
    """Midnight UTC of the given day as a timestamp literal."""
    return F.lit(datetime(year, month, day, tzinfo=timezone.utc))
