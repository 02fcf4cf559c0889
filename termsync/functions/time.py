"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """The UTC month of a timestamp as ``yyyy-MM``."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(_MICROS_PER_HOUR))
