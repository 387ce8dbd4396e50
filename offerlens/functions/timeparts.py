"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)).cast("bigint") * F.lit(MICROS_PER_HOUR)
    )


def utc_midnight(d: Column) -> Column:
    """Midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(d).cast("bigint") * F.lit(MICROS_PER_DAY))
