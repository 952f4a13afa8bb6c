"""Time expressions over Unix seconds held in a BIGINT column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Mean Gregorian year in seconds (365.2425 days).
SECONDS_PER_YEAR = 31556952
# 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z as Unix seconds.
FIRST_SECOND_OF_YEAR_1 = -62135596800
LAST_SECOND_OF_YEAR_9999 = 253402300799


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_number(ts) -> Column:
    """Days since 1970-01-01 UTC, rounding down (negative before 1970)."""
    return F.floor(_col(ts) / F.lit(SECONDS_PER_DAY)).cast("bigint")


def year_index(ts) -> Column:
    """Whole mean Gregorian years since 1970, rounding down; defined for any ts."""
    return F.floor(_col(ts) / F.lit(SECONDS_PER_YEAR)).cast("bigint")


def rated_year(ts) -> Column:
    """Calendar year (UTC, proleptic Gregorian) of ts, null outside years 1..9999."""
    t = _col(ts)
    in_range = t.between(F.lit(FIRST_SECOND_OF_YEAR_1), F.lit(LAST_SECOND_OF_YEAR_9999))
    # Work on dates, not timestamps, so the session time zone plays no part.
    days = F.floor(t / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.when(in_range, F.year(F.date_from_unix_date(days))).cast("int")


def rated_month(ts) -> Column:
    """First day of the UTC calendar month of ts, null outside years 1..9999."""
    t = _col(ts)
    in_range = t.between(F.lit(FIRST_SECOND_OF_YEAR_1), F.lit(LAST_SECOND_OF_YEAR_9999))
    days = F.floor(t / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.when(in_range, F.trunc(F.date_from_unix_date(days), "month"))
