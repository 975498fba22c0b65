"""Calendar features for wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SUMMER, BETWEEN_SEASONS, WINTER = 1, 0, -1

# Calendar months assigned to each season.
SUMMER_MONTHS = (6, 7, 8)
WINTER_MONTHS = (11, 12, 1, 2, 3)


def parse_timestamp_ntz(text: str) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` into a ``timestamp_ntz`` literal."""
    return F.lit(datetime.fromisoformat(text).isoformat()).cast("timestamp_ntz")


def shifted_hour(hour: Column, hour_offset: Column | str) -> Column:
    """Add a site's offset to the hour of day, modulo 24. A null offset is treated as 0."""
    return F.pmod(hour + F.pmod(F.coalesce(hour_offset, F.lit(0)), 24), 24)


def workday_flag(ts: Column | str) -> Column:
    """Return 1 for Monday to Friday and 0 for weekends. Holidays are ignored."""
    return (F.weekday(ts) < 5).cast("int")


def season_code(month: Column) -> Column:
    """Return 1 for summer months, -1 for winter months and 0 otherwise."""
    return (
        F.when(month.isin(*SUMMER_MONTHS), SUMMER)
        .when(month.isin(*WINTER_MONTHS), WINTER)
        .otherwise(BETWEEN_SEASONS)
    )


def month_start(ts: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(F.to_date(ts), "month")


def day_bucket(ts: Column | str, days: int) -> Column:
    """Return a bucket id shared by ``days`` consecutive days, for partitioning a long time series."""
    return F.floor(F.unix_date(F.to_date(ts)) / days).cast("int")


def to_epoch_hour(ts: Column | str) -> Column:
    """Return the number of whole wall-clock hours since 1970-01-01 00:00."""
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert an epoch hour from :func:`to_epoch_hour` to the timestamp at the start of that hour."""
    return parse_timestamp_ntz("1970-01-01") + F.make_dt_interval(hours=epoch_hour)


def period_key(ts: Column | str, period: str) -> Column:
    """Return an integer key for the period: yyyyMM for ``"month"`` or yyyyMMdd for ``"day"``."""
    month_key = F.year(ts) * 100 + F.month(ts)
    if period == "month":
        return month_key
    if period == "day":
        return month_key * 100 + F.dayofmonth(ts)
    raise ValueError(f"period must be 'month' or 'day', not {period!r}")
