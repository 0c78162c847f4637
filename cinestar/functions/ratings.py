"""Rating arithmetic: exact rounded means and epoch conversion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinestar.schemas import MEAN

UTC = dt.timezone.utc


def star_total(column: str = "rating") -> Column:
    """Sum of a star column, wide enough for more ratings than any table holds."""
    return F.sum(F.col(column).cast("decimal(12,1)"))


def rounded_mean(total: Column | str, count: Column | str) -> Column:
    """Exact mean ``total / count`` rounded half away from zero to two decimals.

    ``total`` is the decimal sum of ratings and ``count`` the number of rows. The
    quotient of a ``decimal(12,1)`` by a count carries 22 decimal places, so the
    one rounding step sees the exact value (``avg`` on a decimal rounds twice:
    ten 4.0s and 991 3.5s would give 3.51 instead of 3.50).
    """
    total = F.col(total) if isinstance(total, str) else total
    count = F.col(count) if isinstance(count, str) else count
    return F.round(total / count, 2).cast(MEAN)


def epoch_to_time(seconds: Column | str) -> Column:
    """Epoch seconds to a timestamp instant."""
    return F.timestamp_seconds(F.col(seconds) if isinstance(seconds, str) else seconds)


def to_utc_datetime(value) -> dt.datetime:
    """A date, naive datetime (taken as UTC), aware datetime or ISO text as an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    raise TypeError(f"not a date or time: {value!r}")


def to_date(value) -> dt.date:
    """A date, datetime or ``YYYY-MM-DD`` text as a date."""
    if isinstance(value, dt.datetime):
        return to_utc_datetime(value).date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def time_bounds(start, end) -> tuple[dt.datetime, dt.datetime]:
    """Window bounds as aware UTC datetimes at 00:00 of the given dates."""
    return to_utc_datetime(to_date(start)), to_utc_datetime(to_date(end))


def epoch_seconds(value) -> int:
    """Epoch seconds of a date (00:00 UTC) or instant."""
    return int(to_utc_datetime(value).timestamp())
