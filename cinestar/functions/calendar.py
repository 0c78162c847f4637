"""Calendar attributes of the date dimension and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts: Column | str) -> Column:
    """First day (a date) of the UTC calendar month of a timestamp or date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def date_id(d: Column | str) -> Column:
    """The date as the integer YYYYMMDD."""
    return F.date_format(_c(d), "yyyyMMdd").cast("int")


def month_name(d: Column | str) -> Column:
    """English month name right-padded with spaces to 9 characters ('May      ')."""
    return F.rpad(F.date_format(_c(d), "MMMM"), 9, " ")


def day_name(d: Column | str) -> Column:
    """English weekday name right-padded with spaces to 9 characters ('Saturday ')."""
    return F.rpad(F.date_format(_c(d), "EEEE"), 9, " ")


def quarter_label(d: Column | str) -> Column:
    """'Q1' to 'Q4'."""
    return F.concat(F.lit("Q"), F.quarter(_c(d)).cast("string"))


def is_weekend(d: Column | str) -> Column:
    """True for Saturday and Sunday (Spark numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(_c(d)).isin(1, 7)
