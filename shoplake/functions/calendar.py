"""Calendar parts of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(d, "month")


def day_of_week_sunday_zero(d: Column) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return (F.dayofweek(d) - 1).cast("int")


def month_name(d: Column) -> Column:
    """English full month name, e.g. 'January'."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """English full day name, e.g. 'Sunday'."""
    return F.date_format(d, "EEEE")


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(d).isin(1, 7)
