"""Aggregate measures with one definition for marts, dashboards and metrics.

Money columns are decimals and are summed exactly; ratios are computed in
double precision and rounded half away from zero at a fixed number of places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(x: Column, places: int) -> Column:
    """Round a double half away from zero by scaling: round(x * 10^k) / 10^k."""
    scale = float(10**places)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def ratio(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """numerator / denominator as doubles, rounded; a zero or NULL base gives NULL."""
    q = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    return round_half_away(q, places)


def money_sum(c: Column | str) -> Column:
    """Exact decimal sum, typed decimal(38,2)."""
    return F.sum(_col(c)).cast(MONEY)


def line_count() -> Column:
    return F.count(F.lit(1))


def distinct_count(c: Column | str) -> Column:
    """Exact count of distinct non-NULL values."""
    return F.count_distinct(_col(c))


def units_sum(c: Column | str = "quantity") -> Column:
    return F.sum(_col(c)).cast("bigint")


def margin(profit: Column | str = "profit", revenue: Column | str = "revenue") -> Column:
    """sum(profit) / sum(revenue), 4 places; never a mean of line margins."""
    return ratio(F.sum(_col(profit)), F.sum(_col(revenue)), 4)


def weighted_discount(discount: Column | str = "discount", revenue: Column | str = "revenue") -> Column:
    """sum(discount * revenue) / sum(revenue), 4 places.

    A line with a NULL discount adds nothing to the numerator but keeps its
    revenue in the denominator.
    """
    return ratio(F.sum(_col(discount) * _col(revenue)), F.sum(_col(revenue)), 4)


def average_order_value(revenue: Column | str = "revenue", order_id: Column | str = "order_id") -> Column:
    """sum(revenue) / distinct orders, 2 places."""
    return ratio(F.sum(_col(revenue)), F.count_distinct(_col(order_id)), 2)


def revenue_per_unit(revenue: Column | str = "revenue", quantity: Column | str = "quantity") -> Column:
    """sum(revenue) / sum(quantity), 2 places."""
    return ratio(F.sum(_col(revenue)), F.sum(_col(quantity)), 2)


def profitable_percentage(profit: Column | str = "profit") -> Column:
    """100 * lines with profit > 0 / all lines, 2 places; NULL on no lines."""
    return ratio(F.lit(100.0) * F.count_if(_col(profit) > 0), F.count(F.lit(1)), 2)


def growth(current: Column, previous: Column, absolute_base: bool = False) -> Column:
    """(current - previous) / previous, 4 places; |previous| as base if asked."""
    base = F.abs(previous) if absolute_base else previous
    return ratio(current - previous, base, 4)
