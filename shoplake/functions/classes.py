"""Business classes assigned to single sales lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Margin thresholds of the sale-quality classes.
GOOD_MARGIN = 0.1635
EXCELLENT_MARGIN = 0.40

# Discount bands: (upper bound inclusive, label, order); zero and "over" bands
# are handled around them.
DISCOUNT_BANDS = [
    (0.10, "1-10%", 2),
    (0.20, "11-20%", 3),
    (0.40, "21-40%", 4),
]
NO_DISCOUNT = ("No discount", 1)
OVER_DISCOUNT = ("Over 40%", 5)


def sale_quality(
    profit: Column | str = "profit",
    line_margin: Column | str = "profit_margin",
    good: float = GOOD_MARGIN,
    excellent: float = EXCELLENT_MARGIN,
) -> Column:
    """First class that applies: Unprofitable, Excellent, Good, else Low margin.

    Thresholds apply to the line's rounded margin; NULL profit and positive
    profit on zero sales land in 'Low margin'.
    """
    p = F.col(profit) if isinstance(profit, str) else profit
    m = F.col(line_margin) if isinstance(line_margin, str) else line_margin
    return (
        F.when(p <= 0, F.lit("Unprofitable"))
        .when(m >= F.lit(excellent), F.lit("Excellent"))
        .when(m >= F.lit(good), F.lit("Good"))
        .otherwise(F.lit("Low margin"))
    )


def _band(discount: Column, pick: int) -> Column:
    expr = F.when(discount == 0, F.lit(NO_DISCOUNT[pick]))
    for upper, label, order in DISCOUNT_BANDS:
        expr = expr.when(discount <= F.lit(upper), F.lit((label, order)[pick]))
    return expr.otherwise(F.lit(OVER_DISCOUNT[pick]))


def discount_band(discount: Column | str = "discount") -> Column:
    """Band label; negatives fall in '1-10%', NULL in 'Over 40%'."""
    d = F.col(discount) if isinstance(discount, str) else discount
    return _band(d, 0)


def band_order(discount: Column | str = "discount") -> Column:
    """Band number 1 to 5 matching ``discount_band``."""
    d = F.col(discount) if isinstance(discount, str) else discount
    return _band(d, 1).cast("int")
