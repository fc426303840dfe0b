"""Customer segments and products bought together, from the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import measures as m
from ..operators.dimensional import UNKNOWN
from ..operators.ordering import count_above
from ..sources.tables import written_once
from .warehouse import Warehouse


def customer_recency_frequency(wh: Warehouse) -> DataFrame:
    """Per known customer: days since the last order, orders of the last 12 months and revenue quarter.

    The reference day is the fact's latest order date.  ``revenue_band`` is 1
    for the quarter of customers with the highest lifetime revenue; customers
    with equal revenue share a band.  This is personal data, so it is not among
    the tables published to analysts.
    """
    wh = wh.with_stored("fct_sales")
    last_day = wh.fct_sales.agg(F.max("order_date")).scalar()
    lines = wh.fct_sales.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "order_date", "revenue",
        F.when(F.col("order_date") > F.add_months(last_day, -12), F.col("order_id")).alias("recent_order"),
    )
    customers = lines.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        m.distinct_count("recent_order").alias("orders_last_12_months"),
        m.money_sum("revenue").alias("lifetime_revenue"),
    )
    customers = customers.join(wh.silver_customer.select("customer_id"), "customer_id", "left_semi")
    ranked = written_once(count_above(customers, "lifetime_revenue", "above"), "customers")
    listed = ranked.agg(F.count("lifetime_revenue")).scalar()
    return ranked.select(
        "customer_id",
        F.datediff(last_day, "last_order").alias("days_since_last_order"),
        "orders_last_12_months",
        "lifetime_revenue",
        (F.floor(F.col("above") * 4 / listed) + 1).cast("int").alias("revenue_band"),
    )


def products_bought_together(wh: Warehouse) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance (``lift``).

    Repeated lines and quantities of an order don't matter; unknown products
    are left out.
    """
    known = wh.fct_sales.where(F.col("order_id").isNotNull() & (F.col("product_code") != UNKNOWN))
    baskets = written_once(known.select("order_id", "product_code").distinct(), "baskets")
    orders = baskets.agg(F.count_distinct("order_id")).scalar().cast("double")
    a, b = (baskets.select("order_id", F.col("product_code").alias(f"product_{x}")) for x in "ab")
    pairs = (
        a.join(b, "order_id").where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    sold = baskets.groupBy("product_code").agg(F.count(F.lit(1)).alias("n"))
    for x in "ab":
        pairs = pairs.join(sold.select(F.col("product_code").alias(f"product_{x}"), F.col("n").alias(f"orders_{x}")), f"product_{x}")
    lift = F.col("orders_together") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
