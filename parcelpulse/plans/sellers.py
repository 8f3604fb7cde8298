"""Is late delivery concentrated in a few sellers?

The same measures as the category table, per seller: every line counts for
orders and revenue whatever the order's status; the late rate covers the
seller's clean delivered orders and the mean score their scored orders. An
order shipped by several sellers counts once for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpulse.plans.reviews import orders_with_first_review


def order_seller_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per (order, seller) over all lines, exact decimal, 0 when all prices are NULL."""
    return lines.groupBy("order_id", "seller_id").agg(
        F.coalesce(F.sum("price"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("seller_revenue"))


def seller_delivery_kpis(lines: DataFrame, clean: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders, revenue, clean delivered and late orders, late rate and mean score per seller.

    Lines are summed per (order, seller) before the join, and the per-seller
    aggregate combines map-side, so a very popular seller costs one partial
    row per task.
    """
    outcomes = orders_with_first_review(clean, reviews).select("order_id", "late_delivery", "review_score")
    joined = order_seller_revenue(lines).join(outcomes, "order_id", "left")
    late = F.col("late_delivery") == "Late"
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("seller_revenue"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("revenue"),
        F.count("late_delivery").alias("delivered_orders"),
        F.count_if(late).cast("bigint").alias("late_orders"),
        F.avg(F.when(F.col("late_delivery").isNotNull(), late.cast("double"))).alias("late_rate"),
        F.avg("review_score").alias("mean_review"),
    )
