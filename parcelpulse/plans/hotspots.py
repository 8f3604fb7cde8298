"""Where are orders late too often to be chance?

Every seller, state, category and month, and every pair of different kinds, is a group. Each group's late orders are
held against the late share of all orders, and the p-values are adjusted for the number of groups looked at.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpulse.functions.labels import LATE
from parcelpulse.functions.stats import binomial_upper_tail
from parcelpulse.functions.times import utc_date
from parcelpulse.operators.significance import false_discovery_adjusted
from parcelpulse.plans.categories import CATEGORY, product_categories
from parcelpulse.plans.orders import PURCHASED_AT

GROUP = ["kind_1", "value_1", "kind_2", "value_2"]
KINDS = ("category", "month", "seller", "state")


def late_groups(clean: DataFrame, customers: DataFrame, lines: DataFrame, products: DataFrame,
                categories: DataFrame) -> DataFrame:
    """Orders and late orders of each group; an order counts once in a group, however many lines put it there.

    Repeated (order, seller, category) rows go before the groups are spread out, and both steps that make rows
    unique work by order, so only counts per group are shuffled after them.
    """
    goods = (lines.select("order_id", "product_id", F.col("seller_id").alias("seller"))
             .join(product_categories(products, categories), "product_id", "left")
             .select("order_id", "seller", F.col(CATEGORY).alias("category")))
    orders = (clean.join(customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id", "left")
              .select("order_id", "state", F.date_format(utc_date(PURCHASED_AT), "yyyy-MM").alias("month"),
                      (F.col("late_delivery") == LATE).alias("late")))
    of_order = orders.join(goods, "order_id", "left").distinct()
    none = F.lit(None).cast("string")
    members = [(F.lit(k), F.col(k), none, none) for k in KINDS]
    members += [(F.lit(a), F.col(a), F.lit(b), F.col(b)) for a, b in combinations(KINDS, 2)]
    named = [F.struct(*(c.alias(name) for c, name in zip(m, GROUP))) for m in members]
    spread = of_order.select("order_id", "late", F.inline(F.array(*named))).distinct()
    return spread.groupBy(*GROUP).agg(F.count("*").alias("orders"), F.count_if("late").alias("late_orders"))


def late_hotspots(groups: DataFrame) -> DataFrame:
    """Each group with the chance of so many late orders or more, plain and adjusted for the number of groups.

    Both depend on the two counts alone, so they are worked out once per pair of counts. The months, which hold every
    order once, give the overall late share.
    """
    months = groups.where("kind_1 = 'month' and kind_2 is null")
    share = months.agg((F.sum("late_orders") / F.sum("orders")).alias("share")).scalar()
    counts = groups.groupBy("orders", "late_orders").agg(F.count("*").alias("_groups"))
    tested = counts.withColumn("p_value", binomial_upper_tail("late_orders", "orders", share))
    adjusted = false_discovery_adjusted(tested, "p_value", "_groups").drop("_groups")
    return groups.join(adjusted, ["orders", "late_orders"]).select(*GROUP, "orders", "late_orders", "p_value", "adjusted_p")
