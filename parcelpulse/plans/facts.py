"""One wide table of order lines, so that later analyses need no joins of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpulse.functions.labels import DELIVERED, late_label
from parcelpulse.functions.times import month_start, whole_days_between
from parcelpulse.plans.categories import CATEGORY, product_categories
from parcelpulse.plans.orders import DELIVERED_AT, ESTIMATED_AT, PURCHASED_AT, typed_orders
from parcelpulse.plans.retention import PERSON
from parcelpulse.plans.reviews import first_review_scores


def order_line_facts(lines: DataFrame, orders: DataFrame, customers: DataFrame, reviews: DataFrame,
                     products: DataFrame, categories: DataFrame) -> DataFrame:
    """Each order line once, with its category, person, state, delivery outcome and first review's score.

    Repeated loads of a line count as one. Lines stay whatever their order's status, and even if the order, its
    customer or the product is missing; what isn't known is NULL. Delay and label need a delivered order with both dates.
    """
    # dealt by order, lines meet their copies, their order and its review without moving again
    once = (lines.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
            .repartition("order_id").dropDuplicates(["order_id", "order_item_id"]))
    delay = F.when(F.col("order_status") == DELIVERED, whole_days_between(ESTIMATED_AT, DELIVERED_AT))
    outcomes = (typed_orders(orders, (PURCHASED_AT, DELIVERED_AT, ESTIMATED_AT))
                .join(customers.select("customer_id", PERSON, "customer_state"), "customer_id", "left")
                .select("order_id", PERSON, "customer_state", month_start(PURCHASED_AT).alias("purchase_month"),
                        delay.alias("delivery_delay_days"), late_label(delay).alias("late_delivery")))
    return (once.join(outcomes, "order_id", "left").join(first_review_scores(reviews), "order_id", "left")
            .join(product_categories(products, categories), "product_id", "left")
            .select("order_id", "order_item_id", "product_id", "seller_id", CATEGORY, "price", "freight_value", PERSON,
                    "customer_state", "purchase_month", "delivery_delay_days", "late_delivery", "review_score"))
