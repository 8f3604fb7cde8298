"""How often orders arrive late, and by how many days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpulse.functions.labels import DELIVERED, LATE, percent_text
from parcelpulse.functions.times import coerce_timestamp, month_start, utc_date
from parcelpulse.operators.distribution import equal_width_histogram
from parcelpulse.plans.orders import (
    DELIVERED_AT,
    ESTIMATED_AT,
    PURCHASED_AT,
    delivered_orders,
    typed_orders,
)


def missing_delivery_dates(orders: DataFrame) -> DataFrame:
    """Among delivered orders, how many lack a readable delivery date / estimate."""
    return delivered_orders(orders).agg(
        F.count_if(F.col(DELIVERED_AT).isNull()).cast("bigint").alias("missing_delivered_customer_date"),
        F.count_if(F.col(ESTIMATED_AT).isNull()).cast("bigint").alias("missing_estimated_delivery_date"),
    )


def delivery_cleaning_summary(orders: DataFrame) -> DataFrame:
    """Delivered orders, those keeping both dates, and the share retained (4 digits)."""
    counts = delivered_orders(orders).agg(
        F.count(F.lit(1)).cast("double").alias("raw"),
        F.count_if(F.col(DELIVERED_AT).isNotNull() & F.col(ESTIMATED_AT).isNotNull())
        .cast("double").alias("clean"),
    )
    share = F.bround(F.try_divide(F.col("clean"), F.col("raw")), 4)
    return counts.select(F.explode(F.array(
        F.struct(F.lit("Delivered orders (raw)").alias("metric"), F.col("raw").alias("value")),
        F.struct(F.lit("Delivered orders after dropping missing dates").alias("metric"),
                 F.col("clean").alias("value")),
        F.struct(F.lit("Share retained").alias("metric"), share.alias("value")),
    )).alias("_m")).select("_m.metric", "_m.value")


def delay_histogram(clean: DataFrame, bins: int = 60, view: tuple[float, float] = (-30.0, 30.0)) -> DataFrame:
    """Equal-width delay bins over all clean delivered orders, flagged for the ±30 day view."""
    return equal_width_histogram(clean, "delivery_delay_days", bins, view)


def late_delivery_share(clean: DataFrame) -> DataFrame:
    """Orders and share per late label, with a one-decimal percentage label."""
    per_label = clean.groupBy("late_delivery").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return per_label.withColumn("share", share).withColumn("label", percent_text("share", 1))


def late_share_by_purchase_month(clean: DataFrame) -> DataFrame:
    """Clean delivered orders, late orders and late share per UTC purchase month."""
    return (clean.groupBy(month_start(PURCHASED_AT).alias("purchase_month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("late_delivery") == "Late").cast("bigint").alias("late_orders"))
            .withColumn("late_share", F.col("late_orders") / F.col("orders")))


def late_share_by_state(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean delivered orders, late orders, late share and mean delay per customer state.

    Orders are first summed per customer_id, combined map-side, so a customer
    id holding a large share of the orders (or the NULL id) reaches the join
    as one row; the join's shuffle on customer_id reuses that partitioning.
    Orders without a customer row, or whose customer has no state, form the
    NULL state.
    """
    per_customer = clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.count_if(F.col("late_delivery") == LATE).cast("bigint").alias("_late"),
        F.sum("delivery_delay_days").cast("bigint").alias("_delay"))
    joined = per_customer.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    return (joined.groupBy("customer_state")
            .agg(F.sum("_orders").alias("orders"), F.sum("_late").alias("late_orders"),
                 F.sum("_delay").alias("_delay"))
            .select("customer_state", "orders", "late_orders",
                    (F.col("late_orders") / F.col("orders")).alias("late_share"),
                    (F.col("_delay") / F.col("orders")).alias("mean_delay_days")))


def delay_summary_by_status(clean: DataFrame) -> DataFrame:
    """Count, mean, exact median and extremes of the delay per late label."""
    d = F.col("delivery_delay_days")
    return clean.groupBy("late_delivery").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(d).alias("mean_delay"),
        F.median(d).cast("double").alias("median_delay"),
        F.min(d).alias("min_delay"),
        F.max(d).alias("max_delay"),
    )


def approx_delay_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of the delay per label (sketch, one pass, bounded memory)."""
    q = F.percentile_approx("delivery_delay_days", [0.5, 0.9, 0.99], accuracy)
    return clean.groupBy("late_delivery").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "late_delivery", "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def late_delivery_causes(clean: DataFrame, lines: DataFrame) -> DataFrame:
    """Mean length of each leg of a delivery, by late label and whether the seller handed over late.

    A handover is late when the carrier got the order after the earliest shipping limit of its lines;
    it is NULL without a readable time or lines. Lengths are fractional days, negative ones included.
    """
    limit = coerce_timestamp("shipping_limit_date", dict(lines.dtypes)["shipping_limit_date"])
    limits = lines.groupBy("order_id").agg(F.min(limit).alias("_limit"))
    approved, carrier = "order_approved_at", "order_delivered_carrier_date"
    timed = typed_orders(clean.select("order_id", "late_delivery", PURCHASED_AT, approved, carrier, DELIVERED_AT, ESTIMATED_AT),
                         (approved, carrier))

    def mean_days(start: str, end: str) -> Column:
        return F.avg((F.unix_micros(end) - F.unix_micros(start)) / 86_400_000_000)

    return (timed.join(limits, "order_id", "left")
            .groupBy("late_delivery", (F.col(carrier) > F.col("_limit")).alias("late_handover"))
            .agg(F.count("*").alias("orders"),
                 mean_days(PURCHASED_AT, approved).alias("mean_approval_days"),
                 mean_days(approved, carrier).alias("mean_handover_days"),
                 mean_days(carrier, DELIVERED_AT).alias("mean_transit_days"),
                 mean_days(PURCHASED_AT, ESTIMATED_AT).alias("mean_promised_days")))


def delivery_backlog(orders: DataFrame) -> DataFrame:
    """Day by day, orders bought and delivered, and how many were underway or overdue when the day ended.

    An order only changes these numbers on a few days, so each one gives its changes and the running sum goes over one
    row per day. Canceled and unavailable orders are left out, and delivered ones that lack their delivery time.
    """
    delivered = F.col(DELIVERED_AT)
    kept = typed_orders(orders, (PURCHASED_AT, DELIVERED_AT, ESTIMATED_AT)).where(
        F.col(PURCHASED_AT).isNotNull() & ~F.col("order_status").isin("canceled", "unavailable")
        & ((F.col("order_status") != DELIVERED) | delivered.isNotNull()))
    bought, arrived = utc_date(PURCHASED_AT), utc_date(DELIVERED_AT)
    # Overdue from the first day that ends 24 hours or more after the estimated time.
    overdue = F.greatest(bought, F.date_add(utc_date(F.col(ESTIMATED_AT) - F.expr("interval 1 microsecond")), 1))
    overdue = F.when(F.col(ESTIMATED_AT).isNotNull() & (delivered.isNull() | (overdue < arrived)), overdue)

    def change(day: Column, **counts: int) -> Column:
        return F.struct(day.alias("day"), *(F.lit(counts.get(c, 0)).alias(c) for c in ("bought", "arrived", "open", "late")))

    changes = kept.select(F.inline(F.array(
        change(bought, bought=1, open=1), change(arrived, arrived=1),
        change(F.when(delivered.isNotNull(), F.greatest(bought, arrived)), open=-1),
        change(overdue, late=1), change(F.when(overdue.isNotNull(), arrived), late=-1))))
    days = changes.where("day is not null").groupBy("day").agg(*(F.sum(c).alias(c) for c in ("bought", "arrived", "open", "late")))
    span = days.where("bought > 0").agg(F.min("day").alias("_from"), F.max("day").alias("_to")).where("_from is not null")
    calendar = span.select(F.explode(F.sequence("_from", "_to")).alias("day"))
    so_far = Window.orderBy("day")
    return calendar.join(days, "day", "left").select(
        "day", F.coalesce("bought", F.lit(0)).alias("purchased_orders"), F.coalesce("arrived", F.lit(0)).alias("delivered_orders"),
        F.sum("open").over(so_far).alias("open_orders"), F.sum("late").over(so_far).alias("overdue_orders"))
