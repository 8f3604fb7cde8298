"""Are people whose first delivery was late less likely to buy again?

A person is ``customer_unique_id``; ``customer_id`` is only the key that
links an order to it. Orders with no customer row are pooled into one person
with a NULL id. A person's first order is the earliest purchase (unknown
purchase times last, ties by file order) among their clean delivered orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelpulse.functions.labels import LATE, ON_TIME, percent_text
from parcelpulse.functions.times import month_start, whole_days_between
from parcelpulse.operators.ordering import first_per_key, nulls_last
from parcelpulse.operators.significance import chi_square_test, contingency_table
from parcelpulse.operators.survival import day_counts, event_curve, log_rank_test
from parcelpulse.plans.orders import PURCHASED_AT
from parcelpulse.sources.tables import POS

PERSON = "customer_unique_id"


def attach_person(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Left-join each order to its person. Customers grow with orders, so no broadcast hint."""
    return clean.join(customers.select("customer_id", PERSON), "customer_id", "left")


def delivered_orders_with_person(clean: DataFrame, customers: DataFrame) -> DataFrame:
    return attach_person(clean, customers).select(
        "order_id", "customer_id", PERSON, PURCHASED_AT, "late_delivery")


def _first_order_key() -> list:
    return [*nulls_last(F.col(PURCHASED_AT), F.lit(0).cast("timestamp")),
            F.col(POS)]


def first_delivered_order_per_person(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person, the order that defines their first delivery experience."""
    return first_per_key(
        attach_person(clean, customers), [PERSON], _first_order_key(),
        ["order_id", PURCHASED_AT, "late_delivery"])


def customer_repeat_profile(clean: DataFrame, customers: DataFrame, repeat_at: int = 2) -> DataFrame:
    """Per person: first order's label, clean delivered order count and repeat flag.

    One ``min_by`` + ``count`` aggregate by person, combined map-side, so the
    pooled unknown person or a heavy buyer never forms one huge partition.
    """
    first = first_per_key(
        attach_person(clean, customers), [PERSON], _first_order_key(),
        ["order_id", "late_delivery"], count_as="delivered_orders")
    return first.select(
        PERSON,
        F.col("order_id").alias("first_order_id"),
        F.col("late_delivery").alias("first_late_delivery"),
        "delivered_orders",
        (F.col("delivered_orders") >= repeat_at).cast("int").alias("repeat_customer"),
    )


def repeat_rate_by_experience(profile: DataFrame) -> DataFrame:
    """People, repeat buyers and repeat rate per first delivery label."""
    return (profile.groupBy("first_late_delivery")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.coalesce(F.sum("repeat_customer"), F.lit(0)).cast("bigint").alias("repeat_customers"),
                 F.avg("repeat_customer").alias("repeat_rate"))
            .withColumn("label", percent_text("repeat_rate", 1)))


def repeat_contingency(profile: DataFrame) -> DataFrame:
    """People per (first delivery label, repeat flag), zero cells included."""
    return contingency_table(profile, "first_late_delivery", "repeat_customer")


def repeat_chi_square(profile: DataFrame) -> DataFrame:
    """Chi-square test of first delivery label against repeat purchase."""
    return chi_square_test(repeat_contingency(profile), "first_late_delivery", "repeat_customer")


def approx_monthly_active_persons(clean: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Orders and approximate distinct people per purchase month (the unknown person counts once)."""
    orders = attach_person(clean, customers)
    return orders.groupBy(month_start(PURCHASED_AT).alias("purchase_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        (F.approx_count_distinct(PERSON, rsd)
         + F.max(F.col(PERSON).isNull().cast("int"))).cast("bigint").alias("approx_persons"),
    )


def repeat_spans(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """People per first delivery label and days until they bought again, or until the latest purchase of all.

    Orders without a readable purchase time are left out. Only each person's first two orders count, and Spark
    drops the others within each task before the shuffle, so the pooled unknown person stays small.
    """
    known = clean.where(F.col(PURCHASED_AT).isNotNull())
    place = F.row_number().over(Window.partitionBy(PERSON).orderBy(PURCHASED_AT, POS))
    first_two = attach_person(known, customers).withColumn("_place", place).where("_place <= 2")
    people = first_two.groupBy(PERSON).agg(
        F.max(F.when(F.col("_place") == 1, F.col("late_delivery"))).alias("first_late_delivery"),
        F.min(PURCHASED_AT).alias("_first"),
        F.max(F.when(F.col("_place") == 2, F.col(PURCHASED_AT))).alias("_second"))
    latest = known.agg(F.max(PURCHASED_AT)).scalar()
    spans = people.select("first_late_delivery", F.col("_second").isNotNull().alias("returned"),
                          whole_days_between("_first", F.coalesce("_second", latest)).alias("days"))
    return day_counts(spans, "first_late_delivery", "days", "returned")


def repeat_purchase_timing(spans: DataFrame) -> DataFrame:
    """How many people had bought again by each day after a late or an on-time first delivery.

    People with a single order count as long as they could be watched, so newer customers don't pull the share down.
    """
    return (event_curve(spans, "first_late_delivery", "days")
            .select("first_late_delivery", "days", "at_risk", F.col("events").alias("returned"), F.col("share").alias("share_returned")))


def repeat_timing_test(spans: DataFrame) -> DataFrame:
    """Log-rank test of the two curves, people with a late first delivery as x."""
    return log_rank_test(spans, "first_late_delivery", "days", LATE, ON_TIME)


def late_delivery_cost(clean: DataFrame, customers: DataFrame, lines: DataFrame, days: int = 365) -> DataFrame:
    """How much less people spend in the ``days`` after a first delivery that was late, with a 95 % margin.

    Only people who could be watched for so long count. Few people order again, so lines are joined to those later
    orders alone, and summed per person.
    """
    span = F.make_dt_interval(days=F.lit(days))
    orders = (clean.where(F.col(PURCHASED_AT).isNotNull())
              .join(customers.select("customer_id", PERSON), "customer_id")
              .select(PERSON, "order_id", PURCHASED_AT, POS, "late_delivery"))
    latest = orders.agg(F.max(PURCHASED_AT)).scalar()
    people = (first_per_key(orders, [PERSON], [F.col(PURCHASED_AT), F.col(POS)], ["order_id", PURCHASED_AT, "late_delivery"])
              .where(F.col(PURCHASED_AT) + span <= latest)
              .select(PERSON, F.col("order_id").alias("_first"), F.col(PURCHASED_AT).alias("_since"), "late_delivery"))
    later = (orders.drop("late_delivery", POS).join(people.drop("late_delivery"), PERSON)
             .where((F.col("order_id") != F.col("_first")) & (F.col(PURCHASED_AT) <= F.col("_since") + span)))
    spent = (later.select(PERSON, "order_id").join(lines.select("order_id", "price"), "order_id")
             .groupBy(PERSON).agg(F.sum("price").alias("_spent")))
    value = F.coalesce(F.col("_spent").cast("double"), F.lit(0.0))
    groups = people.join(spent, PERSON, "left").select(
        F.when(F.col("late_delivery") == LATE, value).alias("late"), F.when(F.col("late_delivery") != LATE, value).alias("other"))
    sums = groups.agg(*(f(c).alias(f"{c}_{name}") for c in ("late", "other")
                        for name, f in (("people", F.count), ("mean", F.avg), ("variance", F.var_samp))))
    loss = F.col("other_mean") - F.col("late_mean")
    margin = 1.96 * F.sqrt(F.try_divide("late_variance", "late_people") + F.try_divide("other_variance", "other_people"))
    return sums.select("late_people", "other_people", "late_mean", "other_mean", loss.alias("loss_per_person"),
                       (loss - margin).alias("loss_low"), (loss + margin).alias("loss_high"),
                       (loss * F.col("late_people")).alias("total_loss"))
