"""How does revenue evolve after a person's first purchase month?

A person's cohort is the earliest purchase month among their clean delivered
orders; if any of those orders has no readable purchase time the cohort is
unknown for all of them. Retention of a cohort cell is its revenue over the
cohort's month-0 revenue, and the average at an offset is the unweighted mean
over cells that exist (a month without orders is absent, not zero).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelpulse.functions.times import month_start, months_between_calendar
from parcelpulse.plans.orders import PURCHASED_AT
from parcelpulse.plans.retention import PERSON, attach_person

RETENTION_OFFSETS = (0, 1, 3, 6, 9, 12)


def order_revenue(lines: DataFrame) -> DataFrame:
    """Sum of non-NULL line prices per order (0 when all are NULL), exact decimal."""
    return lines.groupBy("order_id").agg(
        F.coalesce(F.sum("price"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)")
        .alias("order_revenue"))


def orders_with_revenue(clean: DataFrame, customers: DataFrame, lines: DataFrame | None = None,
                        revenue: DataFrame | None = None) -> DataFrame:
    """Clean delivered orders with person, revenue (NULL without lines) and purchase month.

    Pass either the order lines or an already summed (order_id, order_revenue) table.
    """
    per_order = revenue if revenue is not None else order_revenue(lines)
    return (attach_person(clean, customers)
            .join(per_order.select("order_id", "order_revenue"), "order_id", "left")
            .withColumn("order_month", month_start(PURCHASED_AT)))


def person_cohorts(orders: DataFrame) -> DataFrame:
    """Cohort month per person: earliest order month, NULL if any month is unknown."""
    return orders.groupBy(PERSON).agg(
        F.when(~F.bool_or(F.col("order_month").isNull()), F.min("order_month")).alias("cohort_month"))


def order_cohorts(clean: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Each clean delivered order with revenue, order month, cohort month and offset.

    The cohort comes from a per-person aggregate joined back by person
    (NULL-safe, so the pooled unknown person finds its cohort); adaptive
    execution splits the join partition of a very heavy person.
    """
    orders = orders_with_revenue(clean, customers, lines)
    cohorts = person_cohorts(orders)
    joined = orders.join(cohorts, orders[PERSON].eqNullSafe(cohorts[PERSON]), "left").drop(cohorts[PERSON])
    return joined.select(
        "order_id", PERSON, "order_revenue", "order_month", "cohort_month",
        months_between_calendar("order_month", "cohort_month").alias("months_since_cohort"))


def cohort_cells(orders: DataFrame) -> DataFrame:
    """Revenue per (cohort month, month offset) from orders with person, month and revenue.

    Orders are first summed per (person, order month), which bounds every
    person to a few dozen rows; the cohort is then a window over those rows,
    so no join back to the order level is needed.
    """
    person_months = orders.groupBy(PERSON, "order_month").agg(
        F.sum("order_revenue").alias("revenue"))
    per_person = Window.partitionBy(PERSON)
    cohort = F.when(~F.bool_or(F.col("order_month").isNull()).over(per_person),
                    F.min("order_month").over(per_person))
    cells = person_months.withColumn("cohort_month", cohort).withColumn(
        "months_since_cohort", months_between_calendar("order_month", "cohort_month"))
    return cells.groupBy("cohort_month", "months_since_cohort").agg(
        F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("revenue"))


def cohort_revenue(clean: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue per (cohort month, month offset) cell that has clean delivered orders."""
    return cohort_cells(orders_with_revenue(clean, customers, lines))


def cohort_revenue_retention(cells: DataFrame) -> DataFrame:
    """Each cell's revenue over its cohort's month-0 revenue (NULL when that is missing or 0)."""
    per_cohort = Window.partitionBy("cohort_month")
    month0 = F.max(F.when(F.col("months_since_cohort") == 0, F.col("revenue"))).over(per_cohort)
    return cells.withColumn("revenue_month0", month0.cast("decimal(22,2)")).withColumn(
        "revenue_retention",
        F.try_divide(F.col("revenue").cast("double"),
                     F.when(F.col("revenue_month0") != 0, F.col("revenue_month0").cast("double"))))


def avg_cohort_retention(retention: DataFrame, offsets: Sequence[int] = RETENTION_OFFSETS) -> DataFrame:
    """Unweighted mean retention at the chosen offsets, over cells that exist."""
    return (retention.where(F.col("months_since_cohort").isin(list(offsets)))
            .groupBy("months_since_cohort")
            .agg(F.avg("revenue_retention").alias("avg_retention")))
