"""Time until an event, where some subjects have been watched too briefly to tell.

Each subject has a span in whole days and a flag: the event came at its end, or watching stopped
there. Subjects are first counted per group and day, combined map-side. Curves and test then work on
that table, which has at most one row per group and day of the calendar the data cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelpulse.functions.stats import chi_square_upper_tail


def day_counts(spans: DataFrame, group: str, days: str, event: str) -> DataFrame:
    """Subjects (``n``) and events per group and span."""
    return spans.groupBy(group, days).agg(F.count(F.lit(1)).alias("n"), F.count_if(event).alias("events"))


def event_curve(counts: DataFrame, group: str, days: str) -> DataFrame:
    """Per group and day with events: subjects still at risk, events, and the share with an event so far.

    The share is one less the product of the survival rates up to the day (Kaplan-Meier).
    """
    at_risk = F.sum("n").over(Window.partitionBy(group).orderBy(F.desc(days)))
    so_far = Window.partitionBy(group).orderBy(days).rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumn("at_risk", at_risk).where("events > 0")
            .select(group, days, "at_risk", "events",
                    (1 - F.product(1 - F.col("events") / F.col("at_risk")).over(so_far)).alias("share")))


def log_rank_test(counts: DataFrame, group: str, days: str, x_level: str, y_level: str) -> DataFrame:
    """Do two groups have the same curve? One row: events_x, expected_x, events_y, statistic and p_value.

    Statistic and p-value are NULL if either group is missing or no day with an event had both at risk.
    """
    def total(column: str, level: str):
        return F.coalesce(F.sum(F.when(F.col(group) == level, F.col(column))), F.lit(0)).cast("double")

    per_day = counts.groupBy(days).agg(*(total(c, level).alias(f"{c}_{side}") for c in ("n", "events")
                                         for side, level in (("x", x_level), ("y", y_level))))
    still = Window.orderBy(F.desc(days))  # one row per day
    risk = per_day.select("events_x", "events_y", F.sum("n_x").over(still).alias("x"), F.sum("n_y").over(still).alias("y"))
    events, both = F.col("events_x") + F.col("events_y"), F.col("x") + F.col("y")
    sums = risk.agg(
        F.coalesce(F.sum("events_x"), F.lit(0)).cast("bigint").alias("events_x"),
        F.sum(events * F.col("x") / both).alias("expected_x"),
        F.coalesce(F.sum("events_y"), F.lit(0)).cast("bigint").alias("events_y"),
        F.sum(F.when(both > 1, events * F.col("x") * F.col("y") * (both - events) / (both * both * (both - 1)))).alias("variance"))
    statistic = F.try_divide(F.pow(F.col("events_x") - F.col("expected_x"), 2), F.col("variance"))
    return (sums.withColumn("statistic", statistic)
            .select("events_x", "expected_x", "events_y", "statistic", chi_square_upper_tail(F.col("statistic"), F.lit(1)).alias("p_value")))
