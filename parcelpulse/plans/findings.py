"""The study's headline numbers as readable text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpulse.functions.labels import LATE, ON_TIME, percent_text, thousands_text


def _finding(name: str, table: DataFrame, value: Column, text) -> DataFrame:
    """One row for a value picked by an aggregate, so that a missing source row still gives one."""
    return (table.agg(value.cast("double").alias("value"))
            .select(F.lit(name).alias("finding"), "value", F.coalesce(text("value"), F.lit("NA")).alias("text")))


def key_findings(share: DataFrame, reviews: DataFrame, low_reviews: DataFrame, repeats: DataFrame,
                 retention: DataFrame, top: DataFrame) -> DataFrame:
    """Ten findings with their value and its text, from the result tables that hold them."""
    def of(label: str, column: str, key: str = "late_delivery") -> Column:
        return F.max(F.when(F.col(key) == label, F.col(column)))

    def number(decimals: int):
        return lambda c: thousands_text(c, decimals)

    def percent(decimals: int):
        return lambda c: percent_text(c, decimals)

    return reduce(DataFrame.unionByName, [
        _finding("delivered_orders", share, F.sum("n"), number(0)),
        _finding("late_orders", share, of(LATE, "n"), number(0)),
        _finding("late_share", share, of(LATE, "share"), percent(1)),
        _finding("mean_review_late", reviews, of(LATE, "mean_review"), number(2)),
        _finding("mean_review_on_time", reviews, of(ON_TIME, "mean_review"), number(2)),
        _finding("low_review_statistic", low_reviews, F.max("statistic"), number(1)),
        _finding("repeat_rate_late", repeats, of(LATE, "repeat_rate", "first_late_delivery"), percent(2)),
        _finding("repeat_rate_on_time", repeats, of(ON_TIME, "repeat_rate", "first_late_delivery"), percent(2)),
        _finding("month_1_retention", retention, of(1, "avg_retention", "months_since_cohort"), percent(2)),
        _finding("top_category_revenue", top, of(1, "revenue_in_category", "position"), number(0)),
    ])
