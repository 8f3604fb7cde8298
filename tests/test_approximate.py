"""Approximate results stay within their error bounds of the exact ones."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from math import ceil

from pyspark.sql import functions as F

from parcelpulse import jobs
from parcelpulse.functions.times import month_start


def _ranked(rows):
    groups = defaultdict(list)
    for label, value in rows:
        groups[label].append(value)
    return {label: sorted(values) for label, values in groups.items()}


def _near_rank(values, value, share):
    """The value occurs, and within a hundredth of all values from the wanted rank."""
    first, last = bisect_left(values, value) + 1, bisect_right(values, value)
    wanted, slack = ceil(share * len(values)), 0.01 * len(values)
    return first <= last and first - slack <= wanted <= last + slack


def test_delay_quantiles(spark, data_root):
    folder = f"{data_root}/sf0.1"
    exact = _ranked(jobs.delivery_delay(spark, folder).select("late_delivery", "delivery_delay_days").collect())
    found = jobs.approx_delay_quantiles(spark, folder).collect()
    assert {r.late_delivery: r.n for r in found} == {k: len(v) for k, v in exact.items()}
    for r in found:
        for value, share in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert _near_rank(exact[r.late_delivery], value, share)


def test_distinct_counts(spark, data_root):
    folder = f"{data_root}/sf0.1"
    pairs = jobs.order_category_revenue(spark, folder).groupBy("product_category_name_english").count()
    exact = dict(pairs.collect())
    found = {r.product_category_name_english: r.approx_orders for r in jobs.approx_category_distinct_orders(spark, folder).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    people = (jobs.delivered_orders_with_person(spark, folder)
              .groupBy(month_start("order_purchase_timestamp").alias("month"))
              .agg(F.count_distinct(F.coalesce("customer_unique_id", F.lit("nobody"))).alias("n")))
    exact = dict(people.collect())
    found = {r.purchase_month: r.approx_persons for r in jobs.approx_monthly_active_persons(spark, folder).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
