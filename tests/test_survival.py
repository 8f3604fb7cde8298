"""Repeat-purchase curves and their test against calculations by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parcelpulse import jobs
from parcelpulse.operators.survival import day_counts, event_curve, log_rank_test
from parcelpulse.plans.orders import clean_delivered_orders
from parcelpulse.plans.retention import repeat_spans
from parcelpulse.sources.tables import ShopTables

from .compare import assert_same_rows
from .edge_tables import write_edge_tables


def _spans(spark, rows):
    return day_counts(spark.createDataFrame(rows, "side string, days int, back boolean"), "side", "days", "back")


def test_curve_and_test_by_hand(spark):
    counts = _spans(spark, [("x", 1, True), ("x", 2, False), ("x", 3, True), ("y", 2, True), ("y", 3, False), ("y", 4, True)])
    assert_same_rows(event_curve(counts, "side", "days").collect(), [
        ("x", 1, 3, 1, 1 / 3), ("x", 3, 1, 1, 1.0), ("y", 2, 3, 1, 1 / 3), ("y", 4, 1, 1, 1.0)])
    # day 1: 3 of 6 at risk are x; day 2: 2 of 5; day 3: 1 of 3; day 4: none of 1
    expected = 3 / 6 + 2 / 5 + 1 / 3
    variance = 3 * 3 / 36 + 2 * 3 / 25 + 1 * 2 / 9
    found = log_rank_test(counts, "side", "days", "x", "y").first()
    assert (found.events_x, found.events_y) == (2, 2)
    assert found.expected_x == pytest.approx(expected)
    assert found.statistic == pytest.approx((2 - expected) ** 2 / variance)
    assert 0 < found.p_value < 1


def test_no_test_without_both_groups(spark):
    found = log_rank_test(_spans(spark, [("x", 1, True), ("x", 2, True)]), "side", "days", "x", "y").first()
    assert found.statistic is None and found.p_value is None
    assert log_rank_test(_spans(spark, []), "side", "days", "x", "y").first().events_x == 0


def test_people_are_watched_until_the_latest_purchase(spark, tmp_path):
    day = "2021-01-{:02d} 12:00:00".format
    early = day(9)
    orders = [  # made up: (order, customer, status, purchased, delivered, estimated)
        ("a1", "ca", "delivered", day(1), day(20), day(9)), ("a2", "cb", "delivered", day(4), day(8), early),
        ("a3", "ca", "delivered", day(30), day(8), early),  # a third order doesn't matter
        ("b1", "cc", "delivered", day(10), day(8), early),  # one order, 21 days before the latest
        ("n1", "??", "delivered", day(5), day(8), early), ("n2", "!?", "delivered", day(5), day(20), early),  # unknown people, same second
        ("n3", None, "delivered", day(31), day(8), early), ("u1", "cc", "delivered", "NA", day(8), early),
        ("s1", "cc", "shipped", day(11), day(8), early)]
    folder = write_edge_tables(str(tmp_path), orders=orders, customers=[("ca", "A"), ("cb", "A"), ("cc", "B")])
    found = jobs.repeat_purchase_timing(spark, folder).collect()
    assert_same_rows(found, [("Late", 3, 1, 1, 1.0), ("On time or early", 0, 2, 1, 0.5)])


def test_unknown_people_are_cut_to_two_orders_before_the_shuffle(spark, data_root):
    t = ShopTables.load(spark, f"{data_root}/sf0.001")
    spans = repeat_spans(clean_delivered_orders(t.orders_in_file_order), t.customers)
    plan = spans._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2, plan  # one within each task, one after the shuffle
    assert spans.agg(F.sum("n")).first()[0] > 0
