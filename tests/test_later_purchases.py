"""What people spend and buy after an order."""

from __future__ import annotations

import pytest

from parcelpulse.operators.ordering import following_rows
from parcelpulse.plans.retention import late_delivery_cost
from parcelpulse.sources.tables import POS


def _clean(spark, rows):
    """Orders given as (id and person, days since the first, late); the person is the id's first letter."""
    raw = spark.createDataFrame([(o, o, float(d), "Late" if late else "On time or early", i) for i, (o, d, late) in enumerate(rows)],
                                f"order_id string, customer_id string, day double, late_delivery string, {POS} long")
    clean = raw.selectExpr("order_id", "customer_id", "timestamp_seconds(1.6e9 + day * 86400) order_purchase_timestamp",
                           "late_delivery", POS)
    return clean, raw.selectExpr("customer_id", "left(order_id, 1) customer_unique_id")


def test_following_rows_cross_parts(spark):
    df = spark.createDataFrame([("k", 1, 1, "a"), ("k", 1, 2, "b"), ("k", 3, 5, "c"), ("k", 4, 6, "d"), ("k", 4, 7, "e"),
                                (None, 1, 1, "x"), (None, 2, 3, "y"), ("j", 1, 1, "z")], "key string, part int, at int, v string")
    found = following_rows(df, "key", "part", ["at"], "v")
    assert sorted(map(tuple, found.collect())) == [("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("x", "y")]


def test_cost_by_hand(spark):
    clean, customers = _clean(spark, [
        ("a1", 0, True), ("a2", 365, False), ("a3", 365.1, False),  # a3 comes too late
        ("b1", 1, True), ("c1", 2, False), ("c2", 2, True), ("d1", 3, False), ("e1", 300, False), ("z1", 400, False)])
    lines = spark.createDataFrame([("a1", 99.0), ("a2", 10.0), ("a2", 10.0), ("a3", 70.0), ("c2", 30.0), ("c2", None), ("d1", 5.0)],
                                  "order_id string, price double")
    found = late_delivery_cost(clean, customers, lines).first()
    margin = 1.96 * (200 / 2 + 450 / 2) ** 0.5
    assert tuple(found) == pytest.approx((2, 2, 10, 15, 5, 5 - margin, 5 + margin, 10))


def test_cost_without_late_people(spark):
    clean, customers = _clean(spark, [("a1", 0, False), ("b1", 400, False)])
    lines = spark.createDataFrame([], "order_id string, price double")
    assert tuple(late_delivery_cost(clean, customers, lines).first()) == (0, 1, None, 0, None, None, None, None)
    assert tuple(late_delivery_cost(clean.limit(0), customers, lines).first()) == (0, 0, None, None, None, None, None, None)
