"""Groups of orders that are late too often to be chance."""

from __future__ import annotations

from math import comb

import pytest
from pyspark.sql import functions as F

from parcelpulse import jobs
from parcelpulse.functions.stats import binomial_upper_tail
from parcelpulse.operators.significance import false_discovery_adjusted
from parcelpulse.plans.hotspots import late_hotspots

from .edge_tables import write_edge_tables


def test_binomial_tail_is_the_sum_of_its_chances(spark):
    cases = [(k, n) for n in (1, 7, 40) for k in range(n + 1)]
    df = spark.createDataFrame(cases, "k long, n long")
    for chance in (0.0, 0.08, 0.5, 1.0):
        for k, n, p in df.select("k", "n", binomial_upper_tail("k", "n", F.lit(chance))).collect():
            exact = sum(comb(n, i) * chance**i * (1 - chance) ** (n - i) for i in range(k, n + 1))
            assert p == pytest.approx(exact, rel=1e-9, abs=1e-300), (k, n, chance)


def test_adjustment_by_hand(spark):
    tests = spark.createDataFrame([(0.01, 1), (0.04, 1), (0.04, 1), (0.03, 2), (0.9, 5)], "p double, n long")
    found = dict(false_discovery_adjusted(tests, "p", "n").select("p", "adjusted_p").distinct().collect())
    # Ten tests; 0.03 has rank 3 and 0.04 rank 5, so the smallest level from 0.03 up is 0.04 * 10 / 5.
    assert found == pytest.approx({0.01: 0.08, 0.03: 0.08, 0.04: 0.08, 0.9: 0.9})


def test_an_order_counts_once_in_each_group(spark, tmp_path):
    found = jobs.late_hotspots(spark, write_edge_tables(str(tmp_path))).collect()
    groups = {(r.kind_1, r.value_1, r.kind_2, r.value_2): (r.orders, r.late_orders) for r in found}
    assert len(groups) == len(found)
    assert groups["category", "home", None, None] == (4, 1)  # o01 has two lines of it
    assert groups["category", None, None, None] == (1, 0)  # o10 has no lines
    assert groups["month", "2017-01", None, None] == (3, 1)
    assert groups["category", "books", "month", "2017-02"] == (1, 1)


def test_a_slow_seller_stands_out(spark):
    rows = [("month", "2022-01", None, None, 1000, 50), ("seller", "slow", None, None, 40, 20), ("seller", None, None, None, 960, 30)]
    groups = spark.createDataFrame(rows, "kind_1 string, value_1 string, kind_2 string, value_2 string, orders long, late_orders long")
    found = {r.value_1: r.adjusted_p for r in late_hotspots(groups).collect()}
    assert found["slow"] < 1e-12 and found["2022-01"] > 0.5 and found[None] > 0.9
    assert late_hotspots(groups.limit(0)).isEmpty()
