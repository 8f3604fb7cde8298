"""Properties that must hold for any input, checked on generated rows."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from parcelpulse.operators.significance import chi_square_test, contingency_table, rank_sum_test

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

scores = st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 5)), min_size=2, max_size=60).filter(
    lambda rows: {g for g, _ in rows} == {"x", "y"})


@SETTINGS
@given(scores)
def test_rank_sum_u_statistics_add_up(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int")
    (nx, ny, wx, _, _), = rank_sum_test(df, "v", "g", "x", "y").collect()
    (_, _, wy, _, _), = rank_sum_test(df, "v", "g", "y", "x").collect()
    assert wx + wy == pytest.approx(nx * ny)
    xs = [v for g, v in rows if g == "x"]
    ys = [v for g, v in rows if g == "y"]
    assert wx == pytest.approx(sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in xs for b in ys))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abc"), st.sampled_from("pq")), min_size=1, max_size=60))
def test_chi_square_ignores_transposition(spark, rows):
    df = spark.createDataFrame(rows, "r string, c string")
    a = chi_square_test(contingency_table(df, "r", "c"), "r", "c").collect()[0]
    b = chi_square_test(contingency_table(df, "c", "r"), "c", "r").collect()[0]
    assert a.dof == b.dof
    if a.statistic is None:
        assert b.statistic is None
    else:
        assert a.statistic == pytest.approx(b.statistic) and a.p_value == pytest.approx(b.p_value)
    cells = contingency_table(df, "r", "c").collect()
    assert sum(r.n for r in cells) == len(rows)
    assert len(cells) == len({r for r, _ in rows}) * len({c for _, c in rows})


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from parcelpulse import jobs
    d = f"{data_root}/odd"
    base = sorted(tuple(r) for r in jobs.customer_repeat_profile(spark, d).fillna("").collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(tuple(r) for r in jobs.customer_repeat_profile(spark, d).fillna("").collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again


def test_shares_sum_to_one(spark, data_root):
    from parcelpulse import jobs
    d = f"{data_root}/odd"
    assert sum(r.share for r in jobs.late_delivery_share(spark, d).collect()) == pytest.approx(1.0)
    dist = jobs.review_score_distribution(spark, d).groupBy("late_delivery").agg(F.sum("share").alias("s"))
    assert all(r.s == pytest.approx(1.0) for r in dist.collect())
    total = jobs.category_revenue_share(spark, d).agg(F.sum("share")).collect()[0][0]
    assert total == pytest.approx(1.0)
