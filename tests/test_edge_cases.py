"""Hand-checked results on the twelve-order edge export (see edge_tables.py)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from parcelpulse import jobs
from parcelpulse.functions.labels import short_number_text
from parcelpulse.functions.times import parse_utc_timestamp
from parcelpulse.operators.significance import chi_square_test, contingency_table, rank_sum_test

from .compare import assert_same_rows
from .edge_tables import CUSTOMERS, ORDERS, write_edge_tables


@pytest.fixture(scope="module")
def edge(tmp_path_factory):
    return write_edge_tables(str(tmp_path_factory.mktemp("edge")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_missing_dates_and_cleaning(spark, edge):
    assert rows(jobs.missing_delivery_dates(spark, edge)) == [(1, 1)]
    assert_same_rows(rows(jobs.delivery_cleaning_summary(spark, edge)), [
        ("Delivered orders (raw)", 11.0), ("Delivered orders after dropping missing dates", 9.0),
        ("Share retained", 0.8182)])


def test_delay_truncates_toward_zero(spark, edge):
    got = {r.order_id: (r.delivery_delay_days, r.late_delivery) for r in jobs.delivery_delay(spark, edge).collect()}
    expected = {"o01": 0, "o02": 1, "o03": 5, "o04": 0, "o05": -9, "o06": -10, "o08": 40, "o10": -3, "o12": -2}
    assert {k: v[0] for k, v in got.items()} == expected
    assert {k for k, v in got.items() if v[1] == "Late"} == {"o02", "o03", "o08"}


def test_late_share(spark, edge):
    got = {r.late_delivery: (r.n, r.label) for r in jobs.late_delivery_share(spark, edge).collect()}
    assert got == {"Late": (3, "33.3%"), "On time or early": (6, "66.7%")}


def test_first_review_wins_even_without_score(spark, edge):
    assert rows(jobs.review_availability(spark, edge)) == [(9, 7, 2, 0.7778)]
    first = {r.order_id: r.review_score for r in jobs.first_review_per_order(spark, edge).collect()}
    assert first["o02"] == 2 and first["o12"] is None


def test_review_stats(spark, edge):
    assert_same_rows(rows(jobs.review_stats(spark, edge)), [
        ("Late", 2, 1.5, 1.5, math.sqrt(0.5)), ("On time or early", 5, 4.4, 5.0, math.sqrt(0.8))])


def test_review_boxplot_quartiles(spark, edge):
    got = {r.late_delivery: (r.q1, r.median, r.q3) for r in jobs.review_boxplot(spark, edge).collect()}
    assert got == {"Late": (1.25, 1.5, 1.75), "On time or early": (4.0, 5.0, 5.0)}


def test_rank_sum(spark, edge):
    (n_x, n_y, w, z, p), = rows(jobs.review_rank_sum_test(spark, edge))
    assert (n_x, n_y, w) == (2, 5, 0.0)
    assert z == pytest.approx(-1.808633, abs=1e-6)
    assert p == pytest.approx(0.070508, abs=1e-6)


def test_low_review_chi_square(spark, edge):
    cells = {(a, b): n for a, b, n in rows(jobs.low_review_contingency(spark, edge))}
    assert cells == {("Late", "High (4-5)"): 0, ("Late", "Low (1-3)"): 2,
                     ("On time or early", "High (4-5)"): 4, ("On time or early", "Low (1-3)"): 1}
    (stat, dof, p, _), = rows(jobs.low_review_chi_square(spark, edge))
    assert dof == 1
    assert stat == pytest.approx(1.18125, abs=1e-6)
    assert p == pytest.approx(0.277102, abs=1e-6)


def test_repeat_purchase(spark, edge):
    got = {r.first_late_delivery: (r.customers, r.repeat_customers)
           for r in jobs.repeat_rate_by_experience(spark, edge).collect()}
    assert got == {"Late": (2, 1), "On time or early": (4, 2)}
    (stat, dof, p, _), = rows(jobs.repeat_chi_square(spark, edge))
    assert (stat, dof) == (0.0, 1) and p == pytest.approx(1.0)


def test_same_purchase_time_tie_uses_file_order(spark, edge):
    first = {r.customer_unique_id: r.order_id for r in jobs.first_delivered_order_per_person(spark, edge).collect()}
    assert first["u2"] == "o03"  # o03 and o04 share a purchase second; o03 comes first in the file


def test_cohort_retention(spark, edge):
    got = rows(jobs.cohort_revenue_retention(spark, edge).select(
        F.date_format("cohort_month", "yyyy-MM"), "months_since_cohort", F.col("revenue").cast("double"),
        "revenue_retention"))
    assert_same_rows(got, [("2017-01", 0, 300.0, 1.0), ("2017-01", 1, 30.0, 0.1), ("2017-02", 0, 200.0, 1.0),
                           ("2017-02", 12, 20.0, 0.1), ("2017-03", 0, 0.0, None)])
    assert_same_rows(rows(jobs.avg_cohort_retention(spark, edge)), [(0, 1.0), (1, 0.1), (12, 0.1)])


def test_category_kpis(spark, edge):
    got = rows(jobs.category_kpis(spark, edge).select(
        "product_category_name_english", "orders_in_category", F.col("revenue_in_category").cast("double"),
        "late_rate", "mean_review"))
    assert_same_rows(got, [(None, 1, 500.0, None, None), ("books", 4, 280.0, 0.5, 3.0),
                           ("home", 4, 150.0, 1 / 3, 4.0), ("unknown", 2, 130.0, 0.0, 3.5)])
    top = rows(jobs.top_categories(spark, edge).select("position", "product_category_name_english", "label"))
    assert top[0] == (1, None, "Late: NA | Avg review: NA")
    assert (2, "books", "Late: 50% | Avg review: 3") in top


def test_review_stats_by_purchase_month(spark, edge):
    # o12's first review has no score, so it is left out; o08 has no review.
    assert_same_rows(rows(jobs.review_stats_by_purchase_month(spark, edge)), [
        (dt.date(2017, 1, 1), 3, 1, 1 / 3, 10 / 3, 4.5, 1.0),
        (dt.date(2017, 2, 1), 2, 1, 0.5, 2.5, 3.0, 2.0),
        (dt.date(2017, 3, 1), 1, 0, 0.0, 5.0, 5.0, None),
        (dt.date(2018, 2, 1), 1, 0, 0.0, 5.0, 5.0, None)])


def test_late_share_by_state(spark, edge):
    assert_same_rows(rows(jobs.late_share_by_state(spark, edge)), [("SP", 9, 3, 1 / 3, 22 / 9)])


def test_orders_without_customer_row_form_null_state(spark, tmp_path):
    kept = [c for c in CUSTOMERS if c[0] not in ("c10", "c12")]
    folder = write_edge_tables(str(tmp_path), customers=kept)
    assert_same_rows(rows(jobs.late_share_by_state(spark, folder)), [
        ("SP", 7, 3, 3 / 7, 27 / 7), (None, 2, 0, 0.0, -2.5)])


def test_review_stats_by_state(spark, edge):
    # Scored: o01 5, o02 2 (late), o03 1 (late), o04 4, o05 3, o06 5, o10 5.
    assert_same_rows(rows(jobs.review_stats_by_state(spark, edge)), [("SP", 7, 2, 2 / 7, 25 / 7, 1.5)])


def test_review_stats_without_customer_row_form_null_state(spark, tmp_path):
    kept = [c for c in CUSTOMERS if c[0] not in ("c02", "c10")]
    folder = write_edge_tables(str(tmp_path), customers=kept)
    assert_same_rows(rows(jobs.review_stats_by_state(spark, folder)), [
        ("SP", 5, 1, 0.2, 3.6, 1.0), (None, 2, 1, 0.5, 3.5, 2.0)])


def test_freight_share_by_category(spark, edge):
    # Every edge line carries 1.00 freight; o12's only line has no price.
    got = rows(jobs.freight_share_by_category(spark, edge).select(
        "product_category_name_english", "orders_in_category", "lines_in_category",
        F.col("revenue_in_category").cast("double"), F.col("freight_in_category").cast("double"),
        "freight_share"))
    assert_same_rows(got, [(None, 1, 1, 500.0, 1.0, 1 / 500), ("books", 4, 4, 280.0, 4.0, 4 / 280),
                           ("home", 4, 5, 150.0, 5.0, 5 / 150), ("unknown", 2, 2, 130.0, 2.0, 2 / 130)])


def test_freight_share_is_null_without_item_value(spark, tmp_path):
    folder = write_edge_tables(str(tmp_path), lines=[("o01", "p1", None), ("o02", "p1", "0")])
    got = rows(jobs.freight_share_by_category(spark, folder).select(
        "product_category_name_english", "orders_in_category", "freight_share"))
    assert got == [("home", 2, None)]


def test_rank_sum_all_tied_many_rows(spark):
    df = spark.range(3_000_000).select(
        F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("g"), F.lit(3).alias("v"))
    (n_x, n_y, w, z, p), = rows(rank_sum_test(df, "v", "g", "a", "b"))
    assert (n_x, n_y) == (1_500_000, 1_500_000) and z is None and p is None
    assert w == pytest.approx(1_500_000 * 1_500_000 / 2)


def test_rank_sum_needs_two_groups(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2)], "g string, v int")
    with pytest.raises(Exception):
        rank_sum_test(df, "v", "g", "a", "b").collect()


def test_rank_sum_matches_pair_count(spark):
    xs, ys = [1, 3, 3, 5, 2, 2], [2, 4, 4, 5, 1, 3, 3]
    df = spark.createDataFrame([("x", v) for v in xs] + [("y", v) for v in ys], "g string, v int")
    (_, _, w, _, _), = rows(rank_sum_test(df, "v", "g", "x", "y"))
    pairs = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in xs for b in ys)
    assert w == pairs


def test_chi_square_single_level(spark):
    df = spark.createDataFrame([("a", "p"), ("a", "q"), ("a", "q")], "r string, c string")
    (stat, dof, p, _), = rows(chi_square_test(contingency_table(df, "r", "c"), "r", "c"))
    assert (stat, dof, p) == (None, 0, None)


def test_chi_square_symmetric(spark):
    df = spark.createDataFrame([("a", "p")] * 5 + [("a", "q")] * 2 + [("b", "p")] + [("b", "q")] * 6 +
                               [("c", "q")] * 3, "r string, c string")
    s1 = rows(chi_square_test(contingency_table(df, "r", "c"), "r", "c"))[0]
    s2 = rows(chi_square_test(contingency_table(df, "c", "r"), "c", "r"))[0]
    assert s1[1] == 2 and s1[0] == pytest.approx(s2[0]) and s1[2] == pytest.approx(s2[2])


def test_parse_lenient_prefix(spark):
    df = spark.createDataFrame([("2017-1-2 1:02:03",), ("2017-01-20 01:02:03x",), ("2017-01-20",), ("x",),
                                (" 2017-01-20 01:02:03.000",), ("2017-02-30 10:00:00",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_utc_timestamp("s")).collect()]
    assert got == [dt.datetime(2017, 1, 2, 1, 2, 3), dt.datetime(2017, 1, 20, 1, 2, 3), None, None,
                   dt.datetime(2017, 1, 20, 1, 2, 3), None, None]


def test_short_number_labels(spark):
    df = spark.createDataFrame([(4.125,), (4.10,), (4.0,), (None,)], "x double")
    assert [r[0] for r in df.select(short_number_text("x")).collect()] == ["4.12", "4.1", "4", "NA"]


def test_unknown_customers_pool_into_one_person(spark, tmp_path):
    orders = [("q1", "missing1", "delivered", "2017-01-01 00:00:00", "2017-01-05 00:00:00", "2017-01-10 00:00:00"),
              ("q2", "missing2", "delivered", "2017-02-01 00:00:00", "2017-02-05 00:00:00", "2017-02-10 00:00:00")]
    d = write_edge_tables(str(tmp_path), orders=orders)
    assert rows(jobs.customer_repeat_profile(spark, d)) == [(None, "On time or early", 2, 1)]


def test_unknown_purchase_time_blanks_cohort(spark, tmp_path):
    orders = [("q1", "c01", "delivered", "2017-01-01 00:00:00", "2017-01-05 00:00:00", "2017-01-10 00:00:00"),
              ("q2", "c02", "delivered", "NA", "2017-02-05 00:00:00", "2017-02-10 00:00:00")]
    d = write_edge_tables(str(tmp_path), orders=orders, lines=[("q1", "p1", "10"), ("q2", "p1", "5")])
    got = rows(jobs.order_cohorts(spark, d).select("order_id", "cohort_month", "months_since_cohort"))
    assert sorted(got) == [("q1", None, None), ("q2", None, None)]


def test_zero_month0_revenue_gives_no_retention(spark, tmp_path):
    orders = [("q1", "c01", "delivered", "2017-01-01 00:00:00", "2017-01-05 00:00:00", "2017-01-10 00:00:00"),
              ("q2", "c02", "delivered", "2017-02-01 00:00:00", "2017-02-05 00:00:00", "2017-02-10 00:00:00")]
    d = write_edge_tables(str(tmp_path), orders=orders, lines=[("q1", "p1", "0"), ("q2", "p1", "10")])
    got = rows(jobs.cohort_revenue_retention(spark, d).select("months_since_cohort", "revenue_retention"))
    assert sorted(got) == [(0, None), (1, None)]


def test_edge_orders_fixture_is_complete():
    assert len(ORDERS) == 12


def test_parse_rejects_what_the_prefix_rule_rejects(spark):
    texts = ["12021-01-01 10:00:00", "+2021-01-01 10:00:00", "2021-01-01 10:00:00", "2021-13-01 10:00:00",
             "2021-01-01 10:00:60", "2021-1-01 10:00:00 ", "٢٠٢١-01-01 10:00:00", "2021-01-01 10:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_utc_timestamp("s")).collect()]
    assert got == [None, None, dt.datetime(2021, 1, 1, 10), None, None, dt.datetime(2021, 1, 1, 10), None,
                   dt.datetime(2021, 1, 1, 10)]
