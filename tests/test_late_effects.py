"""Stratified comparison of reviews, and the words that stand in them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parcelpulse.operators.significance import stratified_odds_ratio
from parcelpulse.plans.reviews import late_review_words
from parcelpulse.sources.tables import POS


def _rows(spark, cells):
    """Rows of strata given as (state, month, a, b, c, d): late and low, late, low, neither."""
    rows = [(s, m, late, low) for s, m, *n in cells
            for (late, low), k in zip([(True, True), (True, False), (False, True), (False, False)], n) for _ in range(k)]
    return spark.createDataFrame(rows, "state string, month string, late boolean, low boolean")


def test_odds_ratio_by_hand(spark):
    df = _rows(spark, [("A", "1", 3, 1, 2, 4), (None, None, 2, 1, 1, 2), ("A", None, 1, 0, 0, 0)])  # the last compares nothing
    found = stratified_odds_ratio(df, ["state", "month"], "late", "low").first()
    assert (found.strata, found.n) == (2, 16)
    assert found.crude_odds_ratio == pytest.approx(5 * 6 / (2 * 3))
    assert found.odds_ratio == pytest.approx((12 / 10 + 4 / 6) / (2 / 10 + 1 / 6))
    excess = (3 - 4 * 5 / 10) + (2 - 3 * 3 / 6)
    variance = 4 * 6 * 5 * 5 / (100 * 9) + 3 * 3 * 3 * 3 / (36 * 5)
    assert found.statistic == pytest.approx((excess - 0.5) ** 2 / variance)


def test_nothing_to_compare(spark):
    for cells in ([], [("A", "1", 1, 0, 0, 0)]):
        assert tuple(stratified_odds_ratio(_rows(spark, cells), ["state", "month"], "late", "low").first()) == (0, 0, None, None, None, None)
    one_sided = stratified_odds_ratio(_rows(spark, [("A", "1", 2, 2, 0, 0)]), ["state", "month"], "late", "low").first()
    assert (one_sided.strata, one_sided.odds_ratio, one_sided.statistic) == (1, None, None)


def test_words_of_first_reviews(spark):
    # made-up messages; the last two words differ in how the accent is typed
    messages = [("a", 0, "Não GOSTEI, não!"), ("b", 1, "gostei😀muito\r\n2x"), ("b", 2, "péssimo"), ("c", 3, "caf\u00e9 cafe\u0301"),
                ("d", 4, "10/10 👍"), ("e", 5, None), ("f", 6, "gostei")]
    reviews = spark.createDataFrame(messages, f"order_id string, {POS} long, review_comment_message string")
    clean = spark.createDataFrame([(o, "Late" if o in "ad" else "On time or early") for o in "abcde"], "order_id string, late_delivery string")
    found = {r.word: (r.late_reviews, r.other_reviews, r.late_share, r.other_share, r.ratio)
             for r in late_review_words(clean, reviews).collect()}
    assert found == {"não": (1, 0, 1.0, 0.0, None), "gostei": (1, 1, 1.0, 0.5, 2.0), "muito": (0, 1, 0.0, 0.5, 0.0),
                     "x": (0, 1, 0.0, 0.5, 0.0), "caf\u00e9": (0, 1, 0.0, 0.5, 0.0), "cafe\u0301": (0, 1, 0.0, 0.5, 0.0)}
    only_late = late_review_words(clean.where(F.col("order_id") == "a"), reviews)
    assert {(r.word, r.late_share, r.other_share, r.ratio) for r in only_late.collect()} == {("não", 1.0, None, None), ("gostei", 1.0, None, None)}
