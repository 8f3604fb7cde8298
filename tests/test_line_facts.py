"""The published table of order lines is replaced whole, and earlier readers keep theirs."""

from __future__ import annotations

import pytest

from parcelpulse import jobs
from parcelpulse.plans.reports import publish_table

from .edge_tables import LINES, write_edge_tables


def test_rerun_replaces_the_table(spark, tmp_path):
    for name in ("before", "after"):
        (tmp_path / name).mkdir()
    first = jobs.order_line_facts(spark, write_edge_tables(str(tmp_path / "before")))
    reader = spark.table("order_line_facts")
    assert reader.count() == first.count() == len(LINES)
    folder = write_edge_tables(str(tmp_path / "after"), lines=LINES[:5])
    for _ in range(2):
        second = jobs.order_line_facts(spark, folder)
        assert spark.table("order_line_facts").count() == second.count() == 5
    assert first.count() == len(LINES)


def test_other_tables_are_not_replaced(spark, tmp_path):
    spark.range(3).createOrReplaceTempView("numbers_made_for_the_test")
    with pytest.raises(ValueError):
        publish_table(spark.range(3).selectExpr("id as other"), "numbers_made_for_the_test", str(tmp_path / "new"))
