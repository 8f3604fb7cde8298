"""Physical plans stay on the JVM and never window over unaggregated rows."""

from __future__ import annotations

import re

import pytest

from parcelpulse import jobs

BATCH_QUERIES = [
    "review_stats", "review_rank_sum_test", "low_review_chi_square", "customer_repeat_profile",
    "repeat_chi_square", "order_cohorts", "cohort_revenue_retention", "avg_cohort_retention",
    "category_kpis", "top_categories", "delay_histogram", "review_boxplot", "orphan_keys_audit",
    "first_review_per_order", "delivery_delay", "missing_by_column",
]

# Windows may run unpartitioned only over small, already aggregated tables: these
# ordering keys belong to per-value counts, per-file counts or per-category rows.
SMALL_ORDERED_WINDOWS = ("review_score", "_pos_file", "_ord", "revenue_in_category", "x")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_plan(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_delivery_delay_needs_no_shuffle(spark, data_root):
    plan = _plan(jobs.delivery_delay(spark, f"{data_root}/sf0.001"))
    assert "Exchange" not in plan
    assert "EqualTo(order_status,delivered)" in plan


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_unpartitioned_windows_only_over_small_tables(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for spec in re.findall(r"Window \[[^\n]*?\], \[\], \[([^\]]*)\]", plan):
        assert spec == "" or spec.split("#")[0] in SMALL_ORDERED_WINDOWS, spec
