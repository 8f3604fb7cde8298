"""Months, days and delays are defined in UTC, whatever the session's time zone."""

from __future__ import annotations

import pytest

from parcelpulse import jobs

from .compare import assert_same_rows


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
@pytest.mark.parametrize("query", [jobs.delivery_delay, jobs.late_share_by_purchase_month, jobs.cohort_revenue, jobs.streaming_daily_delivery_counts])
def test_same_result_in_another_zone(spark, data_root, query, zone):
    folder = f"{data_root}/sf0.001"
    expected = query(spark, folder).collect()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = query(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(found, expected)
