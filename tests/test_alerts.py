"""Overdue alerts: raised once each, in whatever order and batches the orders come."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from parcelpulse.streaming.alerts import clock_and_orders, first_seen, overdue_order_alerts

COLUMNS = ("order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
           "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
           "order_estimated_delivery_date string")


def _order(name, purchased, delivered, estimated, status="shipped"):
    return (name, f"c-{name}", status, purchased, None, None, delivered, estimated)


# made-up orders; the clock ends at the purchase of "last", on 10 March at noon
ORDERS = [
    _order("waiting", "2021-03-01 10:00:00", None, "2021-03-05 00:00:00"),
    _order("on-the-dot", "2021-03-01 10:00:00", None, "2021-03-09 12:00:00"),
    _order("a-second-left", "2021-03-01 10:00:00", None, "2021-03-09 12:00:01"),
    _order("came-late", "2021-02-01 10:00:00", "2021-03-20 00:00:00", "2021-02-10 00:00:00", "delivered"),
    _order("came-as-due", "2021-02-01 10:00:00", "2021-02-11 00:00:00", "2021-02-10 00:00:00", "delivered"),
    _order("in-time", "2021-02-01 10:00:00", "2021-02-10 23:59:59", "2021-02-10 00:00:00", "delivered"),
    _order("lost-date", "2021-02-01 10:00:00", "NA", "2021-02-10 00:00:00", "delivered"),
    _order("other-spelling", "NA", None, "2021-02-10 00:00:00", "delivered "),
    _order("canceled", "2021-02-01 10:00:00", None, "2021-02-10 00:00:00", "canceled"),
    _order("no-estimate", "2021-02-01 10:00:00", None, None),
    _order("last", "2021-03-10 12:00:00", None, "2021-04-01 00:00:00"),
]
EXPECTED = {"waiting": "2021-03-06 00:00:00", "on-the-dot": "2021-03-10 12:00:00", "came-late": "2021-02-11 00:00:00",
            "came-as-due": "2021-02-11 00:00:00", "other-spelling": "2021-02-11 00:00:00"}


@pytest.mark.parametrize("seed", range(3))
def test_each_alert_once_after_restarts(spark, tmp_path, seed):
    rows = random.Random(seed).sample(ORDERS, len(ORDERS))
    source, state = str(tmp_path / "orders"), str(tmp_path / "state")
    seen = set()
    for part in (rows[:4], rows[4:8], rows[8:], rows[2:6]):  # the last part was loaded before
        spark.createDataFrame(part, COLUMNS).write.mode("append").parquet(source)
        found = Counter(r.order_id for r in overdue_order_alerts(spark, source, state).collect())
        assert set(found.values()) <= {1} and seen <= set(found)
        seen = set(found)
    alerts = {r.order_id: r for r in overdue_order_alerts(spark, source, state).collect()}
    assert {k: str(r.alert_time) for k, r in alerts.items()} == EXPECTED
    assert alerts["waiting"].customer_id == "c-waiting" and alerts["waiting"].delivered_at is None
    assert str(alerts["came-late"].delivered_at) == "2021-03-20 00:00:00"


def test_no_orders(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "orders"))
    assert overdue_order_alerts(spark, str(tmp_path / "orders"), str(tmp_path / "state")).count() == 0


def test_missing_and_repeated_ids(spark, tmp_path):
    """Orders without an id count as one; of rows with the same id the first loaded counts, whatever comes later."""
    source, state = str(tmp_path / "orders"), str(tmp_path / "state")
    parts = [[_order(None, "2021-03-01 10:00:00", None, "2021-02-01 00:00:00"), _order("a", None, None, "2021-03-05 00:00:00")] * 2,
             [_order(None, "2021-03-02 10:00:00", None, "2021-02-03 00:00:00"), _order("a", None, None, "2021-02-01 00:00:00")],
             [_order("b", "2021-03-10 10:00:00", "2021-03-10 11:00:00", "2021-04-01 00:00:00")]]
    alerts = []
    for part in parts:
        spark.createDataFrame(part, COLUMNS).coalesce(1).write.mode("append").parquet(source)
        alerts.append({(r.order_id, str(r.alert_time)) for r in overdue_order_alerts(spark, source, state).collect()})
    assert alerts == [{(None, "2021-02-02 00:00:00")}] * 2 + [{(None, "2021-02-02 00:00:00"), ("a", "2021-03-06 00:00:00")}]


def test_a_batch_is_read_once_and_without_python(spark, tmp_path):
    spark.createDataFrame(ORDERS, COLUMNS).write.parquet(str(tmp_path / "orders"))
    rows = clock_and_orders(spark.read.parquet(str(tmp_path / "orders")))
    earlier = rows.where("order_id = 'waiting'").localCheckpoint()
    found = first_seen(rows, earlier)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 and "Pandas" not in plan and "Python" not in plan
    assert Counter(r.order_id for r in found.collect()) == Counter(
        ["on-the-dot", "a-second-left", "came-late", "came-as-due", "other-spelling", "last", None])
