"""Orders underway and overdue at the end of each day."""

from __future__ import annotations

import datetime as dt

from parcelpulse.plans.delivery import delivery_backlog

SCHEMA = ("order_id string, order_status string, order_purchase_timestamp string, "
          "order_delivered_customer_date string, order_estimated_delivery_date string")


def _backlog(spark, rows):
    rows = delivery_backlog(spark.createDataFrame(rows, SCHEMA)).collect()
    return {r.day.day: tuple(r)[1:] for r in rows}


def test_days_by_hand(spark):
    found = _backlog(spark, [
        ("a", "delivered", "2022-05-01 10:00:00", "2022-05-04 09:00:00", "2022-05-02 00:00:00"),  # overdue on the 2nd and 3rd
        ("b", "shipped", "2022-05-02 23:59:59", None, "2022-05-03 00:00:01"),  # overdue from the 4th
        ("c", "delivered", "2022-05-05 08:00:00", "2022-05-01 08:00:00", None),  # delivered before it was bought
        ("d", "delivered", "2022-05-03 08:00:00", "2022-05-03 09:00:00", "2022-04-01 00:00:00"),
        ("e", "canceled", "2022-04-01 08:00:00", None, None),
        ("f", "delivered", "2022-04-01 08:00:00", "NA", None),
        ("g", "shipped", None, None, None)])
    assert found == {1: (1, 1, 1, 0), 2: (1, 0, 2, 1), 3: (1, 1, 2, 1), 4: (0, 1, 1, 1), 5: (1, 0, 1, 1)}


def test_long_gaps_and_no_orders(spark):
    assert _backlog(spark, []) == {}
    rows = [("a", "shipped", "2022-05-01 10:00:00", None, None), ("b", "shipped", "2022-07-01 10:00:00", None, None)]
    days = delivery_backlog(spark.createDataFrame(rows, SCHEMA)).orderBy("day").collect()
    assert [r.day for r in days] == [dt.date(2022, 5, 1) + dt.timedelta(i) for i in range(62)]
    assert [r.open_orders for r in days] == [1] * 61 + [2]
