"""Promised dates rest on past deliveries and on what was known at purchase."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from parcelpulse.plans.orders import DELIVERED_AT, ESTIMATED_AT, PURCHASED_AT
from parcelpulse.plans.promises import delivery_date_promises, fit_promises, promise_quality
from parcelpulse.plans.risk import purchase_features, scoring_start
from parcelpulse.sources.tables import ShopTables


@pytest.fixture(scope="module")
def learned(spark, data_root):
    t = ShopTables.load(spark, f"{data_root}/sf0.1")
    features = purchase_features(t.orders, t.lines, t.customers, t.products).cache()
    cutoff = scoring_start(t.orders)
    yield t, features, cutoff, fit_promises(features, cutoff)
    features.unpersist()


def test_promises_hold_and_are_short(learned):
    t, features, cutoff, model = learned
    found = {r.promise: r for r in promise_quality(delivery_date_promises(features, cutoff, model), features).collect()}
    days = (F.unix_seconds(DELIVERED_AT) - F.unix_seconds(PURCHASED_AT)) / 86_400
    same_for_all = (features.where((F.col(PURCHASED_AT) >= cutoff) & (F.col("order_status") == "delivered"))
                    .agg(F.percentile(days, 0.9)).first()[0])
    assert found["new"].orders > 2000 and 0.85 <= found["new"].in_time <= 0.95
    assert found["new"].mean_days <= 1.1 * same_for_all < found["estimate"].mean_days


def test_later_events_change_nothing_and_the_model_is_kept(learned, tmp_path):
    t, features, cutoff, model = learned
    model.write().save(f"{tmp_path}/model")
    later = t.orders.withColumns({"order_status": F.lit("canceled"), DELIVERED_AT: F.lit("NA"), ESTIMATED_AT: F.lit("2030-01-01 00:00:00")})
    changed = purchase_features(later, t.lines, t.customers, t.products)
    a = dict(delivery_date_promises(features, cutoff, model).collect())
    b = dict(delivery_date_promises(changed, cutoff, PipelineModel.load(f"{tmp_path}/model")).collect())
    assert a.keys() == b.keys() and all(abs((a[k] - b[k]).total_seconds()) <= 1 for k in a)


def test_without_history(learned):
    t, features, cutoff, _ = learned
    new = features.where(F.col(PURCHASED_AT) >= cutoff)
    found = delivery_date_promises(new, cutoff, fit_promises(new, cutoff)).join(new, "order_id")
    assert found.count() == new.count()
    assert found.where(F.unix_seconds("promised_by") - F.unix_seconds(PURCHASED_AT) != 30 * 86_400).isEmpty()
