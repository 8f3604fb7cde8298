"""Late-delivery risks rest on what was known at purchase, learned before the cutoff."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parcelpulse import jobs
from parcelpulse.plans.orders import DELIVERED_AT
from parcelpulse.plans.risk import fit_late_risk, late_delivery_risk, purchase_features, risk_quality, scoring_start
from parcelpulse.sources.tables import ShopTables


@pytest.fixture(scope="module")
def learned(spark, data_root):
    t = ShopTables.load(spark, f"{data_root}/sf0.1")
    features = purchase_features(t.orders, t.lines, t.customers, t.products).cache()
    cutoff = scoring_start(t.orders)
    model = fit_late_risk(features, cutoff)
    yield t, features, cutoff, model
    features.unpersist()


def test_late_orders_rank_higher_and_risks_are_true_to_size(learned):
    t, features, cutoff, model = learned
    found = risk_quality(late_delivery_risk(features, cutoff, model), features).first()
    assert found.scored_orders > 2000
    assert found.ranking >= 0.75
    assert abs(found.mean_risk - found.late_share) <= 0.05


def test_what_happened_after_purchase_changes_nothing(spark, learned):
    t, features, cutoff, model = learned
    later = t.orders.withColumns({
        "order_status": F.lit("canceled"), DELIVERED_AT: F.lit("2030-01-01 00:00:00"),
        "order_approved_at": F.lit(None).cast("string"), "order_delivered_carrier_date": F.lit("NA")})
    changed = purchase_features(later, t.lines, t.customers, t.products)
    a = dict(late_delivery_risk(features, cutoff, model).collect())
    b = dict(late_delivery_risk(changed, cutoff, model).collect())
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k]) and 0 <= a[k] <= 1 for k in a)


def test_only_earlier_outcomes_are_learned(learned):
    """Orders that were delivered after the cutoff, however late, leave the model as it is."""
    t, features, cutoff, model = learned
    future = features.withColumn(DELIVERED_AT, F.when(F.col(DELIVERED_AT) < cutoff, F.col(DELIVERED_AT))
                                 .otherwise(F.timestamp_seconds(F.lit(4_000_000_000))))
    again = fit_late_risk(future, cutoff)
    assert again.stages[-1].coefficients.toArray() == pytest.approx(model.stages[-1].coefficients.toArray(), abs=1e-6)


def test_every_new_order_has_a_risk(spark, data_root):
    folder = f"{data_root}/odd"
    found = jobs.late_delivery_risk(spark, folder)
    assert found.where("late_risk is null or late_risk < 0 or late_risk > 1").isEmpty()
    new = jobs.order_ingest(spark, folder).where("order_purchase_timestamp >= '2023-09-01'")
    assert found.count() == found.distinct().count() == new.count() > 0
