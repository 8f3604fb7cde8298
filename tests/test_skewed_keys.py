"""Results stay exact when a few keys hold a third of the rows.

The tables are generated here (all values made up): one product holds a third
of all lines, one seller ships every line, a third of orders have no customer
row (so they pool into the unknown person and the NULL state), one person holds
a third of the remaining orders, and some review and line rows repeat. Broadcast joins are switched off and the adaptive
skew thresholds lowered, so the sort-merge joins run with split partitions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from parcelpulse import jobs
from parcelpulse.sources.tables import ALL_TABLES, table_path

PACKAGE = Path(jobs.__file__).resolve().parent
CHECKED = ["review_stats", "review_rank_sum_test", "customer_repeat_profile", "first_delivered_order_per_person",
           "order_cohorts", "cohort_revenue_retention", "avg_cohort_retention", "category_kpis",
           "top_categories", "order_category_revenue", "unmapped_category_names", "orphan_keys_audit",
           "review_multiplicity_audit", "duplicate_rows_audit", "repeat_chi_square", "delay_histogram",
           "late_share_by_state", "freight_share_by_category", "seller_delivery_kpis",
           "review_stats_by_purchase_month", "late_share_by_purchase_month", "review_stats_by_state"]

_TS = pa.timestamp("us", tz="UTC")


def _write(folder: str, n_orders: int = 12000, seed: int = 7) -> None:
    rng = np.random.default_rng(seed)
    order_ids = [f"o{i:05d}" for i in range(n_orders)]
    base = dt.datetime(2021, 1, 1)
    purchase = [base + dt.timedelta(minutes=int(m)) for m in rng.integers(0, 60 * 24 * 700, n_orders)]
    est = [p + dt.timedelta(days=int(d)) for p, d in zip(purchase, rng.integers(10, 40, n_orders))]
    dlv = [e + dt.timedelta(hours=int(h)) for e, h in zip(est, rng.integers(-400, 200, n_orders))]
    fmt = "%Y-%m-%d %H:%M:%S"
    cust = [f"c{i:05d}" for i in range(n_orders)]
    status = np.where(rng.random(n_orders) < 0.95, "delivered", "canceled")
    pq.write_table(pa.table({
        "order_id": order_ids, "customer_id": cust, "order_status": status.tolist(),
        "order_purchase_timestamp": [p.strftime(fmt) if i % 97 else None for i, p in enumerate(purchase)],
        "order_approved_at": [p.strftime(fmt) for p in purchase],
        "order_delivered_carrier_date": [None] * n_orders,
        "order_delivered_customer_date": [d.strftime(fmt) if i % 53 else "NA" for i, d in enumerate(dlv)],
        "order_estimated_delivery_date": [e.strftime("%Y-%m-%d 00:00:00") for e in est],
    }), table_path(folder, "shop_orders"), row_group_size=1000)
    # A third of orders have no customer row; a third of the rest belong to one person.
    kept = [c for i, c in enumerate(cust) if i % 3 != 0]
    person = ["hot-person" if j % 3 == 0 else f"u{j % 900:04d}" for j in range(len(kept))]
    pq.write_table(pa.table({
        "customer_id": kept, "customer_unique_id": person,
        "customer_zip_code_prefix": ["01000"] * len(kept), "customer_city": ["x"] * len(kept),
        "customer_state": ["SP"] * len(kept),
    }), table_path(folder, "shop_customers"))
    n_lines = n_orders * 2
    line_orders = [order_ids[int(i)] for i in rng.integers(0, n_orders, n_lines)]
    products = [f"p{int(i):03d}" for i in rng.integers(0, 120, n_lines)]
    products = ["p-hot" if k % 3 == 0 else p for k, p in enumerate(products)]
    prices = [None if k % 211 == 0 else Decimal(int(v)) / 100 for k, v in enumerate(rng.integers(0, 50000, n_lines))]
    lines = pa.table({
        "order_id": line_orders, "order_item_id": pa.array(list(range(1, n_lines + 1)), pa.int32()),
        "product_id": products, "seller_id": ["s"] * n_lines,
        "shipping_limit_date": pa.array([base] * n_lines, _TS),
        "price": pa.array(prices, pa.decimal128(12, 2)),
        "freight_value": pa.array([Decimal("1.00")] * n_lines, pa.decimal128(12, 2)),
    })
    # Small row groups let the scan split the file, so the shuffle has many map outputs to regroup.
    pq.write_table(pa.concat_tables([lines, lines.slice(0, 40)]), table_path(folder, "order_lines"),
                   row_group_size=1000)
    review_orders = [o for i, o in enumerate(order_ids) if i % 11] + order_ids[::7]
    n_rev = len(review_orders)
    scores = [None if k % 89 == 0 else int(s) for k, s in enumerate(rng.integers(1, 6, n_rev))]
    pq.write_table(pa.table({
        "review_id": [f"r{k:05d}" for k in range(n_rev)], "order_id": review_orders,
        "review_score": pa.array(scores, pa.int32()),
        "review_comment_title": [None] * n_rev, "review_comment_message": [None] * n_rev,
        "review_creation_date": pa.array([base] * n_rev, _TS),
        "review_answer_timestamp": pa.array([base] * n_rev, _TS),
    }), table_path(folder, "order_reviews"))
    prod_ids = ["p-hot"] + [f"p{i:03d}" for i in range(110)]
    cats = ["casa"] + [None if i % 17 == 0 else ("sem_nome" if i % 13 == 0 else f"cat{i % 9}") for i in range(110)]
    pq.write_table(pa.table({
        "product_id": prod_ids, "product_category_name": cats,
        **{k: pa.array([1] * len(prod_ids), pa.int32()) for k in (
            "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
            "product_length_cm", "product_height_cm", "product_width_cm")},
    }), table_path(folder, "shop_products"))
    pq.write_table(pa.table({
        "product_category_name": ["casa"] + [f"cat{i}" for i in range(9)],
        "product_category_name_english": ["home"] + [f"category {i}" for i in range(9)],
    }), table_path(folder, "category_names"))


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    _write(folder)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.files.maxPartitionBytes": "16k",
        "spark.sql.files.openCostInBytes": "1k",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    yield folder, con
    con.close()
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_product_join_partition_is_split(spark, skewed):
    folder, _ = skewed
    df = jobs.order_category_revenue(spark, folder)
    df.collect()
    assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
