"""A twelve-order marketplace export, small enough to check every result by hand.

All rows are made up for the tests. Times are raw text, as in the exports;
row order in each file is meaningful (first review, tie-breaks).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

ORDERS = [
    # order_id, customer_id, status, purchase, delivered, estimated
    ("o01", "c01", "delivered", "2017-01-31 10:00:00", "2017-02-10 23:59:59", "2017-02-10 00:00:00"),
    ("o02", "c02", "delivered", "2017-02-01 09:00:00", "2017-02-16 00:00:00", "2017-02-15 00:00:00"),
    ("o03", "c03", "delivered", "2017-01-05 08:00:00", "2017-01-25 12:00:00", "2017-01-20 00:00:00"),
    ("o04", "c04", "delivered", "2017-01-05 08:00:00", "2017-01-19 12:00:00", "2017-01-20 00:00:00"),
    ("o05", "c05", "delivered", "2017-02-10 12:00:00", "2017-02-18 06:00:00", "2017-02-28 00:00:00"),
    ("o06", "c06", "delivered", "2018-02-03 12:00:00", "2018-02-10 00:00:00", "2018-02-20 00:00:00"),
    ("o07", "c07", "delivered", "2017-01-15 12:00:00", None, "2017-02-01 00:00:00"),
    ("o08", "c08", "delivered", "2017-02-20 12:00:00", "2017-04-19 00:00:00", "2017-03-10 00:00:00"),
    ("o09", "c09", "canceled", "2017-03-01 12:00:00", None, "2017-03-20 00:00:00"),
    ("o10", "c10", "delivered", "2017-03-02 12:00:00", "2017-03-12 00:00:00", "2017-03-15 00:00:00"),
    ("o11", "c11", "delivered", "2017-03-05 12:00:00", "2017-03-09 00:00:00", None),
    ("o12", "c12", "delivered", "2017-02-11 12:00:00", "2017-02-20 00:00:00", "2017-02-22 00:00:00"),
]
CUSTOMERS = [("c01", "u1"), ("c02", "u1"), ("c03", "u2"), ("c04", "u2"), ("c05", "u3"), ("c06", "u3"),
             ("c07", "u4"), ("c08", "u4"), ("c09", "u5"), ("c10", "u6"), ("c11", "u7"), ("c12", "u8")]
REVIEWS = [("o01", 5), ("o02", 2), ("o02", 5), ("o03", 1), ("o04", 4), ("o05", 3), ("o06", 5), ("o07", 4),
           ("o09", 1), ("o10", 5), ("o12", None), ("o12", 4)]
LINES = [("o01", "p1", "60"), ("o01", "p1", "40"), ("o01", "p2", "50"), ("o02", "p1", "30"),
         ("o03", "p2", "100"), ("o04", "p3", "50"), ("o05", "p4", "80"), ("o06", "p1", "20"),
         ("o07", "p2", "10"), ("o08", "p2", "120"), ("o09", "p9", "500"), ("o12", "p1", None)]
PRODUCTS = [("p1", "casa"), ("p2", "livros"), ("p3", None), ("p4", "sem_traducao")]
CATEGORIES = [("casa", "home"), ("livros", "books"), ("jogos", "games")]

_TS = pa.timestamp("us", tz="UTC")
_DAY = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc)


def write_edge_tables(folder: str, orders=ORDERS, customers=CUSTOMERS, reviews=REVIEWS,
                      lines=LINES, products=PRODUCTS, categories=CATEGORIES) -> str:
    """Write the six tables as Parquet files named like the exports; return the folder."""
    o = list(zip(*orders))
    pq.write_table(pa.table({
        "order_id": pa.array(o[0], pa.string()), "customer_id": pa.array(o[1], pa.string()),
        "order_status": pa.array(o[2], pa.string()),
        "order_purchase_timestamp": pa.array(o[3], pa.string()),
        "order_approved_at": pa.array(o[3], pa.string()),
        "order_delivered_carrier_date": pa.array([None] * len(orders), pa.string()),
        "order_delivered_customer_date": pa.array(o[4], pa.string()),
        "order_estimated_delivery_date": pa.array(o[5], pa.string()),
    }), f"{folder}/shop_orders.parquet")
    c = list(zip(*customers))
    n = len(customers)
    pq.write_table(pa.table({
        "customer_id": pa.array(c[0], pa.string()), "customer_unique_id": pa.array(c[1], pa.string()),
        "customer_zip_code_prefix": pa.array(["01000"] * n, pa.string()),
        "customer_city": pa.array(["sao paulo"] * n, pa.string()),
        "customer_state": pa.array(["SP"] * n, pa.string()),
    }), f"{folder}/shop_customers.parquet")
    r = list(zip(*reviews))
    n = len(reviews)
    pq.write_table(pa.table({
        "review_id": pa.array([f"r{i:02d}" for i in range(n)], pa.string()),
        "order_id": pa.array(r[0], pa.string()),
        "review_score": pa.array(r[1], pa.int32()),
        "review_comment_title": pa.array([None] * n, pa.string()),
        "review_comment_message": pa.array([None] * n, pa.string()),
        "review_creation_date": pa.array([_DAY] * n, _TS),
        "review_answer_timestamp": pa.array([_DAY] * n, _TS),
    }), f"{folder}/order_reviews.parquet")
    li = list(zip(*lines))
    n = len(lines)
    pq.write_table(pa.table({
        "order_id": pa.array(li[0], pa.string()),
        "order_item_id": pa.array(list(range(1, n + 1)), pa.int32()),
        "product_id": pa.array(li[1], pa.string()),
        "seller_id": pa.array(["s1"] * n, pa.string()),
        "shipping_limit_date": pa.array([_DAY] * n, _TS),
        "price": pa.array([None if v is None else Decimal(v) for v in li[2]], pa.decimal128(12, 2)),
        "freight_value": pa.array([Decimal("1.00")] * n, pa.decimal128(12, 2)),
    }), f"{folder}/order_lines.parquet")
    p = list(zip(*products))
    n = len(products)
    pq.write_table(pa.table({
        "product_id": pa.array(p[0], pa.string()), "product_category_name": pa.array(p[1], pa.string()),
        **{k: pa.array([1] * n, pa.int32()) for k in (
            "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
            "product_length_cm", "product_height_cm", "product_width_cm")},
    }), f"{folder}/shop_products.parquet")
    k = list(zip(*categories))
    pq.write_table(pa.table({
        "product_category_name": pa.array(k[0], pa.string()),
        "product_category_name_english": pa.array(k[1], pa.string()),
    }), f"{folder}/category_names.parquet")
    return folder
