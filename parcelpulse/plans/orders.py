"""Typed orders and the clean delivered order set every analysis starts from.

A clean delivered order has status exactly ``delivered`` (case and spaces
count) and readable delivered and estimated dates. Its delay is the whole
number of days from the estimate to the delivery, truncated toward zero, so
an order counts as late only when it arrives at least 24 full hours after the
estimate. Everything here is a narrow per-row projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpulse.functions.labels import DELIVERED, late_label
from parcelpulse.functions.times import (
    ORDER_TIME_COLUMNS,
    coerce_timestamp,
    parse_utc_timestamp,
    whole_days_between,
)
from parcelpulse.sources.tables import POS, with_source_row

DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_AT = "order_estimated_delivery_date"
PURCHASED_AT = "order_purchase_timestamp"


def typed_orders(orders: DataFrame, time_columns=ORDER_TIME_COLUMNS) -> DataFrame:
    """Orders with each time column parsed as UTC; unreadable text becomes NULL.

    Columns already stored as timestamps are kept; a missing column is an error.
    """
    types = dict(orders.dtypes)
    return orders.withColumns({c: coerce_timestamp(c, types[c]) for c in time_columns})


def ingest_orders(orders: DataFrame) -> DataFrame:
    """Typed orders with their 0-based file position as ``source_row``.

    ``orders`` must carry the file position column (see ``add_file_position``).
    Nothing is dropped; ids and status are copied unchanged.
    """
    cols = ["order_id", "customer_id", "order_status", *ORDER_TIME_COLUMNS]
    typed = typed_orders(orders.select(*cols, POS))
    return with_source_row(typed).select(*cols, "source_row")


def time_quarantine(orders: DataFrame) -> DataFrame:
    """One row per (order, time column) whose text is present but unreadable.

    Empty or blank text is not quarantined: it carries no time to recover.
    """
    stacked = orders.select(
        "order_id",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_text"))
            for c in ORDER_TIME_COLUMNS
        ])).alias("_t"),
    ).select("order_id", "_t.column_name", "_t.raw_text")
    return stacked.where(
        F.col("raw_text").isNotNull()
        & ~F.col("raw_text").rlike(r"^\s*$")
        & parse_utc_timestamp("raw_text").isNull()
    )


def delivered_orders(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Orders whose status equals ``status`` exactly, dates parsed.

    The equality filter on the raw column is pushed into the Parquet scan.
    """
    base = orders.where(F.col("order_status") == status)
    return typed_orders(base, (PURCHASED_AT, DELIVERED_AT, ESTIMATED_AT))


def clean_delivered_orders(orders: DataFrame, status: str = DELIVERED,
                           late_after_days: int = 0) -> DataFrame:
    """Delivered orders with both dates readable, their delay and late label.

    Keeps every input column (file position included) and adds
    ``delivery_delay_days`` and ``late_delivery``.
    """
    d = delivered_orders(orders, status)
    d = d.where(F.col(DELIVERED_AT).isNotNull() & F.col(ESTIMATED_AT).isNotNull())
    delay = whole_days_between(ESTIMATED_AT, DELIVERED_AT)
    return d.withColumn("delivery_delay_days", delay).withColumn(
        "late_delivery", late_label("delivery_delay_days", late_after_days))


def delivery_delay(orders: DataFrame) -> DataFrame:
    """Each clean delivered order with its delay in whole days and late label."""
    return clean_delivered_orders(orders).select(
        "order_id", "customer_id", PURCHASED_AT, DELIVERED_AT, ESTIMATED_AT,
        "delivery_delay_days", "late_delivery")
