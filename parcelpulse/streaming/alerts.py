"""Alerts for orders that are late and still on their way, raised while the order stream runs.

The clock is the latest purchase time seen so far. Each batch of the stream stores the orders that may become late and
its own latest purchase time, then writes an alert for every order whose time the clock has now reached. Orders, clock
and alerts lie in a folder per batch, so a batch that is tried again after a restart replaces its own rows: no alert is
lost or raised again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from parcelpulse.functions.labels import DELIVERED
from parcelpulse.plans.orders import DELIVERED_AT, ESTIMATED_AT, PURCHASED_AT, typed_orders
from parcelpulse.plans.risk import late_after
from parcelpulse.streaming.batches import BATCH, read_batches, write_batch
from parcelpulse.streaming.sources import read_stream

#: Orders of these statuses will not arrive, so nobody waits for them.
GIVEN_UP = ("canceled", "unavailable")
_ALERT = (StructType().add("order_id", StringType()).add("customer_id", StringType())
          .add("alert_micros", LongType()).add("delivered_micros", LongType()))
#: Orders that may need an alert, whose clock is null, and one row per batch with its clock.
_STORED = StructType([*_ALERT.fields]).add("clock", TimestampType())
#: In place of the delivery time of an order that is still on its way.
_UNKNOWN = -1


def clock_and_orders(orders: DataFrame) -> DataFrame:
    """Split each row into its purchase time for the clock, and the order if it may need an alert.

    The orders have no clock time, so none is ever too old to count, in whatever order the rows come.
    """
    typed = typed_orders(orders, (PURCHASED_AT, DELIVERED_AT, ESTIMATED_AT))
    alert_at, delivered = late_after(ESTIMATED_AT), F.col(DELIVERED_AT)
    waiting = (alert_at.isNotNull() & ~F.coalesce(F.col("order_status").isin(*GIVEN_UP), F.lit(False))
               & F.when(delivered.isNull(), ~F.col("order_status").eqNullSafe(DELIVERED)).otherwise(delivered >= alert_at))
    none = F.lit(None)
    tick = F.struct(F.col(PURCHASED_AT).alias("clock"), none.cast("string").alias("order_id"), none.cast("string").alias("customer_id"),
                    none.cast("long").alias("alert_micros"), none.cast("long").alias("delivered_micros"))
    order = F.struct(none.cast("timestamp").alias("clock"), "order_id", "customer_id", F.unix_micros(alert_at).alias("alert_micros"),
                     F.coalesce(F.unix_micros(DELIVERED_AT), F.lit(_UNKNOWN)).alias("delivered_micros"))
    rows = F.array_compact(F.array(F.when(F.col(PURCHASED_AT).isNotNull(), tick), F.when(waiting, order)))
    return typed.select(F.inline(rows))


def first_seen(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """One row per order that no earlier batch had, its first, and one with the latest time of the clock."""
    found = (rows.groupBy("order_id", F.isnull("clock").alias("is_order"))
             .agg(F.max("clock").alias("clock"), *[F.first(c).alias(c) for c in _ALERT.fieldNames()[1:]]))
    known = earlier.where("clock is null").select(F.col("order_id").alias("known_id"))
    return (found.join(known, F.col("is_order") & F.col("order_id").eqNullSafe(F.col("known_id")), "left_anti")
            .select(*_STORED.fieldNames()))


def raise_when_late(rows: DataFrame, number: int, state_dir: str) -> None:
    """Write the alerts that are due with this batch: the clock has just reached their time, or had when the order came."""
    spark, root = rows.sparkSession, f"{state_dir}/orders"
    write_batch(first_seen(rows, read_batches(spark, root, _STORED).where(F.col(BATCH) < number)), root, number)
    orders = read_batches(spark, root, _STORED)
    is_new, alert = F.col(BATCH) == number, F.col("alert_micros")
    before, now = orders.agg(F.unix_micros(F.max(F.when(~is_new, F.col("clock")))), F.unix_micros(F.max("clock"))).first()
    due = orders.where(F.col("clock").isNull() & (alert <= F.lit(now)) & (is_new | F.coalesce(alert > F.lit(before), F.lit(True))))
    write_batch(due.select(*_ALERT.fieldNames()), f"{state_dir}/raised", number)


def overdue_order_alerts(spark: SparkSession, orders_location: str, state_dir: str) -> DataFrame:
    """Process the orders that have arrived since the last call, and return all alerts raised so far.

    An alert is due 24 hours after the estimated date of an order that wasn't delivered before. ``delivered_at`` is
    NULL while it is still on its way. Orders without a readable estimate can't be late.
    """
    query = (clock_and_orders(read_stream(spark, orders_location)).writeStream
             .foreachBatch(lambda rows, number: raise_when_late(rows, number, state_dir)).trigger(availableNow=True)
             .option("checkpointLocation", f"{state_dir}/_checkpoint_orders").start())
    query.awaitTermination()
    return (read_batches(spark, f"{state_dir}/raised", _ALERT)
            .select("order_id", "customer_id", F.timestamp_micros("alert_micros").alias("alert_time"),
                    F.timestamp_micros(F.nullif("delivered_micros", F.lit(_UNKNOWN))).alias("delivered_at")))
