"""Analyses kept current while exports arrive as file streams.

Small results of one stream (late share, daily counts) are Structured
Streaming aggregations: Spark keeps the running state in the
checkpoint's state store and each trigger overwrites a small result table
(one row per label or day) with the complete state, so a restart
from the checkpoint neither loses nor repeats rows.

Results with a row per order or customer on the way (category revenue, review
statistics, cohort revenue) would need an ever-growing state or several stateful
steps. There each micro-batch is reduced to partial rows per key and written once
(see :mod:`parcelpulse.streaming.batches`), and the result is computed from all of
them, whatever order the streams arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from parcelpulse.functions.times import utc_date
from parcelpulse.plans import categories as cat
from parcelpulse.plans import cohorts as coh
from parcelpulse.plans.orders import PURCHASED_AT, clean_delivered_orders
from parcelpulse.streaming.batches import BATCH, batch_writer, read_batches, read_if_written
from parcelpulse.streaming.incremental import ORDER_SCHEMA, REVENUE_SCHEMA, current_orders, order_states, summed_revenue
from parcelpulse.streaming.sources import read_stream


def _run_to_end(stream_df: DataFrame, mode: str, checkpoint: str, handler) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = (stream_df.writeStream.outputMode(mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handler)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _overwrite(path: str):
    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return handler


def streaming_late_share(spark: SparkSession, orders_location: str, state_dir: str) -> DataFrame:
    """Late versus on-time counts and shares over an order stream."""
    orders = read_stream(spark, orders_location)
    counts = clean_delivered_orders(orders).groupBy("late_delivery").agg(F.count(F.lit(1)).alias("n"))
    out = f"{state_dir}/late_share_counts"
    _run_to_end(counts, "complete", f"{state_dir}/_checkpoint_late_share", _overwrite(out))
    schema = StructType([StructField("late_delivery", StringType()), StructField("n", LongType())])
    result = read_if_written(spark, out, schema)
    return result.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def streaming_daily_delivery_counts(spark: SparkSession, orders_location: str, state_dir: str) -> DataFrame:
    """Clean delivered and late orders per UTC purchase day over an order stream.

    No watermark: an order for an old day arriving late still counts. The
    state holds one row per purchase day, which the calendar bounds.
    """
    orders = read_stream(spark, orders_location)
    daily = clean_delivered_orders(orders).groupBy(utc_date(PURCHASED_AT).alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("late_delivery") == "Late").cast("bigint").alias("late_orders"))
    out = f"{state_dir}/daily_delivery_counts"
    _run_to_end(daily, "complete", f"{state_dir}/_checkpoint_daily", _overwrite(out))
    schema = StructType([StructField("purchase_date", daily.schema["purchase_date"].dataType),
                         StructField("delivered_orders", LongType()), StructField("late_orders", LongType())])
    return read_if_written(spark, out, schema)


CATEGORY_SCHEMA = StructType([
    StructField(cat.CATEGORY, StringType()), StructField("order_id", StringType()), StructField("revenue", DecimalType(22, 2)),
])
FIRST_REVIEW_SCHEMA = StructType([
    StructField("order_id", StringType()), StructField("review_score", IntegerType()),
    StructField("_pos_file", StringType()), StructField("_pos_row", LongType()),
])
CUSTOMER_SCHEMA = StructType([
    StructField("customer_id", StringType()), StructField("customer_unique_id", StringType()),
])


def streaming_category_revenue(spark: SparkSession, lines_location: str, products: DataFrame,
                               categories: DataFrame, state_dir: str) -> DataFrame:
    """Running revenue and distinct orders per English category over a line stream.

    Lines are summed per category and order, first within their batch and then over all, so an order
    whose lines come in several batches counts once, and one category's lines never meet in one task.
    """
    lookup, root = cat.product_categories(products, categories), f"{state_dir}/category_orders"

    def per_order(rows: DataFrame) -> DataFrame:
        zero = F.lit(0).cast("decimal(22,2)")
        return rows.groupBy(cat.CATEGORY, "order_id").agg(F.coalesce(F.sum("revenue"), zero).cast("decimal(22,2)").alias("revenue"))

    def reduce(lines: DataFrame) -> DataFrame:
        return per_order(lines.select("order_id", "product_id", F.col("price").alias("revenue")).join(lookup, "product_id", "left"))

    _run_to_end(read_stream(spark, lines_location), "append", f"{state_dir}/_checkpoint_lines", batch_writer(root, reduce))
    return (per_order(read_batches(spark, root, CATEGORY_SCHEMA)).groupBy(cat.CATEGORY)
            .agg(F.sum("revenue").cast("decimal(22,2)").alias("revenue"), F.count(F.lit(1)).alias("orders")))


def first_reviews(rows: DataFrame) -> DataFrame:
    """Each order's first review row in file order."""
    value = F.struct(*FIRST_REVIEW_SCHEMA.fieldNames()[1:])
    return (rows.groupBy("order_id").agg(F.min_by(value, F.struct("_pos_file", "_pos_row")).alias("_first"))
            .select("order_id", "_first.*"))


def _stream_orders(spark: SparkSession, location: str, state_dir: str) -> DataFrame:
    """Clean delivered orders over an order stream."""
    root = f"{state_dir}/orders"
    _run_to_end(read_stream(spark, location), "append", f"{state_dir}/_checkpoint_orders", batch_writer(root, order_states))
    return current_orders(read_batches(spark, root, ORDER_SCHEMA))


def streaming_review_stats(spark: SparkSession, orders_location: str, reviews_location: str,
                           state_dir: str) -> DataFrame:
    """Score count, mean and sample deviation per late label over order and review streams.

    Each order's review is its first review row in file order, whichever
    stream delivers it first.
    """
    root = f"{state_dir}/first_reviews"
    orders = _stream_orders(spark, orders_location, state_dir)
    _run_to_end(read_stream(spark, reviews_location, with_position=True), "append",
                f"{state_dir}/_checkpoint_reviews", batch_writer(root, first_reviews))
    scored = (orders.join(first_reviews(read_batches(spark, root, FIRST_REVIEW_SCHEMA)), "order_id")
              .where(F.col("review_score").isNotNull()))
    return scored.groupBy("late_delivery").agg(
        F.count(F.lit(1)).alias("n_orders"), F.avg("review_score").alias("mean_review"),
        F.stddev_samp("review_score").alias("sd_review"))


def streaming_cohort_revenue(spark: SparkSession, orders_location: str, customers_location: str,
                             lines_location: str, state_dir: str) -> DataFrame:
    """Cohort revenue cells over order, customer and line streams.

    The cells are computed from the rows of all batches, so an order that moves a
    person's cohort earlier revises every cell of that person.
    """
    people, revenue = f"{state_dir}/customers", f"{state_dir}/order_revenue"
    orders = _stream_orders(spark, orders_location, state_dir)
    _run_to_end(read_stream(spark, customers_location), "append", f"{state_dir}/_checkpoint_customers",
                batch_writer(people, lambda rows: rows.select(*CUSTOMER_SCHEMA.fieldNames())))
    _run_to_end(read_stream(spark, lines_location), "append", f"{state_dir}/_checkpoint_lines",
                batch_writer(revenue, coh.order_revenue))
    customers = (read_batches(spark, people, CUSTOMER_SCHEMA).groupBy("customer_id")
                 .agg(F.max_by("customer_unique_id", BATCH).alias("customer_unique_id")))
    return coh.cohort_cells(coh.orders_with_revenue(
        orders, customers, revenue=summed_revenue(read_batches(spark, revenue, REVENUE_SCHEMA))))
