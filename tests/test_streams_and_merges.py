"""Streams and batch merges end equal to the batch analyses, across splits and restarts."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parcelpulse import jobs
from parcelpulse.plans.orders import clean_delivered_orders
from parcelpulse.plans.retention import customer_repeat_profile
from parcelpulse.sources.tables import (
    CUSTOMERS,
    LINES,
    ORDERS,
    REVIEWS,
    ShopTables,
    read_table,
    table_path,
)
from parcelpulse.streaming import jobs as sjobs

from .compare import assert_same_rows


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/odd"


def split_files(src: str, folder, parts: int) -> list[str]:
    """Cut one Parquet file into ``parts`` consecutive files, keeping row order."""
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_late_share_stream_restarts_without_double_counting(spark, sample, tmp_path):
    src = tmp_path / "orders"
    staging = tmp_path / "staging"
    src.mkdir()
    staging.mkdir()
    parts = split_files(table_path(sample, ORDERS), staging, 4)
    state = str(tmp_path / "state")
    for p in parts[:2]:
        (src / p.rsplit("/", 1)[1]).write_bytes(open(p, "rb").read())
    sjobs.streaming_late_share(spark, str(src), state)
    sjobs.streaming_late_share(spark, str(src), state)  # rerun with nothing new
    for p in parts[2:]:
        (src / p.rsplit("/", 1)[1]).write_bytes(open(p, "rb").read())
    got = sjobs.streaming_late_share(spark, str(src), state)
    expected = jobs.late_delivery_share(spark, sample).drop("label")
    assert_same_rows(rows(got), rows(expected))


def test_daily_counts_stream(spark, sample, tmp_path):
    got = sjobs.streaming_daily_delivery_counts(spark, table_path(sample, ORDERS), str(tmp_path / "s"))
    clean = jobs.delivery_delay(spark, sample)
    expected = clean.groupBy(F.to_date("order_purchase_timestamp").alias("d")).agg(
        F.count(F.lit(1)), F.count_if(F.col("late_delivery") == "Late"))
    assert_same_rows(rows(got), rows(expected))


def test_category_revenue_stream(spark, sample, tmp_path):
    src = tmp_path / "lines"
    src.mkdir()
    split_files(table_path(sample, LINES), src, 3)
    t = ShopTables.load(spark, sample)
    got = sjobs.streaming_category_revenue(spark, str(src), t.products, t.categories, str(tmp_path / "s"))
    pairs = jobs.order_category_revenue(spark, sample)
    expected = pairs.groupBy("product_category_name_english").agg(
        F.sum("category_revenue"), F.count(F.lit(1)))
    assert_same_rows(rows(got), rows(expected))


def test_review_stats_streams_in_any_order(spark, sample, tmp_path):
    orders, reviews = tmp_path / "o", tmp_path / "r"
    orders.mkdir()
    reviews.mkdir()
    split_files(table_path(sample, ORDERS), orders, 3)
    split_files(table_path(sample, REVIEWS), reviews, 3)
    got = sjobs.streaming_review_stats(spark, str(orders), str(reviews), str(tmp_path / "s"))
    expected = jobs.review_stats(spark, sample).select("late_delivery", "n_orders", "mean_review", "sd_review")
    assert_same_rows(rows(got), rows(expected))


def test_cohort_revenue_streams(spark, sample, tmp_path):
    folders = {}
    for name in (ORDERS, CUSTOMERS, LINES):
        f = tmp_path / name
        f.mkdir()
        split_files(table_path(sample, name), f, 2)
        folders[name] = str(f)
    got = sjobs.streaming_cohort_revenue(spark, folders[ORDERS], folders[CUSTOMERS], folders[LINES],
                                         str(tmp_path / "s"))
    assert_same_rows(rows(got), rows(jobs.cohort_revenue(spark, sample)))


def _batches(spark, df, folder, n=3):
    out = []
    tagged = df.withColumn("_b", F.pmod(F.xxhash64("order_id"), F.lit(n)))
    for i in range(n):
        path = f"{folder}/b{i}"
        tagged.where(F.col("_b") == i).drop("_b").write.parquet(path)
        out.append((i, path))
    return out
