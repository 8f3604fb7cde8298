"""File order across several files: files by path, rows by their index in the file."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from parcelpulse import jobs
from parcelpulse.sources.tables import ORDERS, REVIEWS, table_path

from .edge_tables import write_edge_tables


def _split_into_folder(path: str, parts: int) -> None:
    """Replace one Parquet file by a folder of the same name holding consecutive slices."""
    table = pq.read_table(path)
    os.rename(path, path + ".whole")
    os.mkdir(path)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), f"{path}/part-{i:02d}.parquet")


def test_first_review_and_source_row_span_files(spark, tmp_path):
    folder = write_edge_tables(str(tmp_path))
    _split_into_folder(table_path(folder, REVIEWS), 4)
    _split_into_folder(table_path(folder, ORDERS), 5)
    first = {r.order_id: r.review_score for r in jobs.first_review_per_order(spark, folder).collect()}
    assert first["o02"] == 2 and first["o12"] is None
    rows = {r.order_id: r.source_row for r in jobs.order_ingest(spark, folder).collect()}
    assert rows == {f"o{i:02d}": i - 1 for i in range(1, 13)}
    ties = {r.customer_unique_id: r.order_id for r in jobs.first_delivered_order_per_person(spark, folder).collect()}
    assert ties["u2"] == "o03"


def test_orders_without_file_order_are_scanned_once(spark, tmp_path):
    folder = write_edge_tables(str(tmp_path))
    _split_into_folder(table_path(folder, ORDERS), 5)
    for query in (jobs.delivery_delay, jobs.status_value_counts):
        plan = query(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1 and "Join" not in plan
