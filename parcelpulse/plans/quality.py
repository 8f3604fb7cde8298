"""Data-quality profiles and audits of the raw exports.

Profiles compute every per-column measure of a table in a single aggregate
(one scan), and stack the one-row result into (column, measure) rows. Audits
that follow keys pre-aggregate the child side per key before joining, so a
hot key crosses the shuffle as a single row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpulse.functions.labels import DELIVERED
from parcelpulse.functions.times import ORDER_TIME_COLUMNS, parse_utc_timestamp
from parcelpulse.sources.tables import (
    CATEGORIES,
    CUSTOMERS,
    LINES,
    ORDERS,
    POS,
    PRODUCTS,
    REVIEWS,
)

# Tables checked for missing cells (the category translation is not).
NULL_CHECKED = (ORDERS, REVIEWS, LINES, PRODUCTS, CUSTOMERS)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _stack(row: DataFrame, items: list[tuple[str, dict[str, Column]]], name: str) -> DataFrame:
    """Turn a one-row aggregate into one row per item (an unpivot of structs)."""
    structs = [F.struct(F.lit(label).alias(name), *[v.alias(k) for k, v in cols.items()])
               for label, cols in items]
    return row.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


def table_profile_one(df: DataFrame, table_name: str) -> DataFrame:
    """Type, row count, NULL count and exact distinct count of every column of one table."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
    row = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    items = [(c, {"column_position": F.lit(i + 1), "data_type": F.lit(types[c]),
                  "row_count": F.col("_rows"), "null_count": F.col(f"_n{i}"),
                  "distinct_count": F.col(f"_d{i}")})
             for i, c in enumerate(cols)]
    stacked = _stack(row, items, "column_name")
    return stacked.select(
        F.lit(table_name).alias("table_name"), F.col("column_position").cast("int"), "column_name",
        "data_type", F.col("row_count").cast("bigint"), F.col("null_count").cast("bigint"),
        F.col("distinct_count").cast("bigint"))


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile of every column of every table."""
    return _union([table_profile_one(df, name) for name, df in tables.items()])


def _any_null(df: DataFrame) -> Column:
    cells = [F.col(c).isNull() for c in df.columns]
    row_has_null = cells[0]
    for c in cells[1:]:
        row_has_null = row_has_null | c
    return row_has_null


def has_missing(tables: Mapping[str, DataFrame], names=NULL_CHECKED) -> DataFrame:
    """Whether each checked table holds any NULL cell (false for an empty table)."""
    return _union([
        tables[n].agg(F.coalesce(F.bool_or(_any_null(tables[n])), F.lit(False)).alias("any_missing"))
        .select(F.lit(n).alias("table_name"), "any_missing")
        for n in names])


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """(table, column position, column, NULL cells) for every column, one scan."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    items = [(c, {"column_position": F.lit(i + 1), "null_count": F.col(f"_n{i}")})
             for i, c in enumerate(df.columns)]
    return _stack(row, items, "column_name").select(
        F.lit(table_name).alias("table_name"), "column_position", "column_name",
        F.col("null_count").cast("bigint"))


def missing_by_column(tables: Mapping[str, DataFrame], names=NULL_CHECKED, top: int = 10) -> DataFrame:
    """Per checked table, its ``top`` columns by NULL count (ties by position), no padding."""
    return most_missing(_union([null_counts(tables[n], n) for n in names]), names, top)


def most_missing(counts: DataFrame, names=NULL_CHECKED, top: int = 10) -> DataFrame:
    """The same ranking from NULL counts per column, such as a table profile holds."""
    rank = F.row_number().over(Window.partitionBy("table_name").orderBy(
        F.col("null_count").desc(), F.col("column_position").asc()))
    return (counts.where(F.col("table_name").isin(*names))
            .withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
            .select("table_name", "rank", "column_name", F.col("null_count").alias("n_missing")))


def any_missing(counts: DataFrame, names=NULL_CHECKED) -> DataFrame:
    """Whether each checked table holds any NULL cell, from NULL counts per column."""
    return (counts.where(F.col("table_name").isin(*names))
            .groupBy("table_name").agg(F.bool_or(F.col("null_count") > 0).alias("any_missing")))


def orphan_keys_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per link between tables, child rows with a key and those whose key has no parent."""
    links = [
        ("shop_orders.customer_id", ORDERS, "customer_id", CUSTOMERS, "customer_id"),
        ("order_lines.order_id", LINES, "order_id", ORDERS, "order_id"),
        ("order_reviews.order_id", REVIEWS, "order_id", ORDERS, "order_id"),
        ("order_lines.product_id", LINES, "product_id", PRODUCTS, "product_id"),
        ("shop_products.product_category_name", PRODUCTS, "product_category_name",
         CATEGORIES, "product_category_name"),
    ]
    frames = []
    for link, child, ck, parent, pk in links:
        per_key = (tables[child].where(F.col(ck).isNotNull())
                   .groupBy(F.col(ck).alias("_k")).agg(F.count(F.lit(1)).alias("_rows")))
        parents = tables[parent].select(F.col(pk).alias("_k")).distinct().withColumn("_found", F.lit(True))
        frames.append(
            per_key.join(parents, "_k", "left").agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("child_rows"),
                F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_rows"))), F.lit(0))
                .cast("bigint").alias("orphan_rows"),
            ).select(F.lit(link).alias("link"), "child_rows", "orphan_rows"))
    return _union(frames)


def duplicate_rows_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct whole rows, and first-column values occurring more than once."""
    frames = []
    for name, df in tables.items():
        key = df.columns[0]
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c")).agg(
            F.sum("_c").cast("bigint").alias("row_count"),
            F.count_if(F.col(key).isNotNull() & (F.col("_c") > 1)).cast("bigint").alias("repeated_keys"),
            F.lit(None).cast("bigint").alias("distinct_rows"))
        distinct_rows = df.distinct().agg(
            F.lit(None).cast("bigint").alias("row_count"),
            F.lit(None).cast("bigint").alias("repeated_keys"),
            F.count(F.lit(1)).alias("distinct_rows"))
        frames.append(per_key.unionByName(distinct_rows).agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.max("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.max("distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.coalesce(F.max("repeated_keys"), F.lit(0)).cast("bigint").alias("repeated_keys")))
    return _union(frames)


def review_multiplicity_audit(reviews: DataFrame) -> DataFrame:
    """Orders by number of review rows, and how often the first review lacks a later-given score."""
    per_order = reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count("review_score").alias("_scored"),
        F.min_by(F.col("review_score").isNull(), F.col(POS)).alias("_first_null"),
    )
    first_null = F.col("_first_null")
    return per_order.groupBy("review_rows").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(first_null).cast("bigint").alias("first_score_null"),
        F.count_if(first_null & (F.col("_scored") > 0)).cast("bigint").alias("later_score_only"),
    )


def status_value_counts(orders: DataFrame, delivered: str = DELIVERED) -> DataFrame:
    """Orders per raw status value and whether the exact delivered filter keeps it."""
    return orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders")).withColumn(
        "counted_as_delivered", F.coalesce(F.col("order_status") == delivered, F.lit(False)))


def timestamp_parse_failures(orders: DataFrame, columns=ORDER_TIME_COLUMNS) -> DataFrame:
    """Per order time column: present text and how much of it cannot be read."""
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count(F.col(c)).alias(f"_p{i}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & parse_utc_timestamp(c).isNull()).alias(f"_u{i}"))
    row = orders.agg(*aggs)
    items = [(c, {"present_text": F.col(f"_p{i}").cast("bigint"),
                  "unreadable": F.col(f"_u{i}").cast("bigint")}) for i, c in enumerate(columns)]
    return _stack(row, items, "column_name")
