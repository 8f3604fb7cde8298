"""Readers for the marketplace exports.

The six tables are read by column name, never by position, so exports with
extra or reordered columns still load. Row order matters in two places (the
first review of an order, and ties between orders bought in the same second),
so readers can attach each row's file position as one orderable number built
from the file's path order and the row's index inside that file, both read
from the Parquet scan's hidden metadata. That keeps "first in file order"
exact without funnelling rows through a single task to number them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ORDERS = "shop_orders"
CUSTOMERS = "shop_customers"
LINES = "order_lines"
REVIEWS = "order_reviews"
PRODUCTS = "shop_products"
CATEGORIES = "category_names"

ALL_TABLES = (ORDERS, CUSTOMERS, LINES, REVIEWS, PRODUCTS, CATEGORIES)

# Column holding each row's file position; dropped before any result is returned.
POS = "_pos"
# A position packs the file's ordinal (by path) above the row's index in its file.
ROW_BITS = 40


def table_path(data_dir: str, name: str) -> str:
    """Location of one table inside a folder of Parquet exports."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *,
               with_position: bool = False) -> DataFrame:
    """Read one export; optionally add its file position column."""
    df = spark.read.parquet(table_path(data_dir, name))
    return add_file_position(df) if with_position else df


def position_from(df: DataFrame, file_col: Column, row_col: Column) -> DataFrame:
    """Add ``_pos``, one orderable long: file ordinal by path, then row within the file.

    A single input file needs no ordinal. Otherwise the ordinals come from the
    distinct file paths (a combined aggregate with one row per file, ranked by
    an unpartitioned window over that small table) and are broadcast back: the
    table has one row per input file, a list the driver already holds to plan
    the scan, so its size is bounded. Rows within a file stay below 2**40 and
    files below 2**23.
    """
    tagged = df.select("*", file_col.alias("_pos_file"), row_col.alias("_pos_row"))
    if len(df.inputFiles()) <= 1:
        return tagged.withColumn(POS, F.col("_pos_row")).drop("_pos_file", "_pos_row")
    ordinals = (tagged.select("_pos_file").distinct()
                .select("_pos_file", (F.row_number().over(Window.orderBy("_pos_file")) - 1).alias("_ord")))
    return (tagged.join(F.broadcast(ordinals), "_pos_file")
            .withColumn(POS, F.shiftleft(F.col("_ord").cast("bigint"), ROW_BITS) + F.col("_pos_row"))
            .drop("_pos_file", "_pos_row", "_ord"))


def add_file_position(df: DataFrame) -> DataFrame:
    """Add ``_pos``: where each row sits in the input, files in path order, rows in file order.

    Row indexes come from the Parquet scan's hidden metadata, so "first in file
    order" stays exact without funnelling rows through one task to number them.
    """
    return position_from(df, F.col("_metadata.file_path"), F.col("_metadata.row_index"))


def with_source_row(df: DataFrame, name: str = "source_row") -> DataFrame:
    """Replace ``_pos`` by one 0-based global row number.

    Rows are counted per file (a map-side combined aggregate with one row per
    file), file offsets are a running sum over that small table, and the
    offsets are broadcast back.
    """
    with_file = df.withColumn("_ord", F.shiftright(F.col(POS), ROW_BITS))
    per_file = with_file.groupBy("_ord").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = per_file.select(
        "_ord",
        F.coalesce(F.sum("_rows").over(Window.orderBy("_ord").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    row_in_file = F.col(POS) - F.shiftleft(F.col("_ord"), ROW_BITS)
    return (
        with_file.join(F.broadcast(offsets), "_ord", "left")
        .withColumn(name, (F.col("_offset") + row_in_file).cast("bigint"))
        .drop("_offset", "_ord", POS)
    )


class ShopTables:
    """The six exports of one data folder, each opened on first use.

    Opening a Parquet table infers its schema from the file footers, so a job
    only pays for the tables it actually reads.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> ShopTables:
        return cls(spark, data_dir)

    @cached_property
    def orders(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, ORDERS)

    @cached_property
    def orders_in_file_order(self) -> DataFrame:
        """Orders with their file position, for jobs that settle ties by it."""
        return read_table(self.spark, self.data_dir, ORDERS, with_position=True)

    @cached_property
    def customers(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, CUSTOMERS)

    @cached_property
    def lines(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, LINES)

    @cached_property
    def reviews(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, REVIEWS, with_position=True)

    @cached_property
    def products(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, PRODUCTS)

    @cached_property
    def categories(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, CATEGORIES)

    def by_name(self) -> Mapping[str, DataFrame]:
        """All six tables keyed by export name, as stored (no position columns), opened on use."""
        return _TablesByName(self.spark, self.data_dir)


class _TablesByName(Mapping):
    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._dir, self._open = spark, data_dir, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in ALL_TABLES:
            raise KeyError(name)
        if name not in self._open:
            self._open[name] = read_table(self._spark, self._dir, name)
        return self._open[name]

    def __iter__(self):
        return iter(ALL_TABLES)

    def __len__(self) -> int:
        return len(ALL_TABLES)
