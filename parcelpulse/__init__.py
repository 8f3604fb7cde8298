"""Delivery, satisfaction and retention analytics for marketplace order data on Spark.

Every public function takes and returns lazy DataFrames (or takes a SparkSession and
a folder of tables), so Catalyst plans each analysis whole: filters and column
pruning reach the Parquet scan, aggregations combine map-side before shuffling, and
nothing but small result tables ever reaches the Python driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
