"""Open an exported table as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_stream(spark: SparkSession, location: str, *, max_files_per_trigger: int | None = None,
                with_position: bool = False) -> DataFrame:
    """Stream the Parquet files at ``location`` (a folder, or a single file).

    New files dropped into a folder are picked up by later triggers. The
    schema is taken from the files present now, so the stream never infers
    types per batch. ``with_position`` adds each row's file path and index in
    its file, the same ordering columns the batch readers provide.
    """
    batch = spark.read.parquet(location)
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = batch.inputFiles()
    name = location.rstrip("/").rsplit("/", 1)[-1]
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name) and name.endswith(".parquet"):
        parent = location.rstrip("/").rsplit("/", 1)[0]
        stream = reader.option("pathGlobFilter", name).parquet(parent)
    else:
        stream = reader.parquet(location)
    if with_position:
        stream = stream.select(
            "*", F.col("_metadata.file_path").alias("_pos_file"),
            F.col("_metadata.row_index").alias("_pos_row"))
    return stream
