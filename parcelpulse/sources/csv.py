"""Headered CSV exports, read the way the analyses expect.

Fields are read as text and bound to columns by header name, then trimmed;
empty text (quoted or not) and ``NA`` become NULL; the text is then cast with
``try_cast`` to the declared type, so a malformed number or time becomes NULL
instead of failing the job. A UTF-8 byte-order mark before the first header
is dropped, CRLF line ends are accepted, and quoted fields may hold doubled
quotes and line breaks. For the latter each file is read by one task; tables
without free text can do without and are then read in slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelpulse.sources.tables import POS, position_from

NULL_TOKENS = ("", "NA")


def read_csv_table(spark: SparkSession, location: str, schema: StructType | None = None, *,
                   with_position: bool = False, line_breaks: bool = True, null_tokens=NULL_TOKENS) -> DataFrame:
    """Read CSV files at ``location``; columns of ``schema`` are selected by name and cast.

    Files whose headers differ in names or order raise an error. Without a schema every column stays text. ``with_position`` adds the file
    position column, so "first in file order" stays exact. Pass ``line_breaks=False`` for tables whose fields never hold
    one, so that many tasks share a large file; positions are not known then.
    """
    if with_position and not line_breaks:
        raise ValueError("file positions need files that are read whole")
    raw = (spark.read.option("header", True).option("multiLine", line_breaks).option("escape", '"')
           .option("enforceSchema", False).option("encoding", "UTF-8").option("mode", "PERMISSIVE").csv(location))
    cleaned = {c.lstrip("﻿").strip(): c for c in raw.columns}
    if with_position:
        # A file is read whole by one task, so the low bits of the
        # generated id count its records in order.
        raw = position_from(raw, F.col("_metadata.file_path"),
                            F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))

    def text(name: str):
        v = F.trim(F.regexp_replace(F.col(f"`{cleaned[name]}`"), r"\r$", ""))
        return F.when(~v.isin(*null_tokens), v)

    if schema is None:
        cols = [text(n).alias(n) for n in cleaned]
    else:
        missing = [f.name for f in schema.fields if f.name not in cleaned]
        if missing:
            raise ValueError(f"CSV at {location} lacks columns {missing}")
        cols = [text(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    if with_position:
        cols.append(F.col(POS))
    return raw.select(*cols)
