"""Keep-first operators expressed as aggregations.

"First row per key" is an aggregate (``min_by`` over an orderable struct),
not a ``row_number`` window: the aggregate combines map-side before the
shuffle, so a hot key (a person with thousands of orders, or all orders
pooled under an unknown person) costs one partial row per task instead of
one huge sorted window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  values: Sequence[str], *, count_as: str | None = None) -> DataFrame:
    """One row per key: the ``values`` of the row that sorts first by ``order``.

    ``order`` expressions must be non-NULL (encode "NULLs last" as a leading
    ``isNull`` flag) so the ordering is total; add a file-position tie-breaker
    to make it deterministic. ``count_as`` adds the number of rows per key.
    """
    sort_key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    picked = F.struct(*[F.col(v) for v in values])
    aggs = [F.min_by(picked, sort_key).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_first.{v}").alias(v) for v in values]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def nulls_last(c: Column, fill: Column) -> list[Column]:
    """Sort expressions placing NULL after every value: (is NULL, value or fill)."""
    return [c.isNull(), F.coalesce(c, fill)]


def following_rows(df: DataFrame, key: str, part: str, order: Sequence[str], value: str) -> DataFrame:
    """Pairs ``(value, next_value)`` of rows that follow one another within a key, sorted by ``order``.

    ``part`` cuts a key's rows into consecutive parts (the day of a time, say), and must rise with ``order``. Rows
    are sorted within a part only; the parts are then linked by their first and last rows, so a key with very
    many rows is spread over tasks. A NULL key is a key of its own.
    """
    place = F.struct(*order)
    inside = df.select(value, F.lead(value).over(Window.partitionBy(key, part).orderBy(*order)).alias(f"next_{value}"))
    ends = df.groupBy(key, part).agg(F.min_by(value, place).alias("_first"), F.max_by(value, place).alias("_last"))
    across = ends.select(F.col("_last").alias(value),
                         F.lead("_first").over(Window.partitionBy(key).orderBy(part)).alias(f"next_{value}"))
    return inside.unionAll(across).where(F.col(f"next_{value}").isNotNull())
