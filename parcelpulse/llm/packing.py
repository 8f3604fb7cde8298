"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

Only the number of pieces per length reaches the driver: at most one row per possible length, however
many documents there are. Best fit runs over those counts, longest first, and treats all sequences
with equal free space as one group. Each entry of the plan offers slots to a run of ranks within a
length; pieces find their slot by joining their own rank on it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelpulse.llm.batches import stored, text_slices
from parcelpulse.llm.tokens import ENCODED_BYTES, REMEMBERED, encoder, vocabulary_text


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit-decreasing slots for a number of pieces per length.

    Rows are (length, first rank, end rank, first sequence, offset, pieces per sequence): the piece of
    rank r goes to sequence first + (r - first rank) // per, as the (r - first rank) % per-th from the offset on.
    """
    plan, sequences = [], 0
    free: dict[int, list[tuple[int, int]]] = {}  # free space: runs of sequences as (first, count)
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        for space in [s for s in sorted(free) if s >= length] + [capacity]:
            runs = free.pop(space, []) if left else []
            while left and (runs or space == capacity):
                per = space // length
                first, count = runs.pop() if runs else (sequences, -(-left // per))
                sequences = max(sequences, first + count)
                full, some = min(count, left // per), 0
                if full < count and left % per and full == left // per:
                    some = left % per
                taken = full * per + some
                plan.append((length, rank, rank + taken, first, capacity - space, per))
                rank, left = rank + taken, left - taken
                for begin, n, rest in ((first, full, space - per * length), (first + full, int(some > 0), space - some * length),
                                       (first + full + int(some > 0), count - full - int(some > 0), space)):
                    if n and rest:
                        (runs if rest == space and not left else free.setdefault(rest, [])).append((begin, n))
            if runs:
                free.setdefault(space, []).extend(runs)
            if not left:
                break
    return plan


def _cut_pieces(batches: Iterator[pa.RecordBatch], vocabulary, end: int, capacity: int, remembered: int) -> Iterator[pa.RecordBatch]:
    """Pieces of each document with their rank among equal lengths in this task."""
    encode, seen, part = encoder(vocabulary.value, remembered).encode, Counter(), TaskContext.get().partitionId()
    for batch in text_slices(batches, "text", ENCODED_BYTES):
        rows = []
        for place, ids in enumerate(encode(batch.column("text"), end)):
            total = len(ids) // 4
            edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
            for piece, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                rows.append((place, piece, a, b - a, part, seen[b - a], ids[4 * a:4 * b]))
                seen[b - a] += 1
        columns = list(zip(*rows))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(columns[0])), pa.array(columns[1], pa.int32()),
             *(pa.array(c, pa.int64()) for c in columns[2:6]), pa.array(columns[6], pa.binary())],
            names=["doc_id", "piece", "start", "length", "part", "rank", "ids"])


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 1024, end: int = 2,
                   remembered: int = REMEMBERED) -> DataFrame:
    """Pack the token ids of all documents into as few sequences of ``capacity`` ids as best fit finds.

    Takes doc_id and text; returns per piece doc_id, piece, start (the document's ids before it), length,
    ids (little-endian unsigned 32-bit), ids_crc32 (their checksum), sequence_id and offset. Each document
    ends with the id ``end``, so a null or empty text is one id. Only documents over ``capacity`` are cut, and
    only their first piece may be shorter than it. Rows with equal or missing ids are packed one by one,
    an empty table gives no rows, and further columns are ignored. ``remembered`` chunks of text are encoded once
    per Python process: fewer take less memory and more time, and give the same ids.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary_text(vocabulary))
    pieces = stored(docs.select("doc_id", "text").mapInArrow(
        lambda b: _cut_pieces(b, shared, end, capacity, remembered),
        f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, part long, rank long, ids binary")
        .withColumn("ids_crc32", F.crc32("ids")))
    counts = pieces.groupBy("length", "part").count()
    plan = plan_slots({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity)
    slots = spark.createDataFrame(plan, "length long, low long, high long, first long, begin long, per long")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(earlier, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    # the plan's size depends on the capacity alone
    return (ranked.join(F.broadcast(slots), (ranked["length"] == slots["length"]) & F.expr("rank >= low and rank < high"))
            .select("doc_id", "piece", "start", ranked["length"], "ids", "ids_crc32",
                    F.expr("first + (rank - low) div per").alias("sequence_id"),
                    (F.col("begin") + F.expr("(rank - low) % per") * ranked["length"]).alias("offset")))
