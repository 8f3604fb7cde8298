"""Token ids on disk as directly addressable codes.

An id is cut into bytes, lowest first. Level 0 holds the lowest byte of every id; a bitmap beside each
level marks the ids that go on in the next one. A directory of counts of marks per block of the bitmap
tells where an id's next byte lies, so any id can be read by touching a byte per level, without
decoding those around it.

The files are Parquet, with one row per run of documents: Spark writes, lists and reads them in any
store, and a lost task writes its own file again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelpulse.llm.batches import text_slices
from parcelpulse.llm.tokens import ENCODED_BYTES, encoder, vocabulary_text

#: Marks counted together in the directory.
BLOCK = 512


def to_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Byte levels of unsigned 32-bit ids, each with its marks and their directory."""
    levels = []
    while len(ids) or not levels:
        more = ids > 0xFF
        counts = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.int64) if len(more) else np.empty(0, np.int64)
        levels.append({"codes": ids.astype(np.uint8).tobytes(), "marks": np.packbits(more, bitorder="little").tobytes(),
                       "directory": (np.cumsum(counts) - counts).astype("<u4").tobytes()})
        ids = ids[more] >> 8
    return levels


def _marks_before(level: dict[str, bytes], at: int) -> int:
    """How many of the ids before a place go on in the next level."""
    directory = np.frombuffer(level["directory"], "<u4")
    block = min(at // BLOCK, len(directory) - 1)
    marks = np.frombuffer(level["marks"], np.uint8, offset=block * BLOCK // 8)[:-(-(at - block * BLOCK) // 8)]
    return int(directory[block]) + int(np.unpackbits(marks, bitorder="little")[:at - block * BLOCK].sum())


def read_ids(levels: list[dict[str, bytes]], start: int, stop: int) -> np.ndarray:
    """The ids at the places from ``start`` up to ``stop``, read from their own bytes only."""
    ids = np.frombuffer(levels[0]["codes"], np.uint8)[start:stop].astype("<u4")
    places = np.arange(len(ids))
    for depth, level in enumerate(levels[:-1]):
        marks = np.unpackbits(np.frombuffer(level["marks"], np.uint8)[start // 8:-(-stop // 8)], bitorder="little")
        places = places[marks[start % 8:start % 8 + len(places)].astype(bool)]
        if not len(places):
            break
        start = _marks_before(level, start)
        stop = start + len(places)
        ids[places] |= np.frombuffer(levels[depth + 1]["codes"], np.uint8)[start:stop].astype("<u4") << np.uint32(8 * (depth + 1))
    return ids


def _encode_runs(batches: Iterator[pa.RecordBatch], vocabulary, end: int) -> Iterator[pa.RecordBatch]:
    encode, before, part = encoder(vocabulary.value).encode, 0, TaskContext.get().partitionId()
    kind = pa.list_(pa.struct([("codes", pa.binary()), ("marks", pa.binary()), ("directory", pa.binary())]))
    for batch in text_slices(batches, "text", ENCODED_BYTES):
        encoded = encode(batch.column("text"), end)
        ids = np.frombuffer(b"".join(encoded), "<u4")
        doc_ids = batch.column("doc_id")
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int64()), pa.array([before], pa.int64()),
             pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids),
             pa.array([[len(e) // 4 for e in encoded]], pa.list_(pa.int64())), pa.array([to_levels(ids)], kind)],
            names=["part", "before", "doc_ids", "lengths", "levels"])
        before += len(ids)


def write_token_codes(docs: DataFrame, path: str, vocabulary: str | None = None, end: int = 2) -> None:
    """Write the token ids of all documents, in ascending doc_id order, to a new folder of files.

    Takes doc_id and text. Each document is closed by the id ``end``, so a null or empty text is one id.
    Rows without a doc_id come first; rows with equal ids stand side by side. Further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))
    kind = dict(docs.dtypes)["doc_id"]
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(lambda b: _encode_runs(b, shared, end),
                 f"part long, before long, doc_ids array<{kind}>, lengths array<long>, "
                 "levels array<struct<codes: binary, marks: binary, directory: binary>>")
     .write.parquet(path))


def _read_runs(batches: Iterator[pa.RecordBatch], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in batch.to_pylist():
            ends = np.cumsum(run["lengths"])
            starts = ends - run["lengths"]
            data = read_ids(run["levels"], 0, sum(run["lengths"])).tobytes()
            ids = [data[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(run["doc_ids"], kind), pa.array(starts + run["base"] + run["before"], pa.int64()),
                 pa.array(run["lengths"], pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])


def read_token_codes(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the written files: doc_id, start (ids of all documents before it), n_tokens and ids."""
    runs = spark.read.parquet(path)
    kind = runs.schema["doc_ids"].dataType.elementType
    from pyspark.sql.pandas.types import to_arrow_type

    arrow = to_arrow_type(kind)
    totals = runs.groupBy("part").agg(F.max(F.expr("before + aggregate(lengths, 0L, (a, b) -> a + b)")).alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    # one row per written partition
    return (runs.join(F.broadcast(bases), "part")
            .mapInArrow(lambda b: _read_runs(b, arrow), f"doc_id {kind.simpleString()}, start long, n_tokens long, ids binary"))
