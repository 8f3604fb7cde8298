"""Vectorised text helpers that run inside Spark tasks, on bounded slices of Arrow batches."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpulse.session import fresh_subdir

#: Text bytes handled at once in a task; one longer text is handled on its own.
SLICE_BYTES = 1_000_000

#: How rows are stored: shuffled files go at the end, and Arrow batches are small, as both the JVM and idle Python
#: processes hold on to the memory of the largest batches they had.
_WHILE_STORING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                  "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_RANDOM = np.random.default_rng(20240229)
#: A random value per byte, A-Z valued like a-z.
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
_ROOT = np.uint64(0x9E3779B97F4A7C15)


def stored(df: DataFrame) -> DataFrame:
    """Cut the lineage: write the rows to a new folder beside the shared checkpoints and read them from there.

    What was shuffled on the way is removed as soon as the rows are written, as nobody reads it again.
    """
    spark = df.sparkSession
    path = fresh_subdir(spark, "rows")
    before = {key: spark.conf.get(key, None) for key in _WHILE_STORING}
    try:
        for key, value in _WHILE_STORING.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str = "row") -> DataFrame:
    """Add a number per row that tells apart rows with equal or missing ids.

    It is made of the row's file and its place in that file, so ``docs`` must be read from stored files.
    Every scan gives a row the same number again, however Spark deals the files to tasks; results that
    were stored under a number can therefore be joined to a later scan.
    """
    path, place = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    bits = (docs.agg(F.max(place)).first()[0] or 0).bit_length()
    files = docs.select(path.alias("path")).distinct()

    def code(file: Column, seed: int) -> Column:
        return F.shiftleft(F.shiftrightunsigned(F.xxhash64(file, F.lit(seed)), bits + 1), bits)

    for seed in itertools.count():
        found = files.agg(F.count("path"), F.count_distinct(code(F.col("path"), seed))).first()
        if found[0] == found[1]:  # no two files share a code
            return docs.withColumn(name, code(path, seed).bitwiseOR(place))


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``size`` bytes of the named column, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()  # the process may idle from here on


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes per row, a null as no bytes."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def gram_hashes(data: np.ndarray, doublings: int) -> np.ndarray:
    """A hash of the 2**doublings bytes from each position, for the positions that have as many."""
    hashes, step, factor = _BYTE_VALUES[data], 1, int(_ROOT)
    for _ in range(doublings):
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:] if len(hashes) > step else hashes[:0]
        step, factor = 2 * step, factor * factor % 2**64
    return mixed(hashes)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z folded, and per text the index of its first word (one more entry at the end).

    A word is a run of bytes other than space and the controls 9 to 13.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
    inside = _WORD_BYTE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    first = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    if not len(starts):
        return np.empty(0, np.uint64), first
    lengths = ends - starts
    longest = int(lengths.max())
    powers = np.cumprod(np.full(longest, _ROOT, dtype=np.uint64))
    at = np.flatnonzero(inside)
    place = np.arange(len(at)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    sums = np.add.reduceat(_FOLDED_VALUES[data[at]] * powers[place], np.cumsum(lengths) - lengths)
    return mixed(sums + lengths.astype(np.uint64)), first


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each position; fewer words than that make one shingle, none make none."""
    width = min(width, len(words))
    if not width:
        return words
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        total = total * _ROOT + words[k:len(words) - width + 1 + k]
    return mixed(total + np.uint64(width))
