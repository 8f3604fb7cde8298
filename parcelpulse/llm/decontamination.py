"""Documents that quote benchmark items, found by SimHash over item-sized windows.

A window has as many words as an item; a document shorter than the item is one window as a whole, if
its length still allows the wanted similarity. A window's 64-bit SimHash sums one vector of signs per word, so a
changed word turns only a few bits. The fingerprint is cut into blocks. If two fingerprints differ in
at most RADIUS bits, some block differs in at most RADIUS // BLOCKS of them. Items are indexed under
every value that near to each of their blocks, so an equality join finds all pairs within the radius.
These are then compared on their exact five-word shingles, weighted by how often each occurs.

A window with too few benchmark shingles for the wanted similarity gets no fingerprint. A bitmap of
fixed size tells; its false hits cost time, never a result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelpulse.llm.batches import as_bytes, mixed, numbered, shingle_hashes, stored, text_slices, word_hashes

WIDTH = 5
#: The bitmap of shingles has 2**22 bits, whatever the benchmark's size.
BITMAP_BITS = 22
BLOCKS, BLOCK_BITS = 8, 8
RADIUS = 23
#: Masks that turn up to RADIUS // BLOCKS bits of a block.
_NEAR = [sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)]
#: Columns of a window; ``n_words`` is the length of the items it is compared with, ``length`` its own.
_WINDOW = ["row", "at", "n_words", "length", "print", "shingles"]
#: Items whose index, about 300 narrow rows each, is sent to every executor; beyond it the join is shuffled.
SMALL_BENCHMARK = 5_000


def _fingerprints(windows: np.ndarray) -> np.ndarray:
    """One 64-bit SimHash per row of word hashes."""
    bits = np.unpackbits(mixed(windows ^ np.uint64(0x5151)).view(np.uint8).reshape(*windows.shape, 8), axis=2)
    return np.packbits(2 * bits.sum(axis=1, dtype=np.int32) > windows.shape[1], axis=1).view(np.int64).ravel()


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        words, first = word_hashes(as_bytes(batch.column("text")))
        rows = []
        for place, (a, b) in enumerate(zip(first[:-1], first[1:])):
            if b > a:
                own = words[a:b]
                rows.append((place, b - a, int(_fingerprints(own[None])[0]),
                             shingle_hashes(own, WIDTH).view(np.int64)))
        if rows:
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(columns[0])), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64()),
                 pa.array(columns[3], pa.list_(pa.int64()))], names=["item", "n_words", "item_print", "item_shingles"])


def _windows(batches: Iterator[pa.RecordBatch], bitmap, sizes: list[int], percent: int) -> Iterator[pa.RecordBatch]:
    """Windows that hold enough shingles of the benchmark, with fingerprints and shingles."""
    known = np.unpackbits(np.frombuffer(bitmap.value, np.uint8), bitorder="little").view(bool)
    for batch in text_slices(batches, "text"):
        words, first = word_hashes(as_bytes(batch.column("text")))
        doc = np.repeat(np.arange(batch.num_rows), np.diff(first))
        hits: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in (s for s in sizes if s <= len(words)):
            width = min(size, WIDTH)
            if width not in hits:
                shingles = shingle_hashes(words, width)
                hits[width] = shingles, np.concatenate([[0], np.cumsum(known[shingles >> np.uint64(64 - BITMAP_BITS)], dtype=np.int32)])
            shingles, count = hits[width]
            inside = size - width + 1
            # of two windows with n shingles each, 2np / (100 + p) or more are shared at a similarity of p percent
            starts = np.flatnonzero(count[inside:] - count[:-inside] >= 2 * inside * percent / (100 + percent))
            starts = starts[doc[starts] == doc[starts + size - 1]]
            for some in (starts[k:k + 2000] for k in range(0, len(starts), 2000)):
                own = shingles[some[:, None] + np.arange(inside)].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(doc[some])), pa.array(some - first[doc[some]], pa.int64()),
                     pa.array(np.full(len(some), size, np.int32)), pa.array(np.full(len(some), size, np.int32)),
                     pa.array(_fingerprints(words[some[:, None] + np.arange(size)])),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, own.size + 1, inside), pa.int32()), pa.array(own.ravel()))],
                    names=_WINDOW)
        yield from _short_documents(batch.column("row"), words, first, known, sizes, percent)


def _short_documents(rows: pa.Array, words: np.ndarray, first: np.ndarray, known: np.ndarray, sizes: list[int],
                     percent: int) -> Iterator[pa.RecordBatch]:
    """Whole documents as windows, once for each greater item length at which they can be similar enough."""
    lengths = np.diff(first)
    # fewer words make a shingle of another width, which no longer item has
    long_enough = np.flatnonzero((lengths >= WIDTH) & (lengths < max(sizes, default=0)))
    if not len(long_enough):
        return
    shingles = shingle_hashes(words, WIDTH)
    count = np.concatenate([[0], np.cumsum(known[shingles >> np.uint64(64 - BITMAP_BITS)], dtype=np.int64)])
    begin, own = first[long_enough], lengths[long_enough] - WIDTH + 1
    hits = count[begin + own] - count[begin]
    good = hits > 0
    for doc, a, n, shared in zip(long_enough[good], begin[good], own[good], hits[good]):
        # as many shingles as are shared at a similarity of p percent: p (n + m) / (100 + p)
        fitting = [s for s in sizes if s > lengths[doc] and 100 * n >= percent * (s - WIDTH + 1)
                   and (100 + percent) * shared >= percent * (n + s - WIDTH + 1)]
        if fitting:
            k = len(fitting)
            yield pa.RecordBatch.from_arrays(
                [rows.take(pa.array([doc] * k)), pa.array([0] * k, pa.int64()), pa.array(fitting, pa.int32()),
                 pa.array([lengths[doc]] * k, pa.int32()), pa.array(np.repeat(_fingerprints(words[None, a:a + lengths[doc]]), k)),
                 pa.array([shingles[a:a + n].view(np.int64)] * k, pa.list_(pa.int64()))], names=_WINDOW)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted overlap of the shingles of each candidate pair."""
    for batch in batches:
        shares = []
        for left, right in zip(batch.column("shingles").to_pylist(), batch.column("item_shingles").to_pylist()):
            both = (Counter(left) & Counter(right)).total()
            shares.append(both / (len(left) + len(right) - both))
        yield batch.select(["row", "item", "at", "length"]).append_column("similarity", pa.array(shares, pa.float64()))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 75) -> DataFrame:
    """Find the benchmark items that documents quote.

    Takes doc_id and text, and item_id and text, both read from stored files. Returns one row per document
    and item whose best window reaches ``percent`` similarity: doc_id, item_id, similarity (0 to 1), first_word
    and n_words of that window (the first of equals). A document shorter than an item is compared whole. Case of A-Z does not count. Null and empty texts and items
    match nothing; items under five words are compared as one shingle. Rows with equal or missing ids are
    told apart and each keep their rows; further columns are ignored.
    """
    docs, benchmark = numbered(docs.select("doc_id", "text")), numbered(benchmark.select("item_id", "text"))
    items = stored(benchmark.mapInArrow(_items, "item long, n_words int, item_print long, item_shingles array<long>"))
    bits = np.zeros(1 << BITMAP_BITS, dtype=np.uint8)
    # at most one row per bit, and one per item length
    filled = items.select(F.explode("item_shingles").alias("s")).select(F.shiftrightunsigned("s", 64 - BITMAP_BITS).alias("bit")).distinct()
    bits[filled.toArrow().column("bit").to_numpy()] = 1
    sizes = sorted(r["n_words"] for r in items.select("n_words").distinct().collect())
    bitmap = docs.sparkSession.sparkContext.broadcast(np.packbits(bits, bitorder="little").tobytes())
    windows = stored(docs.select("row", "text").mapInArrow(
        lambda b: _windows(b, bitmap, sizes, percent), "row long, at long, n_words int, length int, print long, shingles array<long>"))

    def blocks(print_: str) -> Column:
        return F.array(*[F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(print_, k * BLOCK_BITS).bitwiseAND(255).alias("value"))
                         for k in range(BLOCKS)])

    index = (items.select("item", "n_words", "item_print", F.explode(blocks("item_print")).alias("own"))
             .select("item", "n_words", "item_print", "own.block", "own.value", F.explode(F.array(*map(F.lit, _NEAR))).alias("mask"))
             .select("item", "n_words", "item_print", "block", F.col("value").bitwiseXOR(F.col("mask")).alias("value")))
    small = items.count() <= SMALL_BENCHMARK
    near = (windows.select("row", "at", "n_words", "print", F.inline(blocks("print")))
            .join(F.broadcast(index) if small else index, ["n_words", "block", "value"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
            .select("row", "at", "n_words", "item").distinct())
    texts = items.select("item", "item_shingles")
    found = (near.join(windows.drop("print"), ["row", "at", "n_words"]).join(F.broadcast(texts) if small else texts, "item")
             .select("row", "item", "at", "length", "shingles", "item_shingles")
             .mapInArrow(_compare, "row long, item long, at long, length int, similarity double")
             .where(F.col("similarity") * 100 >= percent)
             .groupBy("row", "item").agg(F.max(F.struct("similarity", (-F.col("at")).alias("back"), F.col("length").alias("n_words"))).alias("best")))
    return (found.join(docs.select("row", "doc_id"), "row").join(benchmark.select(F.col("row").alias("item"), "item_id"), "item")
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("first_word"), "best.n_words"))
