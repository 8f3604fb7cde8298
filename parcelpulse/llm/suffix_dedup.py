"""Removal of long byte strings that occur more than once in a corpus.

The collection's suffix order is built column by column. Documents are first
aligned: every window of ``length`` bytes picks the 128-byte gram with the
smallest hash inside it as its anchor, so equal windows have equal anchors at
equal distances. Only anchors that occur twice or more go on. Their surroundings
("segments") form multi-string collections. Per round, one symbol per segment is
put in front: the order of the suffixes and the common prefixes of neighbours
follow from those of the round before and from the inserted column, which is that
column of the collection's Burrows-Wheeler transform. A window repeats when its
suffix shares ``length`` bytes or more with a neighbour.

The columns lie in sequence in the partition's segment rows, which Spark sorts,
spills and streams; a round needs only the order and the prefixes of the last one.
Anchors with more than ``max_group`` occurrences would overfill a collection. Their
windows meet by a 128-bit digest of all their bytes instead, counted before the
shuffle, so no occurrence is lost and no task holds a whole hot group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpulse.llm.batches import SLICE_BYTES, as_bytes, gram_hashes, numbered, stored, text_slices

#: Anchors are grams of 2**7 bytes.
DOUBLINGS = 7
GRAM = 1 << DOUBLINGS
#: Fills segments beyond a text's ends; no UTF-8 text has this byte.
PAD = 0xFF
#: Segments whose suffixes are ordered together.
COLLECTION = 20_000
#: Equal anchors this close within one text come from a short period, settled on the spot.
SHORT_PERIOD = 64

ANCHORS = "row long, at long, low int, high int, key long"
RANGES = "row long, first long, last long"


def _anchors_of(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor position, first and last window start, and gram hash, for the windows of one run of bytes."""
    span = length - GRAM + 1
    hashes = gram_hashes(data, DOUBLINGS)
    windows = len(data) - length + 1
    bits = np.uint64(max(1, len(hashes).bit_length()))
    packed = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.full(-(-len(packed) // span) * span, np.iinfo(np.uint64).max)
    blocks[:len(packed)] = packed
    blocks = blocks.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:windows], ahead[span - 1:span - 1 + windows])
    at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.append(first[1:], windows) - 1
    return at[first], first, last, hashes[at[first]].view(np.int64)


def _find_anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Anchors of every window, and with ``key`` null the window ranges that a short period already repeats."""
    for batch in text_slices(batches, "text"):
        texts = as_bytes(batch.column("text"))
        ids = batch.column("row").to_pylist()
        pieces = [(i, t, s, t[s:s + SLICE_BYTES + length - 1]) for i, t in zip(ids, texts)
                  for s in range(0, len(t) - length + 1, SLICE_BYTES)]
        if not pieces:
            continue
        # short texts are hashed together; windows across two of them are dropped
        joined = np.frombuffer(b"".join(p[3] for p in pieces), dtype=np.uint8)
        ends = np.cumsum([len(p[3]) for p in pieces])
        begins = ends - [len(p[3]) for p in pieces]
        at, first, last, key = _anchors_of(joined, length)
        piece = np.searchsorted(ends, at, side="right")
        first = np.maximum(first, begins[piece])
        last = np.minimum(last, ends[piece] - length)
        good = first <= last
        at, first, last, key, piece = at[good], first[good], last[good], key[good], piece[good]
        owner = np.array([p[0] for p in pieces], dtype=np.int64)[piece]
        shift = np.array([p[2] for p in pieces], dtype=np.int64)[piece] - begins[piece]
        keep = np.ones(len(at), dtype=bool)
        settled = []
        gap = np.diff(at)
        for k in np.flatnonzero((gap <= SHORT_PERIOD) & (key[1:] == key[:-1]) & (piece[1:] == piece[:-1])) + 1:
            step = int(at[k] - at[k - 1])
            low, high = int(first[k]), int(last[k]) + length
            if low - step >= begins[piece[k]] and np.array_equal(joined[low - step:high - step], joined[low:high]) \
                    and first[k - 1] <= low - step and last[k] - step <= last[k - 1]:
                keep[k] = False
                settled.append((owner[k], low - step + shift[k], last[k] + shift[k]))
        if settled:
            own, low, high = map(np.array, zip(*settled))
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(low), pa.array(np.zeros(len(own), np.int32)),
                                              pa.array((high - low).astype(np.int32)), pa.nulls(len(own), pa.int64())],
                                             names=["row", "at", "low", "high", "key"])
        yield pa.RecordBatch.from_arrays(
            [pa.array(owner[keep]), pa.array((at + shift)[keep]), pa.array((at - last)[keep].astype(np.int32)),
             pa.array((at - first)[keep].astype(np.int32)), pa.array(key[keep])],
            names=["row", "at", "low", "high", "key"])


def _cut_segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes around each anchor that its windows can cover, padded to one width."""
    before, after = length - GRAM, length
    for row, text, anchors in _texts_with_anchors(batches):
        for some in (anchors[k:k + 5000] for k in range(0, len(anchors), 5000)):
            cut = [text[max(0, a["at"] - a["high"]):a["at"]].rjust(before, b"\xff")
                   + text[a["at"]:a["at"] + after - a["low"]].ljust(after, b"\xff") for a in some]
            yield pa.RecordBatch.from_arrays(
                [pa.array([a["key"] for a in some], pa.int64()), pa.array([row] * len(some), pa.int64()),
                 pa.array([a["at"] for a in some], pa.int64()), pa.array(cut, pa.binary())],
                names=["key", "row", "at", "segment"])


def _digest_windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """One row per window of the anchors: its digest, row and start."""
    for row, text, anchors in _texts_with_anchors(batches):
        for some in (anchors[k:k + 100] for k in range(0, len(anchors), 100)):
            starts = [a["at"] - back for a in some for back in range(a["low"], a["high"] + 1)]
            digests = [hashlib.blake2b(text[s:s + length], digest_size=16).digest() for s in starts]
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array([row] * len(starts), pa.int64()),
                                              pa.array(starts, pa.int64())], names=["digest", "row", "first"])


def _texts_with_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes, list[dict]]]:
    for batch in text_slices(batches, "text"):
        yield from zip(batch.column("row").to_pylist(), as_bytes(batch.column("text")), batch.column("anchors").to_pylist())


def repeated_columns(columns: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes share ``length`` symbols with another suffix of the same column.

    ``columns`` holds one aligned string per column of the array, one symbol of each
    per row. Rounds run from the last symbol to the first. ``order`` lists the strings
    by their current suffix, ``common[i]`` is the common prefix of the i-th and the one before.
    """
    width, count = columns.shape
    found = np.zeros((width - length + 1, count), dtype=bool)
    order = np.arange(count)
    common = np.zeros(count + 1, dtype=np.uint16)
    for row in range(width - 1, -1, -1):
        inserted = columns[row][order]
        moved = np.argsort(inserted, kind="stable")
        symbols = inserted[moved]
        # the common prefix of two suffixes with equal new symbols is one more than the least between them before
        least = np.minimum.reduceat(common, moved + 1)
        common = np.zeros(count + 1, dtype=np.uint16)
        same = (symbols[1:] == symbols[:-1]) & (symbols[1:] != PAD)
        common[1:count][same] = least[:-1][same] + 1
        order = order[moved]
        if row <= width - length:
            long = common >= length
            found[row, order] = long[:-1] | long[1:]
    return found


def _order_collection(rows: pa.Table, length: int) -> pa.RecordBatch:
    segments = np.frombuffer(b"".join(rows.column("segment").to_pylist()), dtype=np.uint8)
    columns = np.ascontiguousarray(segments.reshape(rows.num_rows, -1).T)
    found = repeated_columns(columns, length)
    # row r of the columns is r - (length - GRAM) bytes after the anchor
    edge = np.diff(np.pad(found, ((1, 1), (0, 0))).astype(np.int8), axis=0).T
    string, begin = np.nonzero(edge == 1)
    _, end = np.nonzero(edge == -1)
    at = rows.column("at").to_numpy()[string] - (length - GRAM)
    return pa.RecordBatch.from_arrays([pa.array(rows.column("row").to_numpy()[string]), pa.array(at + begin),
                                       pa.array(at + end - 1)], names=["row", "first", "last"])


def _order_segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Order the segments of a partition, sorted by key, in collections of whole keys."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count >= COLLECTION:
            rows = pa.Table.from_batches(held)
            keys = rows.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            if cut:
                yield _order_collection(rows.slice(0, cut), length)
                held, count = rows.slice(cut).to_batches(), rows.num_rows - cut
    if held:
        yield _order_collection(pa.Table.from_batches(held), length)


def _cut_texts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Take the bytes under all repeated windows out of each text."""
    for batch in text_slices(batches, "text"):
        kept, spans = [], []
        for text, ranges in zip(as_bytes(batch.column("text")), batch.column("ranges").to_pylist()):
            own: list[list[int]] = []
            for r in sorted((r["first"], r["last"] + length) for r in ranges or ()):
                if own and r[0] <= own[-1][1]:
                    own[-1][1] = max(own[-1][1], r[1])
                else:
                    own.append(list(r))
            edges = [0, *(x for s in own for x in s), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"start": a, "stop": b} for a, b in own])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(t) for t in as_bytes(batch.column("text"))], pa.int64()),
             pa.array(kept, pa.binary()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
            names=["doc_id", "n_bytes", "kept", "spans"])


def remove_repeats(docs: DataFrame, length: int = 400, max_group: int = 20_000) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts anywhere else too.

    Takes doc_id and text, read from stored files; returns doc_id, n_bytes, kept (the remaining bytes) and
    spans (start and stop of each removed run, in bytes). Strings are judged on the input, in
    the same document or another; matches never cross documents. A null text counts as empty,
    texts shorter than ``length`` stay whole, an empty table gives no rows, further columns
    are ignored, and repeated or missing ids keep a row each. ``length`` must be at least 192.
    """
    if length < GRAM + SHORT_PERIOD:
        raise ValueError(f"length must be at least {GRAM + SHORT_PERIOD}")
    docs = numbered(docs.select("doc_id", "text"))
    found = stored(docs.mapInArrow(lambda b: _find_anchors(b, length), ANCHORS))
    repeated = stored(found.groupBy("key").count().where("count > 1 and key is not null"))

    def around(keys: DataFrame) -> DataFrame:
        """Each document that has anchors among the keys, with these anchors."""
        # once stored their size is known, and few anchors are sent to the texts instead of being shuffled with them
        anchors = stored(found.join(keys.select("key"), "key").select("row", F.struct("key", "at", "low", "high").alias("anchor"))
                         .groupBy("row").agg(F.collect_list("anchor").alias("anchors")))
        return docs.join(anchors, "row")

    segments = around(repeated.where(F.col("count") <= max_group)).mapInArrow(
        lambda b: _cut_segments(b, length), "key long, row long, at long, segment binary")
    ranges = (segments.repartition("key").sortWithinPartitions("key")
              .mapInArrow(lambda b: _order_segments(b, length), RANGES))
    hot = repeated.where(F.col("count") > max_group)
    if not hot.isEmpty():
        windows = around(hot).mapInArrow(lambda b: _digest_windows(b, length), "digest binary, row long, first long")
        twice = windows.groupBy("digest").count().where("count > 1")
        ranges = ranges.unionByName(windows.join(twice, "digest").select("row", "first", F.col("first").alias("last")))
    periodic = found.where("key is null").select("row", F.col("at").alias("first"), (F.col("at") + F.col("high")).alias("last"))
    ranges = stored(ranges.unionByName(periodic).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    return (docs.join(ranges, "row", "left")
            .mapInArrow(lambda b: _cut_texts(b, length),
                        f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, kept binary, "
                        "spans array<struct<start: long, stop: long>>"))
