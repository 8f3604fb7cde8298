"""Draw the documents that look most like a target collection, with some chance.

Words and word pairs are hashed into a fixed number of buckets. How much more often a bucket occurs in the
target than in the corpus is its gain, and a document's weight is the mean gain of its features. Adding
Gumbel noise to the weights and taking the highest sums draws documents without replacement, in
proportion to their importance.

A batch's texts are joined with separators in between. One pass of a regular expression finds all words; their
places among the texts' ends tell which pairs would cross from one text into the next.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelpulse.llm.batches import as_bytes, stored, text_slices

BUCKETS = 10_000
#: Digits, small letters and everything beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_SEPARATOR = b"\n"
#: Longer words are hashed one by one.
_SHORT = 48


def _crc_table() -> np.ndarray:
    """What each byte does to a CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _checksums(data: bytes, starts: np.ndarray, lengths: np.ndarray, begun: np.ndarray) -> np.ndarray:
    """CRC-32 of each word, going on from that of what stands before it."""
    values = np.frombuffer(data, np.uint8)
    order = np.argsort(-lengths, kind="stable")
    short = order[np.searchsorted(-lengths[order], -_SHORT):]
    state = ~begun[short]
    first, sizes = starts[short], lengths[short]
    for k in range(int(sizes[0]) if len(sizes) else 0):
        left = int(np.searchsorted(-sizes, -k))  # words with more than k bytes come first
        some = state[:left]
        state[:left] = _CRC[(some ^ values[first[:left] + k]) & np.uint32(255)] ^ (some >> np.uint32(8))
    found = begun.copy()
    found[short] = ~state
    for k in order[:len(order) - len(short)]:
        found[k] = zlib.crc32(data[starts[k]:starts[k] + lengths[k]], int(begun[k]))
    return found


def batch_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every feature (words first, then pairs), and the number of words per text."""
    joined = _SEPARATOR.join(texts).lower()
    spans = np.fromiter((x for m in _WORD.finditer(joined) for x in m.span()), np.int64).reshape(-1, 2)
    starts, lengths = spans[:, 0], spans[:, 1] - spans[:, 0]
    ends = np.cumsum([len(t) + len(_SEPARATOR) for t in texts])
    owner = np.searchsorted(ends, starts, side="right")
    words = _checksums(joined, starts, lengths, np.zeros(len(starts), np.uint32))
    second = np.flatnonzero(owner[1:] == owner[:-1]) + 1
    spaced = ~words[second - 1]
    spaced = ~(_CRC[(spaced ^ np.uint32(32)) & np.uint32(255)] ^ (spaced >> np.uint32(8)))
    pairs = _checksums(joined, starts[second], lengths[second], spaced)
    return (np.concatenate([words, pairs]) % BUCKETS, np.concatenate([owner, owner[second]]),
            np.bincount(owner, minlength=len(texts)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features per bucket in all texts of a task."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in text_slices(batches, "text"):
        total += np.bincount(batch_features(as_bytes(batch.column("text")))[0], minlength=BUCKETS)
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]  # one row per bucket
    return counts


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the documents, each count raised by one."""
    own, wanted = bucket_counts(docs).tolist(), bucket_counts(target).tolist()
    own_all, wanted_all = float(sum(own) + BUCKETS), float(sum(wanted) + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * own_all / ((s + 1) * wanted_all))) for s, t in zip(own, wanted)])


def importance_scores(docs: DataFrame, gains: np.ndarray, seed: int = 7) -> DataFrame:
    """Add up each document's gains: doc_id, n_words, n_features, weight (floored mean gain) and score (with noise).

    The noise follows from ``seed`` and doc_id alone, so equal ids get equal noise.
    """
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            buckets, owner, words = batch_features(as_bytes(batch.column("text")))
            features = np.bincount(owner, minlength=batch.num_rows)
            sums = np.bincount(owner, shared.value[buckets], batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words), pa.array(features), pa.array(sums // np.maximum(features, 1))],
                names=["doc_id", "n_words", "n_features", "weight"])

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 2**32)))
    return (docs.select("doc_id", "text")
            .mapInArrow(weigh, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_features long, weight long")
            .withColumn("score", F.col("weight") + noise))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more, those most like the target texts first.

    Takes doc_id and text, and the target's text. Returns every document's doc_id, n_words, n_features, weight, score
    and rank, which is null for those not drawn. Equal scores go by the smaller doc_id, missing ids last; rows with
    equal ids are drawn one by one. A null or empty text has no features and weight 0. Texts are read whole; an empty
    table gives no rows, an empty target prefers rare features, and further columns are ignored.
    """
    scored = stored(importance_scores(docs, bucket_gains(docs, target), seed))
    able = F.col("n_words") >= least_words
    # scores are whole thousandths, so there are far fewer of them than documents
    levels = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    above = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = levels.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    wanted = levels.withColumn("above", above).where(F.col("above") < F.floor(total * percent / 100)).select("score", "above")
    level = Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last())
    drawn = (scored.where(able).join(wanted, "score")
             .withColumn("rank", F.col("above") + F.row_number().over(level)).drop("above"))
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    last = F.floor(total * percent / 100)
    rest = scored.where(~able).unionByName(scored.where(able).join(wanted, "score", "left_anti").select(scored.columns))
    return (drawn.select(*columns, F.when(F.col("rank") <= last, F.col("rank")).cast("long").alias("rank"))
            .unionByName(rest.select(*columns, F.lit(None).cast("long").alias("rank"))))
