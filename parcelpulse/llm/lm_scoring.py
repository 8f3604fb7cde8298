"""Cross-entropy difference: how much more a text looks like chosen documents than like the corpus.

Two language models of the same kind are counted over all documents: one on the target documents alone,
one on everything. They share a vocabulary, the smoothing and (after scaling) the size, so their losses
differ by content only. A token's loss is the mean of that of the word alone and that of the word after the one
before it, each with additive smoothing. So every word and every word pair adds a gain of its own to the
documents that have it, which follows from its counts.

Every word and pair counts, however rare. There are about as many of them as words in the corpus, so they
are worked off in ranges of their hashes: each range brings the occurrences of an entry together, counts them and
adds their gains up per document, and its files go before the next begins. The few entries that make up much of
all texts are counted first and sent to every executor, so none of them gathers in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpulse.llm.batches import as_bytes, mixed, numbered, stored, text_slices, word_hashes

#: Share of all words from which a word or pair is sent to every executor: at most half a million words and a million pairs.
FREQUENT_SHARE = 2e-6
#: Added to the count of every pair that could follow a word.
PAIR_SMOOTHING = 0.1
#: Ranges of hashes that are worked off one after the other.
RANGES = 2
#: Ids of target documents that are sent to every executor at most.
MOST_SENT = 2_000_000
#: Occurrences that a task counts at once.
_HELD = 3_000_000
_ROOT = np.uint64(0x9E3779B97F4A7C15)
#: Stands after a text's last word.
_END = np.uint64(0x5851F42D4C957F2D)
#: Lowest bits of a key: one marks occurrences in target documents while they are counted, one is set for words.
_MARK, _WORD = 1, 2


def _entries(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words and of all pairs, the text of each, and the number of words per text."""
    words, first = word_hashes(texts)
    sizes = np.diff(first)
    after = np.append(words[1:], _END)[:len(words)]
    after[first[1:][sizes > 0] - 1] = _END
    pairs = mixed(words * _ROOT + after)
    owner = np.repeat(np.arange(len(texts)), sizes)
    keys = np.concatenate([words | np.uint64(_WORD), pairs & ~np.uint64(_WORD)]) & ~np.uint64(_MARK)
    return keys.view(np.int64), np.concatenate([owner, owner]), sizes


def _finder(known: np.ndarray) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """A function that tells which keys stand in a sorted array, and where."""
    shift = np.uint64(64 - 23)
    near = np.zeros(1 << 23, dtype=bool)  # spares most keys the search
    near[known.view(np.uint64) >> shift] = True

    def find(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        some = np.flatnonzero(near[keys.view(np.uint64) >> shift])
        at = np.searchsorted(known, keys[some])
        hit = np.append(known, 0)[at] == keys[some]
        hit &= at < len(known)
        return some[hit], at[hit]

    return find


def _run_starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts."""
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))


def _is_target(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("is_target").fill_null(False).to_numpy(zero_copy_only=False).astype(bool)


def _counted(docs: DataFrame, choose: Callable[[np.ndarray, np.ndarray], np.ndarray], only: Broadcast | None = None) -> DataFrame:
    """Occurrences (n) per key in all documents and in the target ones, of those that ``choose`` takes from a task's sums.

    With ``only``, sorted keys, no others are counted.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        find = only and _finder(only.value)
        for batch in text_slices(batches, "text"):
            keys, owner, _ = _entries(as_bytes(batch.column("text")))
            if find:
                some, _ = find(keys)
                keys, owner = keys[some], owner[some]
            held.append(keys | np.where(_is_target(batch), _MARK, 0)[owner])
            size += len(keys)
            if size >= _HELD:
                yield summed(held)
                held, size = [], 0
        if size:
            yield summed(held)

    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        marked = np.sort(np.concatenate(held))
        keys = marked & ~_MARK
        starts = _run_starts(keys)
        distinct, n = keys[starts], np.diff(np.append(starts, len(keys)))
        of_target = np.add.reduceat(marked & _MARK, starts) if len(starts) else starts
        some = choose(distinct, n)
        return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (distinct, n, of_target)], names=["key", "n", "n_target"])

    return (docs.select("text", "is_target").mapInArrow(count, "key long, n long, n_target long")
            .groupBy("key").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")))


@dataclass(frozen=True)
class Sizes:
    """What both models share: words in the target documents, in all, and distinct ones."""

    target: int
    corpus: int
    distinct: int

    def gains(self, keys: np.ndarray, n: np.ndarray, n_target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What an entry takes off the loss in each model, against one that never occurs."""
        found = []
        for count in (n_target, n * (self.target / self.corpus)):
            # a word also stands before others, whose shares it divides
            word = np.log1p(count) - np.log1p(count / (PAIR_SMOOTHING * self.distinct))
            found.append(np.where(keys & _WORD, word, np.log1p(count / PAIR_SMOOTHING)) / 2)
        return found[0], found[1]

    @property
    def unseen(self) -> float:
        """Loss of a word that never occurs after one that never occurs."""
        return float(np.log(self.target + self.distinct) + np.log(self.distinct)) / 2 if self.distinct else 0.0


def _frequent(docs: DataFrame, share: float) -> tuple[Sizes, tuple[np.ndarray, ...]]:
    """The sizes, and the sorted keys of frequent entries with their gains."""
    # a pair with this share of all has at least half of it in some task's sums, and half its occurrences in such sums
    words = stored(_counted(docs, lambda keys, n: (keys & _WORD).astype(bool) | (n >= share / 2 * n.sum() / 2)))
    is_word = F.col("key").bitwiseAND(_WORD) == _WORD
    total = words.where(is_word).agg(F.sum("n_target").alias("target"), F.sum("n").alias("corpus"), F.count("*").alias("distinct")).first()
    if not total["distinct"]:
        return Sizes(0, 0, 0), (np.empty(0, np.int64), np.empty(0), np.empty(0))
    sizes = Sizes(**total.asDict())
    pairs = np.sort(words.where(~is_word & (F.col("n") >= share / 2 * sizes.corpus)).select("key").toArrow().column("key").to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(pairs)
    tables = [words.where(is_word & (F.col("n") >= share * sizes.corpus)),
              *([_counted(docs, lambda keys, n: n > 0, shared)] if len(pairs) else [])]
    keys, n, n_target = (np.concatenate(c) for c in zip(*([t.column(c).to_numpy() for c in ("key", "n", "n_target")]
                                                         for t in (table.toArrow() for table in tables))))
    order = np.argsort(keys)
    return sizes, tuple(x[order] for x in (keys, *sizes.gains(keys, n, n_target)))


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by key, cut so that all rows of a key come together."""
    held = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            keys = rows.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield rows.slice(0, cut)
            held = rows.slice(cut)
    if held is not None:
        yield held


def _gains(batches: Iterator[pa.RecordBatch], sizes: Sizes) -> Iterator[pa.RecordBatch]:
    """What each occurrence adds to its document, from rows sorted by key.

    Spark sums them up: sums per document in here would save much on few documents and ever less on more.
    """
    for rows in _whole_keys(batches):
        keys = rows.column("key").to_numpy()
        starts = _run_starts(keys)
        n = np.diff(np.append(starts, len(keys)))
        gains = sizes.gains(keys[starts], n, np.add.reduceat(rows.column("is_target").to_numpy().astype(np.int64), starts))
        yield pa.RecordBatch.from_arrays([rows.column("row").combine_chunks(), *(pa.array(np.repeat(g, n)) for g in gains)],
                                         names=["row", "target", "corpus"])


def score_documents(docs: DataFrame, target: DataFrame, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """Score each document by its mean loss per word in the model of the target documents and in that of all.

    Takes doc_id and text, read from stored files, and the doc_id of the target documents; returns doc_id, n_words,
    target_loss, corpus_loss (nats per word) and difference (target less corpus: the lower, the more the text is like the
    target). Case of A-Z does not count. A document without words (null and empty texts too) has null losses, an empty table gives no
    rows, repeated and missing ids keep a row each, and further columns are ignored. ``frequent_share`` only decides which
    entries are sent to every executor, never a result.
    """
    target = stored(target.select("doc_id", F.lit(True).alias("is_target")).distinct())
    # few ids go to every executor, and the texts stay where they are
    target = F.broadcast(target) if target.count() <= MOST_SENT else target
    docs = numbered(docs.select("doc_id", "text")).join(target, "doc_id", "left")
    sizes, frequent = _frequent(docs, frequent_share)
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def spread(batches: Iterator[pa.RecordBatch], part: int) -> Iterator[pa.RecordBatch]:
        """Where the other entries in one range of keys occur."""
        find = _finder(shared.value[0])
        for batch in text_slices(batches, "text"):
            keys, owner, _ = _entries(as_bytes(batch.column("text")))
            rare = (keys.view(np.uint64) >> np.uint64(40)) % np.uint64(RANGES) == part
            rare[find(keys)[0]] = False
            owner = owner[rare]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[rare]), pa.array(batch.column("row").to_numpy()[owner]), pa.array(_is_target(batch)[owner])],
                names=["key", "row", "is_target"])

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's number of words and what its frequent entries add."""
        find = _finder(shared.value[0])
        for batch in text_slices(batches, "text"):
            keys, owner, words = _entries(as_bytes(batch.column("text")))
            often, at = find(keys)
            gains = [np.bincount(owner[often], g[at], len(words)).astype(float) for g in shared.value[1:]]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(words), *map(pa.array, gains)],
                                             names=["row", "doc_id", "n_words", "target", "corpus"])

    sums = None
    for part in range(RANGES if sizes.distinct else 0):
        entries = docs.mapInArrow(lambda b, part=part: spread(b, part), "key long, row long, is_target boolean")
        some = stored(entries.repartition("key").sortWithinPartitions("key")
                      .mapInArrow(lambda b: _gains(b, sizes), "row long, target double, corpus double")
                      .groupBy("row").agg(F.sum("target").alias("more_target"), F.sum("corpus").alias("more_corpus")))
        sums = some if sums is None else sums.unionByName(some)
    found = docs.mapInArrow(known, f"row long, doc_id {dict(docs.dtypes)['doc_id']}, n_words long, target double, corpus double")
    if sums is None:
        found = found.withColumns({"more_target": F.lit(0.0), "more_corpus": F.lit(0.0)})
    else:
        found = found.join(sums.groupBy("row").agg(F.sum("more_target").alias("more_target"), F.sum("more_corpus").alias("more_corpus")), "row", "left")

    def loss(model: str):
        gained = F.col(model) + F.coalesce(F.col(f"more_{model}"), F.lit(0.0))
        return F.when(F.col("n_words") > 0, sizes.unseen - gained / F.col("n_words")).alias(f"{model}_loss")

    return (found.select("doc_id", "n_words", loss("target"), loss("corpus"))
            .withColumn("difference", F.col("target_loss") - F.col("corpus_loss")))
