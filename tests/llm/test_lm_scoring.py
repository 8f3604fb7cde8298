"""Cross-entropy differences against counting by hand, and on held-out labels."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parcelpulse.llm.lm_scoring import PAIR_SMOOTHING, Sizes, _gains, score_documents

from .rows import documents

TEXTS = ["a b a b c", "A b d", "c c c d a b", None, "", "unseen a b", "c d\nc d"]
TARGET = [0, 2]


def expected_losses(text: str) -> list[float]:
    split = [(t or "").lower().split() for t in TEXTS]
    tables = [Counter(), Counter()]
    for k, words in enumerate(split):
        for entry in [*words, *zip(words, [*words[1:], None])]:
            tables[1][entry] += 1
            tables[0][entry] += k in TARGET
    distinct = len({e for e in tables[1] if isinstance(e, str)})
    sizes = [sum(len(w) for k, w in enumerate(split) if k in TARGET), sum(map(len, split))]
    losses = []
    for table, size in zip(tables, sizes):
        n = {e: c * sizes[0] / size for e, c in table.items()}
        words, loss = text.lower().split(), 0.0
        for word, after in zip(words, [*words[1:], None]):
            alone = (n[word] + 1) / (sizes[0] + distinct)
            following = (n[word, after] + PAIR_SMOOTHING) / (n[word] + PAIR_SMOOTHING * distinct)
            loss -= (math.log(alone) + math.log(following)) / 2
        losses.append(loss / len(words))
    return losses


@pytest.mark.parametrize("frequent_share", [0, 0.1, 2])
def test_losses_equal_counting_by_hand(spark, frequent_share):
    """The same losses whether all entries, some or none are sent to every executor."""
    docs = documents(spark, TEXTS)
    found = {r.doc_id: r for r in score_documents(docs, docs.where(F.col("doc_id").isin(TARGET)), frequent_share).collect()}
    for k, text in enumerate(TEXTS):
        if text:
            target, corpus = expected_losses(text)
            assert found[k].target_loss == pytest.approx(target, rel=1e-5)
            assert found[k].corpus_loss == pytest.approx(corpus, rel=1e-5)
            assert found[k].difference == pytest.approx(target - corpus, abs=1e-5)
        else:
            assert (found[k].n_words, found[k].target_loss, found[k].difference) == (0, None, None)


def test_rare_words_count_however_large_the_corpus_is(spark):
    filler = " ".join(["common words fill most texts"] * 250_000)
    docs = documents(spark, ["rare mark", filler, filler, filler, filler, "rare mark", "other thing", "other thing"])
    found = {r.doc_id: r.difference for r in score_documents(docs, docs.where("doc_id = 0")).collect()}
    assert found[5] < found[6] - 0.5


def test_rows_of_gains_grow_in_proportion_to_the_occurrences():
    """With more documents and as many more words, each document must not meet each task anew."""
    def rows(documents: int) -> int:
        n = 3_000 * documents
        entries = pa.table({"key": np.arange(n) // 3 * 4, "row": np.arange(n) % documents, "is_target": np.arange(n) % 2 == 0})
        return sum(b.num_rows for b in _gains(iter(entries.to_batches(10_000)), Sizes(n // 2, n, n // 3)))

    assert rows(500) == 5 * rows(100)


def test_no_target_and_no_rows(spark):
    docs = documents(spark, ["a b a b"])
    assert all(math.isfinite(r.difference) for r in score_documents(docs, docs.where("false")).collect())
    for texts in ([], [None, "", " \n"]):
        docs = documents(spark, texts)
        none = score_documents(docs, docs).collect()
        assert [r.difference for r in none] == [None] * len(texts)


def test_ranks_held_out_good_documents_before_others(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").select("doc_id", "quality")
    scored = score_documents(docs, labels.where("quality = 1 and doc_id % 2 = 0")).join(labels, "doc_id").where("doc_id % 2 = 1 and difference is not null").collect()
    good, bad = ([r.difference for r in scored if r.quality == q] for q in (1, 0))
    wins = sum(g < b for g in good for b in bad) / (len(good) * len(bad))
    assert wins > 0.85, wins
