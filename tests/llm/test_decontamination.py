"""Benchmark quotes against comparing every window with every item."""

from __future__ import annotations

import random
from collections import Counter

from parcelpulse.llm.batches import stored
from parcelpulse.llm.decontamination import benchmark_leaks

from .rows import WORDS, documents, sentence


def grams(words: list[str]) -> Counter:
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def best(text: str | None, item: str | None) -> float:
    words, own = (text or "").lower().split(), (item or "").lower().split()
    found = [0.0]
    # a text shorter than the item is one window
    for k in range(max(1, len(words) - len(own) + 1) if own and words else 0):
        a, b = grams(words[k:k + len(own)]), grams(own)
        found.append((a & b).total() / (a | b).total())
    return max(found)


def test_equals_comparing_all_windows(spark):
    rng = random.Random(9)
    items: list[str | None] = [None, "", "two words", *(sentence(rng, rng.randint(8, 60)) for _ in range(12))]
    texts: list[str | None] = [None, "", "Two WORDS", "no quote at all"]
    for k in range(60):
        words = (items[3 + k % 12] or "").split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts.append(f"{sentence(rng, rng.randint(0, 30))} {' '.join(words)} {sentence(rng, rng.randint(0, 30))}")
    for item in items[3:]:
        words = (item or "").split()
        texts += [" ".join(words[:-1]), " ".join(words[2:]), " ".join(words[:len(words) * 3 // 4]), " ".join(words[:4])]
    benchmark = stored(spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmark_leaks(documents(spark, texts), benchmark).collect()}
    expected = {(d, i): s for d, t in enumerate(texts) for i, b in enumerate(items) if (s := best(t, b)) >= 0.75}
    assert {k: round(v, 6) for k, v in found.items()} == {k: round(v, 6) for k, v in expected.items()}
    assert len(expected) > 20
    assert sum(d >= 64 for d, _ in expected) > 12


def test_empty_tables(spark):
    benchmark = stored(spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string"))
    assert benchmark_leaks(documents(spark, []), benchmark).collect() == []
    assert benchmark_leaks(documents(spark, ["a b c d e f"]), benchmark.where("false")).collect() == []
