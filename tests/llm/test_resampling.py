"""Importance resampling against a version that goes word by word."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from parcelpulse.llm.batches import stored
from parcelpulse.llm.resampling import BUCKETS, resample

from .rows import documents, sentence

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [zlib.crc32(f.encode()) % BUCKETS for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(rows: list[tuple], target: list[str | None], percent: int = 25) -> list[tuple]:
    own, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in ([t for _, t in rows], target))
    own_all, wanted_all = own.total() + BUCKETS, wanted.total() + BUCKETS
    found = []
    for doc_id, text in rows:
        words, buckets = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * own_all / ((own[b] + 1) * wanted_all))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        found.append((doc_id, words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in found if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(able[:len(able) * percent // 100])}
    return [(*r, ranks.get(r[0])) for r in found]


def test_equals_word_by_word(spark):
    rng = random.Random(3)
    texts = [sentence(rng, rng.randrange(0, 60)) for _ in range(150)]
    texts += [None, "", "İx ÀÉ Don't-STOP 12a\x00b", "word " * 30, "w" * 70 + " " + "é" * 40 + " tail", texts[0], " ".join(["same"] * 20),
              sentence(rng, 450_000)]  # over one slice
    target = [sentence(rng, 30) for _ in range(10)] + [None, "Don't stop 12a"]
    ids = rng.sample(range(1000), len(texts))
    rows = list(zip(ids, texts))
    wanted = stored(spark.createDataFrame([(t,) for t in target], "text string"))
    found = resample(documents(spark, texts, ids), wanted).collect()
    assert sorted(map(tuple, found)) == sorted(expected(rows, target), key=lambda r: r[0])
    assert sum(r.rank is not None for r in found) > 20


def test_equal_and_missing_ids_are_drawn_one_by_one(spark):
    text = "one of twenty words or more " * 5
    docs = documents(spark, [text] * 8, [4, 4, None, None, 4, None, 4, None])
    found = resample(docs, docs, percent=50).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3, 4]
    assert resample(docs.where("false"), docs).isEmpty()
    assert resample(docs, docs.where("false"), percent=100).where("rank is not null").count() == 8
