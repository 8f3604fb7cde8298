"""Near duplicates and components against comparing all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from parcelpulse.llm.components import components
from parcelpulse.llm.minhash_dedup import SLOTS, _by_rare_shingles, _pairs_by_rare_shingles, near_duplicates, parity_bits, rarest_shingles

from .rows import WORDS, documents, sentence


def shingles(text: str | None) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def roots(nodes: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n", "one", "ONE", "one two", "one\ttwo ", "É a b c d", "é a b c d"]
    for _ in range(12):
        words = sentence(rng, rng.randint(20, 120)).split()
        for _ in range(rng.randint(1, 9)):
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts.append(rng.choice([" ", "\n"]).join(words))
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0]
    expected = roots(list(range(len(texts))), links)
    found = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert {k: r.n_shingles for k, r in found.items()} == {k: len(s) for k, s in enumerate(sets)}
    assert {k: r.component_id for k, r in found.items()} == expected
    assert all(r.kept == (r.component_id == k) for k, r in found.items())


def test_texts_around_a_common_passage(spark):
    rng = random.Random(5)
    passage, texts = sentence(rng, 90), []
    for k in range(80):
        texts.append(f"{passage} {sentence(rng, 25 + k % 20)}")
        if k % 8 == 0:
            texts.append(texts[-1] + " tail")
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == roots(list(range(len(texts))), links)


def test_parity_bits_never_differ_more_than_the_sets():
    rng = np.random.default_rng(2)
    for size in (1, 40, 900, 9000):
        pool = rng.integers(0, 2**64, 2 * size, dtype=np.uint64)
        one, other = (np.unique(rng.choice(pool, size)) for _ in range(2))
        bits = np.bitwise_count(parity_bits(one) ^ parity_bits(other)).sum()
        assert bits <= len(np.setxor1d(one, other))
        assert not (parity_bits(one) ^ parity_bits(one)).any()


def test_similar_sets_share_a_rare_shingle():
    rng = np.random.default_rng(4)
    counts = rng.integers(0, 9, SLOTS)
    for size in (1, 2, 3, 4, 7, 8, 100, 333):
        for _ in range(50):
            pool = rng.integers(0, 2**64, size + size // 3, dtype=np.uint64)
            one, other = np.unique(pool[:size]), np.unique(pool[len(pool) - size:])
            if 100 * len(np.intersect1d(one, other)) >= 75 * len(np.union1d(one, other)):
                assert np.intersect1d(rarest_shingles(one, counts, 75), rarest_shingles(other, counts, 75)).size


def test_a_common_passage_gives_no_pairs():
    rng = np.random.default_rng(6)
    passage = rng.integers(0, 2**64, 70, dtype=np.uint64)
    sets = [np.unique(np.concatenate([passage, rng.integers(0, 2**64, 30, dtype=np.uint64)])) for _ in range(500)]
    counts = np.bincount((np.concatenate(sets) >> np.uint64(44)).astype(np.int64), minlength=SLOTS)
    rare = np.concatenate([rarest_shingles(s, counts, 75) for s in sets])
    assert len(rare) == 500 * 26 == len(np.unique(rare))


def test_split_buckets_can_still_rule_out_pairs_by_parity(spark):
    texts = documents(spark, ["a b c d e"] * 2).select(F.col("doc_id").alias("id"), "text")
    members = texts.select("id", F.lit(1).alias("size"), F.array(F.col("id").cast("long")).alias("parity"), F.col("id").alias("root"))
    assert sorted((r.id, r.parity) for r in _by_rare_shingles(members, texts, 75).collect()) == [(0, [0]), (1, [1])]


def pairs_and_buckets(spark, texts):
    """Pairs of ids as they leave the buckets, and those that share a bucket at all, each with their number of buckets."""
    rows = documents(spark, texts).select(F.col("doc_id").alias("id"), "text")
    members = _by_rare_shingles(rows.select("id", F.lit(1).alias("size"), F.array(F.lit(0)).alias("parity"), F.col("id").alias("root")), rows, 75)
    met = [tuple(sorted((r.id, r.other))) for r in _pairs_by_rare_shingles(members).select("id", F.col("hub.id").alias("other")).collect()]
    buckets = {}
    for r in members.collect():
        buckets.setdefault(r.key, []).append(r.id)
    return met, Counter(pair for ids in buckets.values() for pair in combinations(sorted(ids), 2))


def test_texts_with_a_common_passage_meet_once(spark):
    rng = random.Random(8)
    passage = sentence(rng, 90)
    met, shared = pairs_and_buckets(spark, [f"{passage} {sentence(rng, 10)}" for _ in range(40)])
    assert sorted(met) == list(combinations(range(40), 2))
    assert min(shared.values()) > 5


def test_no_two_texts_with_a_common_rare_shingle_are_missed(spark):
    rng = random.Random(9)
    parts = [sentence(rng, 12) for _ in range(25)]
    met, shared = pairs_and_buckets(spark, [" ".join(rng.sample(parts, rng.randint(1, 8))) for _ in range(120)])
    assert set(met) == set(shared)
    assert len(met) < shared.total()


def test_missing_ids_are_kept_and_no_rows_give_none(spark):
    rows = near_duplicates(documents(spark, ["a b", "a b", "c"], [4, None, None])).collect()
    assert len(rows) == 3
    assert near_duplicates(documents(spark, [])).collect() == []


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 140)] + [(rng.randint(200, 300), rng.randint(200, 300)) for _ in range(70)]
    nodes = sorted({n for link in links for n in link})
    expected = {n: r for n, r in roots(nodes, links).items() if n != r}
    found = components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.root for r in found if r.node != r.root} == expected
