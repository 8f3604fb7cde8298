"""Repeat removal against counting every window of the length."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from parcelpulse.llm.suffix_dedup import remove_repeats

from .rows import documents, sentence


def by_counting(texts: list[str | None], length: int) -> dict[int, tuple[bytes, int]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    found = {}
    for k, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        found[k] = bytes(b for b, g in zip(d, gone) if not g), runs
    return found


@pytest.mark.parametrize("max_group", [20_000, 3])
def test_equals_counting_all_windows(spark, max_group):
    rng = random.Random(5)
    shared = [sentence(rng, 60) for _ in range(4)]
    texts: list[str | None] = [None, "", "short", "ab" * 700, "x" * 399, "y" * 400, "z" * 401, "ß" * 500, sentence(rng, 2000)]
    texts += [sentence(rng, rng.randint(0, 90)) + rng.choice(shared)[rng.randint(0, 90):] + sentence(rng, rng.randint(0, 90)) for _ in range(40)]
    texts += [texts[8][1000:3000] + "!" + texts[8][1500:2500], texts[12], texts[12], "abc" * 150 + "q" + "abc" * 150]
    expected = by_counting(texts, 400)
    found = {r.doc_id: r for r in remove_repeats(documents(spark, texts), max_group=max_group).collect()}
    assert {k: (bytes(r.kept), len(r.spans)) for k, r in found.items()} == expected
    assert all(r.n_bytes == len((texts[k] or "").encode()) for k, r in found.items())


def test_random_bytes_of_few_letters(spark):
    rng = random.Random(7)
    base = "".join(rng.choices("ab", k=3000))
    texts = [base[rng.randint(0, 1500):][:rng.randint(200, 1400)] + rng.choice(["", "b", "ab" * 150]) for _ in range(30)]
    found = {r.doc_id: bytes(r.kept) for r in remove_repeats(documents(spark, texts), length=200).collect()}
    assert found == {k: v[0] for k, v in by_counting(texts, 200).items()}


def test_repeated_ids_keep_a_row_each_and_no_rows_give_none(spark):
    rows = remove_repeats(documents(spark, ["a", "b", "c"], [1, 1, None])).collect()
    assert sorted(bytes(r.kept) for r in rows) == [b"a", b"b", b"c"]
    assert remove_repeats(documents(spark, [])).collect() == []
