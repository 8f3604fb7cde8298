"""Vector codes against k-means that compares every part with every entry."""

from __future__ import annotations

import numpy as np
import pytest

from parcelpulse.llm.batches import stored
from parcelpulse.llm.vector_codes import LEAF, build_tree, compress_vectors, owners


def nearest(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((parts[:, None] - entries) ** 2).sum(2).argmin(1)


@pytest.mark.parametrize("spread", [2, 30, 5000])
def test_tree_finds_the_nearest_entry(spread):
    rng = np.random.default_rng(spread)
    parts = np.concatenate([rng.integers(-spread, spread, (5 * LEAF, 4)), np.full((3 * LEAF, 4), 7), rng.integers(-3, 3, (LEAF, 4)) + 9 * spread])
    tree = build_tree(parts)
    assert sorted(tree.order) == list(range(len(parts))) and tree.leaf.sum() > 5
    for entries in (parts[:64], rng.integers(-spread, spread, (64, 4)), np.repeat(parts[:3], 5, axis=0), parts[:1]):
        found, sums, counts = owners(tree, parts, entries)
        assert (found == nearest(parts, entries)).all()
        assert (counts == np.bincount(found, minlength=len(entries))).all()
        assert all((sums[k] == parts[found == k].sum(0)).all() for k in range(len(entries)))


def expected(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, np.ndarray]:
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    steps = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64).reshape(len(rows), parts, -1)
    books = steps[:entries].swapaxes(0, 1).copy()
    for turn in range(rounds + 1):
        codes = np.stack([nearest(steps[:, k], books[k]) for k in range(parts)], axis=1)
        for k in range(parts if turn < rounds else 0):
            for e in set(codes[:, k].tolist()):
                own = steps[codes[:, k] == e, k]
                books[k][e] = own.sum(0) // len(own)
    error = [sum(((s[k] - books[k][c[k]]) ** 2).sum() for k in range(parts)) for s, c in zip(steps, codes)]
    return {r[0]: (r[2], bytes(c.tolist()).hex(), e) for r, c, e in zip(rows, codes, error)}, books


def test_equals_plain_k_means(spark):
    rng = np.random.default_rng(9)
    vectors = (rng.normal(size=(12, 16))[rng.integers(0, 12, 3000)] + 0.2 * rng.normal(size=(3000, 16))).astype(np.float32)
    vectors[1000:2000] = vectors[5]  # a third of all rows
    rows = [(int(k), v.tolist(), None if k % 5 == 0 else int(k % 3)) for k, v in zip(rng.permutation(3000), vectors)]
    rows += [(-1, None, 1), (-2, [None] + [0.0] * 15, 1), (-3, [float("nan")] * 16, 1), (-4, [float("-inf")] + [0.0] * 15, None)]
    table = stored(spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, code string").repartition(3))
    coded, codebooks = compress_vectors(table, parts=4, entries=20)
    wanted, books = expected(rows, 4, 20, 2)
    assert {r.vec_id: (r.label, r.code, r.error) for r in coded.collect()} == wanted
    assert (codebooks == books).all()


def test_few_and_odd_vectors(spark):
    kind = "vec_id long, embedding array<float>, label int"
    coded, codebooks = compress_vectors(spark.createDataFrame([(1, [0.5] * 16, 1), (1, [0.5] * 16, None)], kind))
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == [(1, "00" * 16, 0)] * 2
    assert codebooks.shape == (16, 2, 1)
    for nothing in ([], [(1, None, None)]):
        assert compress_vectors(spark.createDataFrame(nothing, kind))[0].isEmpty()
    with pytest.raises(ValueError):
        compress_vectors(spark.createDataFrame([(1, [0.5] * 16, 1), (2, [0.5] * 32, 1)], kind))
