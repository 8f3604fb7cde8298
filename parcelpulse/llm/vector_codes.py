"""Compress vectors to a byte per part: each part becomes the number of its nearest codebook entry.

The entries are found by k-means, which asks for the nearest entry of every part again and again. Each task
therefore first arranges its parts in metric trees, one per position in the vector: balls around a
centre that know the sum and the number of the parts in them. Trees are built from the middle
out. Anchors spread over the parts and take those nearest to them; the anchors' balls are then merged upwards, two
at a time, and large ones divided again. Going down a tree, every ball inherits the entries that may own any of
its parts, and strikes off those that a nearer entry beats all over the ball. When one is left it owns the ball, whose
sum and number count without a look at its parts.

Parts and entries are whole numbers, and distances are compared exactly wherever more than one entry is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpulse.llm.batches import stored

#: Steps per unit that components are rounded down to.
STEPS = 256
#: Vectors whose parts share trees.
BLOCK = 5000
#: Balls with more parts are divided, unless these are all equal.
LEAF = 400


@dataclass
class BallTree:
    """Balls listed from the root down; a ball's parts stand side by side in the tree's order."""

    order: np.ndarray   #: places of the parts in their block
    parent: np.ndarray  #: the ball above, -1 for the root
    start: np.ndarray
    stop: np.ndarray
    leaf: np.ndarray
    radius: np.ndarray
    sums: np.ndarray    #: sum of the parts in each ball

    @property
    def centre(self) -> np.ndarray:
        return self.sums / (self.stop - self.start)[:, None]


def _anchors(parts: np.ndarray) -> list[np.ndarray]:
    """Divide the parts among about the square root of their number of anchors, each part to its nearest."""
    def distances(some: np.ndarray, anchor: int) -> np.ndarray:
        return np.sqrt(((some - parts[anchor]) ** 2).sum(1))

    owner, away = np.zeros(len(parts), np.int64), distances(parts, 0)
    anchors = [0]
    while len(anchors) < len(parts) ** 0.5:
        far = int(away.argmax())
        if not away[far]:
            break
        between = distances(parts[anchors], far)
        # a part can only be nearer to the new anchor if it is over half the way to it from its own
        open_ = np.flatnonzero(away > between[owner] / 2)
        new = distances(parts[open_], far)
        nearer = new < away[open_]
        owner[open_[nearer]], away[open_[nearer]] = len(anchors), new[nearer]
        anchors.append(far)
    order = np.argsort(owner, kind="stable")
    groups = np.split(order, np.searchsorted(owner[order], np.arange(1, len(anchors))))
    return [g for g in groups if len(g)]


def _merged(parts: np.ndarray, groups: list[np.ndarray]) -> list:
    """Join the two balls that fit into the smallest common one, until one is left: nested pairs of groups."""
    centres = np.array([parts[g].mean(0) for g in groups])
    radii = np.array([np.sqrt(((parts[g] - c) ** 2).sum(1).max()) for g, c in zip(groups, centres)])
    sizes, trees = np.array([len(g) for g in groups], float), list(groups)
    apart = np.sqrt(((centres[:, None] - centres) ** 2).sum(2)) + radii[:, None] + radii
    np.fill_diagonal(apart, np.inf)
    for _ in range(len(groups) - 1):
        a, b = divmod(int(apart.argmin()), len(groups))
        centre = (sizes[a] * centres[a] + sizes[b] * centres[b]) / (sizes[a] + sizes[b])
        radii[a] = max(np.sqrt(((centre - centres[k]) ** 2).sum()) + radii[k] for k in (a, b))
        centres[a], sizes[a], trees[a] = centre, sizes[a] + sizes[b], [trees[a], trees[b]]
        line = np.sqrt(((centres - centre) ** 2).sum(1)) + radii + radii[a]
        line[np.isinf(apart[a])] = np.inf
        apart[a], apart[:, a] = line, line
        apart[b], apart[:, b] = np.inf, np.inf
        last = a
    return trees[last] if len(groups) > 1 else trees[0]


def build_tree(parts: np.ndarray) -> BallTree:
    """Arrange parts, given as rows of whole numbers, in a tree of balls."""
    order: list[np.ndarray] = []
    balls: list[list[int]] = []  # parent, start, stop, leaf
    placed = 0
    todo = [(np.arange(len(parts)), -1)]
    while todo:
        tree, parent = todo.pop()
        here = len(balls)
        if isinstance(tree, np.ndarray):
            divided = _anchors(parts[tree]) if len(tree) > LEAF else []
            if len(divided) < 2:
                balls.append([parent, placed, placed + len(tree), 1])
                order.append(tree)
                placed += len(tree)
                continue
            tree = _renamed(_merged(parts[tree], divided), tree)
        balls.append([parent, placed, -1, 0])
        todo += [(tree[1], here), (tree[0], here)]
    parent, start, stop, leaf = np.array(balls).T
    for k in range(len(balls) - 1, 0, -1):  # balls below come later, and the last one ends where the ball above does
        stop[parent[k]] = max(stop[parent[k]], stop[k])
    places = np.concatenate(order)
    sorted_parts = parts[places]
    before = np.concatenate([np.zeros((1, parts.shape[1]), np.int64), np.cumsum(sorted_parts, axis=0)])
    sums = before[stop] - before[start]
    centre = sums / (stop - start)[:, None]
    radius = np.array([np.sqrt(((sorted_parts[a:b] - c) ** 2).sum(1).max()) for a, b, c in zip(start, stop, centre)])
    return BallTree(places, parent, start, stop, leaf.astype(bool), radius, sums)


def _renamed(tree: list | np.ndarray, places: np.ndarray) -> list | np.ndarray:
    """The same nested groups, with places of the parts in the whole block."""
    return places[tree] if isinstance(tree, np.ndarray) else [_renamed(t, places) for t in tree]


def owners(tree: BallTree, parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each part (ties to the first), and per entry the sum and number of its parts."""
    found = np.empty(len(parts), np.int64)
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    centre = tree.centre
    apart = np.sqrt(((entries[:, None] - entries) ** 2).sum(2).astype(float))
    candidates: list[np.ndarray | None] = [None] * len(centre)
    for ball, above in enumerate(tree.parent.tolist()):
        left = np.arange(len(entries)) if above < 0 else candidates[above]
        if left is None:  # a ball above has its owner
            continue
        away = ((entries[left] - centre[ball]) ** 2).sum(1)
        best = int(away.argmin())
        # the ball ends before the plane halfway between the two entries; the margin covers rounding
        reach = 2 * tree.radius[ball] * apart[left[best], left]
        left = left[away - away[best] <= reach + 1e-9 * (away + reach) + 1e-6]
        here = tree.order[tree.start[ball]:tree.stop[ball]]
        if len(left) == 1:
            found[here] = left[0]
            sums[left[0]] += tree.sums[ball]
            counts[left[0]] += len(here)
        elif tree.leaf[ball]:
            own = parts[here]
            nearest = left[((own[:, None] - entries[left]) ** 2).sum(2).argmin(1)]
            found[here] = nearest
            np.add.at(sums, nearest, own)
            counts += np.bincount(nearest, minlength=len(entries))
        else:
            candidates[ball] = left
    return found, sums, counts


_TREE = {"order": pa.int32(), "parent": pa.int32(), "start": pa.int32(), "stop": pa.int32(), "leaf": pa.bool_(),
         "radius": pa.float64(), "sums": pa.int64()}

_SQL = {pa.int32(): "int", pa.bool_(): "boolean", pa.float64(): "double", pa.int64(): "long"}


def _arrange(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors, with their parts rounded down to whole steps and a tree per position."""
    kind = pa.list_(pa.struct([(name, pa.list_(of)) for name, of in _TREE.items()]))
    for batch in batches:
        for block in (batch.slice(k, BLOCK) for k in range(0, batch.num_rows, BLOCK)):
            rows = np.floor(STEPS * block.column("embedding").flatten().to_numpy()).astype(np.int64).reshape(block.num_rows, -1)
            trees = [asdict(build_tree(part)) for part in np.split(rows, parts, axis=1)]
            for tree in trees:
                tree["sums"] = tree["sums"].ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)
                 for column in (block.column("vec_id"), block.column("label"), pa.array(rows.ravel()))]
                + [pa.array([trees], kind)], names=["vec_ids", "labels", "steps", "trees"])


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, list[tuple[BallTree, np.ndarray]]]]:
    """Each stored block with its trees and the parts they hold."""
    for batch in batches:
        for row in (batch.slice(k, 1) for k in range(batch.num_rows)):
            steps = row.column("steps").flatten().to_numpy().reshape(len(row.column("vec_ids").flatten()), parts, -1)
            trees = row.column("trees").flatten()
            fields = [trees.field(name) for name in _TREE]
            yield row, [(_tree(fields, k, steps.shape[2]), steps[:, k]) for k in range(parts)]


def _tree(fields: list[pa.ListArray], k: int, width: int) -> BallTree:
    *rest, sums = (field[k].values.to_numpy(zero_copy_only=False) for field in fields)
    return BallTree(*rest, sums.reshape(-1, width))


def _moved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the floored mean of the parts it owns; an entry without parts stays."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(codebooks), np.zeros((parts, entries), np.int64)
        for _, trees in _blocks(batches, parts):
            for k, (tree, rows) in enumerate(trees):
                _, some, n = owners(tree, rows, codebooks[k])
                sums[k] += some
                counts[k] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(parts * entries)), pa.array(counts.ravel()), *(pa.array(sums[:, :, c].ravel()) for c in range(width))],
            names=["cell", "n", *(f"s{c}" for c in range(width))])

    sums = [f"s{c}" for c in range(width)]
    totals = (blocks.mapInArrow(add_up, ", ".join(f"{c} long" for c in ["cell", "n", *sums]))
              .groupBy("cell").agg(*(F.sum(c).alias(c) for c in ["n", *sums])).where("n > 0"))
    moved = codebooks.reshape(-1, width).copy()
    for row in totals.collect():  # one row per entry
        moved[row["cell"]] = [row[c] // row["n"] for c in sums]
    return moved.reshape(codebooks.shape)


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Code each vector by the nearest codebook entry of each of its ``parts`` equal parts.

    Takes vec_id, embedding and label. Returns the coded vectors (vec_id, label, code: two hex digits per part, and
    error: squared distance to the entries in steps of 1/256) and the codebooks, an array of parts, entries and
    components. The first codebooks are the parts of the vectors with the smallest ids; fewer vectors make fewer
    entries. Vectors that are null or hold null or non-finite components are left out. All others must have one length,
    a multiple of ``parts``, and components below 2**20 in size. Repeated rows are coded one by one, ties go to the first
    entry, an empty table gives no rows, and further columns are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label").where(finite)
    least, most = kept.agg(F.min(F.size("embedding")), F.max(F.size("embedding"))).first()
    if least != most or (least or 0) % parts:
        raise ValueError(f"vectors need one length, a multiple of {parts}; found {least} to {most}")
    kinds = dict(kept.dtypes)
    if not least:
        none = kept.where("false").select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return none, np.empty((parts, 0, 0), np.int64)
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").collect()
    codebooks = np.floor(STEPS * np.array([r["embedding"] for r in first])).astype(np.int64)
    codebooks = np.ascontiguousarray(codebooks.reshape(len(first), parts, -1).swapaxes(0, 1))

    sizes = ", ".join(f"{name}: array<{_SQL[of]}>" for name, of in _TREE.items())
    blocks = stored(kept.mapInArrow(lambda b: _arrange(b, parts),
                                    f"vec_ids array<{kinds['vec_id']}>, labels array<{kinds['label']}>, steps array<long>, trees array<struct<{sizes}>>"))
    for _ in range(rounds):
        codebooks = _moved(blocks, codebooks)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, trees in _blocks(batches, parts):
            codes = np.stack([owners(tree, rows, codebooks[k])[0] for k, (tree, rows) in enumerate(trees)], axis=1)
            errors = sum(((rows - codebooks[k][codes[:, k]]) ** 2).sum(1) for k, (_, rows) in enumerate(trees))
            text = codes.astype(np.uint8).tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [row.column("vec_ids").flatten(), row.column("labels").flatten(),
                 pa.array([text[k:k + 2 * parts] for k in range(0, len(text), 2 * parts)]), pa.array(errors)],
                names=["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(code, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"), codebooks
