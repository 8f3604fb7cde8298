"""Near-duplicate documents by one-permutation MinHash, with links confirmed on full shingle sets.

One hash orders all shingles. It is cut into bins, and a document's signature is the least hash in
each bin; an empty bin borrows from a bin that a fixed random sequence of its own picks (optimal
densification). Bands of the signature put documents into buckets. A bucket does not emit its
pairs: its members are compared with a hub, as a star. Confirmed links join documents into
components, and only buckets that still hold several components get 16 further hubs.
Texts that share a common passage meet in such buckets though most differ too much. Those still open then are
put into new buckets by their rarest shingles: two similar sets share one of these, while the passage, being
frequent, is seldom among them. There every member is compared with all members outside its own component, but only
where their common shingles begin: texts that share many in a row don't meet again in each one's bucket.
Parity bits of the sets, compared inside the join, bound how much two sets differ and keep most pairs from leaving it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelpulse.llm.batches import as_bytes, mixed, shingle_hashes, stored, text_slices, word_hashes
from parcelpulse.llm.components import components

#: Words in a shingle.
WIDTH = 5
#: 32 bands of 4 bins: two sets at the threshold of 0.75 share a band but for 5 cases in a million.
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
_BIN_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
#: 64-bit words of parity bits per set.
PARITY_WORDS = 8
_PARITY_SHIFT = np.uint64(64 - (64 * PARITY_WORDS).bit_length() + 1)
#: Slots that shingles are counted in to tell rare ones from frequent ones.
SLOTS = 2**20
_SLOT_SHIFT = np.uint64(64 - SLOTS.bit_length() + 1)
#: Per bin, the order in which it looks for a filled bin to borrow from.
_DONORS = np.array([np.random.default_rng([7, b]).permutation(BINS) for b in range(BINS)])


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, first = word_hashes(texts)
    for a, b in zip(first[:-1], first[1:]):
        yield np.unique(shingle_hashes(words[a:b], WIDTH))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Bucket keys of a sorted set of shingle hashes with one member at least."""
    bins = (shingles >> _BIN_SHIFT).astype(np.int64)
    filled, place = np.unique(bins, return_index=True)
    signature = np.zeros(BINS, dtype=np.uint64)
    signature[filled] = shingles[place]
    if len(filled) < BINS:
        full = np.zeros(BINS, dtype=bool)
        full[filled] = True
        empty = np.flatnonzero(~full)
        signature[empty] = signature[_DONORS[empty, full[_DONORS[empty]].argmax(axis=1)]]
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in signature.reshape(BANDS, ROWS).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Whether each slot of the hash range holds an odd number of shingles.

    A shingle in one of two sets flips one bit, so the sets differ in as many shingles as bits, or more.
    """
    odd = np.bincount((shingles >> _PARITY_SHIFT).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        sizes, digests, keys, parity = [], [], [], []
        for shingles in shingle_sets(as_bytes(batch.column("text"))):
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            keys.append(band_keys(shingles) if len(shingles) else None)
            parity.append(parity_bits(shingles) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(keys, pa.list_(pa.int64())), pa.array(parity, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "digest", "bands", "parity"])


def rarest_shingles(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """So many of a set's rarest shingles that any set similar enough has one of them among its own rarest.

    Similar sets have ``percent`` of either in common, so they can't miss each other in one more than the rest. This
    holds for any order that is the same for all sets; hashes break ties.
    """
    order = np.lexsort((shingles, counts[(shingles >> _SLOT_SHIFT).astype(np.int64)]))
    return shingles[order[:len(shingles) + percent * len(shingles) // -100 + 1]]


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SLOTS, dtype=np.int64)
    for batch in text_slices(batches, "text"):
        for shingles in shingle_sets(as_bytes(batch.column("text"))):
            np.add.at(counts, (shingles >> _SLOT_SHIFT).astype(np.int64), 1)
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], names=["slot", "n"])


def _by_rare_shingles(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The same members in buckets of their rarest shingles. One number per slot goes through the driver.

    ``before`` is the next rarer of a member's buckets with several members, and ``usual`` tells whether most members of the bucket
    that have one have the same.
    """
    members = members.select("id", "size", "parity", "root").distinct()
    texts = texts.join(members, "id", "left_semi")
    found = texts.mapInArrow(_count_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, dtype=np.int64)
    counts[found.column("slot").to_numpy()] = found.column("n").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            keys = [rarest_shingles(s, shared.value, percent).view(np.int64) for s in shingle_sets(as_bytes(batch.column("text")))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(keys, pa.list_(pa.int64()))], names=["id", "keys"])

    buckets = stored(texts.mapInArrow(rarest, f"id {dict(texts.dtypes)['id']}, keys array<long>").select("id", F.posexplode("keys").alias("place", "key")))
    several = buckets.groupBy("key").count().where("count > 1").select("key")
    shared = stored(buckets.join(several, "key")
                    .select("id", "key", F.lag("key").over(Window.partitionBy("id").orderBy("place")).alias("before")))
    most = shared.groupBy("key").agg(F.mode("before", True).alias("most"))
    return stored(shared.join(most, "key").join(members, "id")
                  .select("id", "key", "size", "parity", "root", "before", F.coalesce(F.col("before") == F.col("most"), F.lit(False)).alias("usual")))


def _pairs_by_rare_shingles(members: DataFrame) -> DataFrame:
    """Each pair of members (as a row and its ``hub``) in the buckets where a run of common ones begins.

    Two members with the same bucket before this one meet there already. So one of a pair is not among the usual ones.
    """
    hubs = members.where("not usual").select("key", F.struct(*members.drop("key").columns).alias("hub"))
    return members.join(hubs, "key").where("(usual or id > hub.id) and coalesce(before <> hub.before, true)")


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough; rows come sorted by hub."""
    hub, own = None, np.empty(0, np.uint64)
    for batch in text_slices(batches, "text"):
        good = []
        for other, shingles in zip(as_bytes(batch.column("hub_text")), shingle_sets(as_bytes(batch.column("text")))):
            if other != hub:
                hub, own = other, next(shingle_sets([other]))
            both = len(np.intersect1d(own, shingles, assume_unique=True))
            good.append(100 * both >= percent * (len(own) + len(shingles) - both))
        yield batch.select(["id", "hub"]).filter(pa.array(good))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by ``percent`` of their union or more.

    Takes doc_id and text, read from stored files; returns doc_id, n_shingles, component_id (the
    smallest id that links reach, its own included) and kept (whether that is its own). Case of A-Z
    does not count. A text of one to four words is one shingle. Documents without words (null and
    empty texts too) link with nothing; an empty table gives no rows. Rows that repeat an id count as
    one document; a row without an id is kept and has no component id. Further columns are ignored.
    """
    id_type = dict(docs.dtypes)["doc_id"]
    docs = docs.select("doc_id", "text")
    signed = stored(docs.mapInArrow(_sign, f"doc_id {id_type}, n_shingles long, digest binary, bands array<long>, parity array<long>"))
    # documents with equal sets count once from here on
    classes = (signed.where("digest is not null").groupBy("digest")
               .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"), F.first("parity").alias("parity"))
               .where("id is not null"))
    buckets = stored(classes.select("id", "size", F.explode("bands").alias("key")))
    shared = buckets.groupBy("key").count().where("count > 1").select("key")
    members = stored(buckets.join(shared, "key").select("id", "key", "size", F.col("id").alias("root")))
    texts = stored(docs.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id")
                   .select(F.col("doc_id").alias("id"), "text"))
    roots = None
    for hubs in (1, 16, None):
        if members.isEmpty():
            break
        if hubs:
            part = F.pmod(F.xxhash64("id"), F.lit(hubs))
            stars = members.groupBy("key", part.alias("part")).agg(F.min(F.struct(*members.drop("key").columns)).alias("hub")).select("key", "hub")
            pairs = members.join(stars, "key")
        else:
            pairs = _pairs_by_rare_shingles(_by_rare_shingles(members, texts, percent))
        # sets of too different sizes cannot be similar enough
        pairs = pairs.where("root <> hub.root").where(100 * F.least("size", "hub.size") >= percent * F.greatest("size", "hub.size"))
        if "parity" in members.columns:  # and neither can sets that differ in too many shingles
            apart = sum(F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("hub.parity")[k])) for k in range(PARITY_WORDS))
            pairs = pairs.where((100 + percent) * apart <= (100 - percent) * (F.col("size") + F.col("hub.size")))
        pairs = pairs.select(F.greatest("id", "hub.id").alias("id"), F.least("id", "hub.id").alias("hub")).distinct()
        found = stored(pairs.join(texts, "id").join(texts.select(F.col("id").alias("hub"), F.col("text").alias("hub_text")), "hub")
                       .mapInArrow(lambda b: _confirm(b, percent), f"id {id_type}, hub {id_type}"))
        if not found.isEmpty():
            known = [] if roots is None else [roots.select(F.col("node").alias("id"), F.col("root").alias("hub"))]
            roots = components(reduce(DataFrame.unionByName, known, found), "id", "hub")
        if not hubs:
            break
        rest = members.join(stars.select("key", F.col("hub.id").alias("id")), ["key", "id"], "left_anti")
        if roots is not None:
            rest = (rest.drop("root").join(roots.withColumnRenamed("node", "id"), "id", "left")
                    .withColumn("root", F.coalesce("root", "id")))
        open_keys = rest.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("key")
        rest = rest.join(open_keys, "key")
        # few buckets stay open after the first round, so only their members carry parity bits
        members = stored(rest if "parity" in rest.columns else rest.join(classes.select("id", "parity"), "id"))
    owners = classes.select("digest", "id")
    if roots is not None:
        owners = (owners.join(roots.withColumnRenamed("node", "id"), "id", "left")
                  .select("digest", F.coalesce("root", "id").alias("id")))
    return (signed.join(owners, "digest", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
