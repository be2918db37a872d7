"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

Fingerprints of similar texts differ in few bits.  A vantage point splits fingerprints
into those within a radius of it and those beyond.  By the triangle inequality, a pair
within ``max_bits`` that the split separates has its far member no more than ``max_bits``
beyond the radius, so copying that thin shell inwards keeps every pair together in some
branch.  Nodes of one level share their vantage point, which makes the upper tree a short
list.  It deals all distinct fingerprints out to shards, and each shard is searched by a
tree of its own.

Only connections matter, so a shard returns a link from each fingerprint to one
representative of its local component and never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.llm.rows import keep_one_row
from gridmeter.operators.graph import connected_components
from gridmeter.session import checkpoint_root

# Fingerprints that a shard should hold, and that a leaf of its tree compares directly.
SHARD_SIZE = 20_000
LEAF_SIZE = 128

# Distinct fingerprints from which radii of the upper tree are taken.
SAMPLE_SIZE = 10_000

# Shingles hashed at a time, a memory bound for very long texts.
_BLOCK = 50_000


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A bit is set if more than half of the shingles' XXH64 values have it.  A text with fewer
    words than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    size = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[: len(words) - size]]).tolist()
    ends = (ends[size - 1 :] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _BLOCK):
        shingles = map(joined.__getitem__, map(slice, starts[at : at + _BLOCK], ends[at : at + _BLOCK]))
        hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(seed))), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every text, the fingerprint as a signed 64-bit integer."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()]
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "fingerprint": pa.array(np.array(codes, np.uint64).view(np.int64))}
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def _distance(codes: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(codes ^ point).astype(np.int16)


def _branches(distance: np.ndarray, radius: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Members of the near and the far branch; the shell just beyond the radius is in both."""
    return distance <= radius + max_bits, distance > radius


def _leaf_links(codes: np.ndarray, at: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    near = np.bitwise_count(codes[at][:, None] ^ codes[at]) <= max_bits
    left, right = np.nonzero(np.triu(near, 1))
    return at[left], at[right]


def _dense_links(codes: np.ndarray, at: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints so close together that no vantage point separates them.

    Two codes within ``2 r`` bits share a code within ``r`` bits of both.  Codes around the same
    shared one are linked in a row, which connects all of them.  For an odd ``max_bits``, the
    shared code may lie one bit further from the second code.
    """
    reach, rest = divmod(max_bits, 2)
    around, member = codes[at], at
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    for _ in range(reach):
        around = np.concatenate([around, (around[:, None] ^ bits).ravel()])
        member = np.concatenate([member, np.repeat(member, 64)])
    if rest:
        # A single bit left over: look each shared code up among those one bit away.
        order = np.argsort(around, kind="stable")
        known, first = np.unique(around[order], return_index=True)
        more = (around[:, None] ^ bits).ravel()
        place = np.minimum(np.searchsorted(known, more), len(known) - 1)
        found = known[place] == more
        extra = np.repeat(member, 64)[found], member[order][first[place[found]]]
    else:
        extra = np.empty(0, at.dtype), np.empty(0, at.dtype)
    order = np.argsort(around, kind="stable")
    same = np.flatnonzero(around[order][1:] == around[order][:-1])
    return (
        np.concatenate([member[order][same], extra[0]]),
        np.concatenate([member[order][same + 1], extra[1]]),
    )


def near_links(codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly the codes reachable in steps of at most ``max_bits``, by a vantage-point tree."""
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    branches = [np.arange(len(codes))]
    while branches:
        at = branches.pop()
        if len(at) <= LEAF_SIZE:
            found = _leaf_links(codes, at, max_bits)
        else:
            distance = _distance(codes[at], codes[at[len(at) // 2]])
            # A radius that halves the branch; shells around a dense centre may leave nothing to split.
            near, far = _branches(distance, int(np.partition(distance, len(at) // 2)[len(at) // 2]) - 1, max_bits)
            if max(near.sum(), far.sum()) <= 0.9 * len(at):
                branches += [at[near], at[far]]
                continue
            found = _dense_links(codes, at, max_bits)
        left.append(found[0])
        right.append(found[1])
    return np.concatenate(left), np.concatenate(right)


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least index that each of ``n`` items is connected with."""
    root = np.arange(n)
    while True:
        a, b = root[left], root[right]
        low = np.minimum(a, b)
        if (a == b).all():
            return root
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        while (root[root] != root).any():
            root = root[root]


def _components(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``fingerprint``, its ``component`` (named by a fingerprint) and ``component_id`` (its least ``doc_id``)."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    members = fingerprints(docs, shingle_words).checkpoint()
    nodes = members.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()

    levels = max(0, int(np.ceil(np.log2(max(nodes.count(), 1) / SHARD_SIZE))))
    sample = nodes.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_SIZE).select("fingerprint").collect()
    sampled = np.array([r[0] for r in sample], np.int64).view(np.uint64)
    tree = []
    for level in range(levels):
        point = sampled[level * len(sampled) // levels]
        tree.append((point, int(np.median(_distance(sampled, point))) - 1))

    def deal_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("fingerprint").to_numpy().view(np.uint64)
            shard = np.zeros(len(codes), np.int64)
            for point, radius in tree:
                near, far = _branches(_distance(codes, point), radius, max_bits)
                shard = np.concatenate([2 * shard[near], 2 * shard[far] + 1])
                codes = np.concatenate([codes[near], codes[far]])
            yield pa.record_batch({"shard": shard, "fingerprint": codes.view(np.int64)})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        names = np.sort(shard["fingerprint"].to_numpy())
        root = local_components(len(names), *near_links(names.view(np.uint64), max_bits))
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"node": names[linked], "other": names[root[linked]]})

    shards = nodes.select("fingerprint").mapInArrow(deal_out, "shard long, fingerprint long").groupBy("shard")
    linked = connected_components(shards.applyInPandas(link, "node long, other long"))
    named = nodes.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = named.select("fingerprint", "component").join(least, "component")
    return members.join(classes, "fingerprint").select("doc_id", "fingerprint", "component", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Components of texts whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts without words, null ones
    included, have fingerprint zero and are linked like any others.  Repeated rows and rows
    without an id each have a row in the result.  An empty table gives no rows.

    Returns one row per document: ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id``, the
    smallest ``doc_id`` in its component, which is null only if no row of it has an id.
    """
    return _components(docs, shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def keep_one_per_component(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with only the first document of each component, all its columns unchanged."""
    found = _components(docs, shingle_words, max_bits).select(
        "doc_id", F.col("component_id").alias("keep_id"), F.col("component").alias("class"), F.col("fingerprint").alias("key")
    )

    @F.pandas_udf("long")
    def code(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(text, shingle_words) for text in texts], np.uint64).view(np.int64))

    # Marked as it is, the function runs only on rows that are left after joins and filters.
    return keep_one_row(docs, found, code.asNondeterministic()("text"))
