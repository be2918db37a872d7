"""Shards of nearly equal bytes by Karmarkar-Karp differencing.

Differencing keeps partial partitions, each a tuple of shard sums.  It takes the two with
the largest spread and adds them in opposite order, largest sum to smallest, until one is
left.  Equal texts form an indivisible group.

Only groups that are large beside a shard need a decision of their own, and there can be
no more of them than a set number.  All others are first dealt into a fixed number of
bundles by a hash of their content, so differencing handles a bounded list however many
documents there are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmeter.session import checkpoint_root

# Bundles of small groups.  A group above the mean bundle size is placed on its own.
BUNDLES = 8192

# Documents that are numbered together when places in a shard are given out.
CHUNK_ROWS = 100_000


def difference(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The shard of each item, by repeatedly combining the two partial partitions of largest spread."""
    heap = []
    for item, size in sorted(sizes.items()):
        # Sums in descending order, each with a tree of the items behind it.
        heap.append((-size, item, [(size, item)] + [(0, None)] * (shards - 1)))
    if not heap:
        return {}
    heapq.heapify(heap)
    while len(heap) > 1:
        _, first, a = heapq.heappop(heap)
        _, second, b = heapq.heappop(heap)
        merged = []
        for (x, left), (y, right) in zip(a, reversed(b), strict=True):
            merged.append((x + y, right if left is None else left if right is None else (left, right)))
        merged.sort(key=lambda part: -part[0])
        least = merged[-1][0]
        heapq.heappush(heap, (least - merged[0][0], min(first, second), [(s - least, items) for s, items in merged]))
    placed = {}
    for shard, (_, tree) in enumerate(heap[0][2]):
        stack = [tree]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack.extend(node)
            elif node is not None:
                placed[node] = shard
    return placed


def shard_by_bytes(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A document's size is the
    UTF-8 bytes of its text plus one; a null text counts as empty.  Equal texts always share a
    shard, so a group with more bytes than a fair share makes its shard larger than the rest.
    An empty table gives no rows.

    Returns ``doc_id``, ``size``, ``text_crc32`` (unsigned, of the UTF-8 text), ``shard`` (from 0) and ``slot``, the document's place in its shard,
    without gaps from 0.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    content = F.sha2(text, 256)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.substring(content, 1, 32)).alias("content"),
    ).checkpoint()
    n_rows, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()

    bundle = F.pmod(F.xxhash64("content"), F.lit(BUNDLES))
    groups = rows.groupBy("content").agg(F.sum("size").alias("size"))
    large = groups.where(F.col("size") * BUNDLES > total).select("content", "size").checkpoint()
    # At most BUNDLES groups can each exceed the total divided by BUNDLES.
    alone = {BUNDLES + i: (bytes(r["content"]), r["size"]) for i, r in enumerate(large.orderBy("content").collect())}
    numbered = docs.sparkSession.createDataFrame(
        [(content, unit) for unit, (content, _) in alone.items()], "content binary, own_unit long"
    )
    placed = rows.join(F.broadcast(numbered), "content", "left").select(
        "doc_id", "size", "text_crc32", F.coalesce("own_unit", bundle).alias("unit")
    )
    sizes = {r["unit"]: r["size"] for r in placed.groupBy("unit").agg(F.sum("size").alias("size")).collect()}
    decided = difference(sizes, shards)
    shard_of = docs.sparkSession.createDataFrame(list(decided.items()), "unit long, shard int")
    sharded = placed.join(F.broadcast(shard_of), "unit").select("doc_id", "size", "text_crc32", "shard")
    return _with_slots(sharded, n_rows)


def _with_slots(sharded: DataFrame, n_rows: int) -> DataFrame:
    """Number the rows of each shard in chunks, so that no task sees a whole shard."""
    chunks = n_rows // CHUNK_ROWS + 1
    chunked = sharded.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))
    counts = chunked.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "chunk").orderBy("doc_id")
    return (
        chunked.withColumn("place", F.row_number().over(within))
        .join(offsets, ["shard", "chunk"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))
    )
