"""Benchmark decontamination by size-partitioned MinHash containment search.

A short test item inside a long document has a tiny resemblance to the whole of it.  Items
are therefore partitioned by their number of shingles, and for each size class documents
are sketched in windows of matching length.  An item shares a minimum with a window with
a probability equal to their resemblance, at least 0.19 for an item of which 80 % is there,
so over all minima such an item is missed about once in a million cases.  Candidates are then verified by the exact
share of the item's shingles that the whole document holds.

Items and documents meet in joins, and the documents are read once however many items there are.
A table of bits, of limited size, tells each task which minima and shingles some item may
have, so that only those leave it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmeter.session import checkpoint_root

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

# Minima kept per window.
N_MINIMA = 64

# Shingles in the smallest window step; each size class doubles it.
STEP = 8

# Items of up to this many shingles are searched by every one of them.
TINY = 4

# Places in the table of bits: so many for each key of an item, and 2 to this power at most (8 MB).  With more
# items, documents send more keys that no item has; the results are the same.
PLACES_PER_KEY = 128
MOST_PLACES_LOG2 = 26

# Documents with a leak that are broadcast to filter the corpus (two numbers each); more are joined by a shuffle.
BROADCAST_LEAKS = 500_000

# Shingles hashed at a time, a memory bound for very long texts; a multiple of STEP.
_BLOCK = 1 << 14

_words = re.compile(r"\w+").findall

_seeds = np.random.default_rng(7).integers(1, 2**32, (2, N_MINIMA), np.uint64)
MULTIPLIERS, OFFSETS = (_seeds[0] | np.uint64(1)).astype(np.uint32), _seeds[1].astype(np.uint32)


class _WordCodes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = code = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return code


@cache
def _word_codes() -> _WordCodes:
    return _WordCodes()


def words_of(text: str | None) -> list[str]:
    """Runs of letters, digits and underscores in lower case."""
    return _words((text or "").lower())


def shingle_codes(words: list[str], size: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit code for each run of ``size`` words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(_word_codes().__getitem__, words), np.uint64, len(words))
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed = (mixed ^ codes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def step_minima(codes: np.ndarray) -> np.ndarray:
    """For each step of ``STEP`` shingles, the least value of every hash function."""
    blocks = []
    for at in range(0, len(codes), _BLOCK):
        low = (codes[at : at + _BLOCK] >> np.uint64(32)).astype(np.uint32)
        hashed = low * MULTIPLIERS[:, None]
        hashed += OFFSETS[:, None]
        blocks.append(np.minimum.reduceat(hashed, np.arange(0, len(low), STEP), axis=1))
    return np.concatenate(blocks, axis=1)


def size_class(n_shingles: int) -> int:
    """Class 0 holds items of up to ``STEP`` shingles, each further class items of up to twice as many."""
    return max(0, (n_shingles - 1).bit_length() - (STEP - 1).bit_length())


def _halves(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys.astype(np.uint32), (keys >> np.uint64(32)).astype(np.uint32)


def _minimum_halves(minima: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The key of a minimum: its value, and the size class and hash function that it belongs to."""
    owner = np.arange(N_MINIMA, dtype=np.uint32) | np.uint32((level + 1) << 8)
    return minima, owner.reshape(-1, *[1] * (minima.ndim - 1))


def _join(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return (low.astype(np.uint64) | high.astype(np.uint64) << np.uint64(32)).view(np.int64)


# Odd factors that give the places of a key in the table of bits.
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_MIX = np.uint32(0x27D4EB2F)


def _place(low: np.ndarray, high: np.ndarray, number: int, log2: int) -> np.ndarray:
    return (low ^ high * _MIX) * _FACTORS[number] >> np.uint32(32 - log2)


class KeyFilter:
    """Which keys some benchmark item may have; a few others pass too."""

    def __init__(self, log2: int, parts: dict[int, bytes]) -> None:
        self.log2 = log2
        self.table = np.zeros(1 << log2, bool)
        for number, bits in parts.items():
            self.table[number << 15 : (number + 1) << 15] = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")

    def passing(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Flat positions of the keys that pass, and these keys."""
        found = np.flatnonzero(self.table[_place(low, high, 0, self.log2)])
        low, high = low.flat[found], np.broadcast_to(high, low.shape).flat[found]
        for number in range(1, len(_FACTORS)):
            keep = self.table[_place(low, high, number, self.log2)]
            found, low, high = found[keep], low[keep], high[keep]
        return found, _join(low, high)


_FINGERPRINT = "struct<first:long,second:long>"
_ITEMS = f"item {_FINGERPRINT}, width int, level int, keys array<long>, codes array<long>, shingles array<string>"
_DOC = "struct<doc_id:long,text:struct<first:long,second:long>>"
_HELD = f"doc {_DOC}, keys array<long>, shingles array<string>"


def _fingerprint(text: str) -> Column:
    """128 bits that stand for a whole text."""
    return F.struct(F.xxhash64(text).alias("first"), F.xxhash64(F.lit(1), text).alias("second"))


def _sketch_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each item, and the keys by which documents find it; items without words have no row.

    An item too short for a shingle of five words is one shingle of its own ``width``.  ``level`` is the size class, or
    null for items that are searched by their shingles.
    """
    for batch in batches:
        chosen, rows = [], []
        for at, text in enumerate(batch.column("text").to_pylist()):
            words = words_of(text)
            if not words:
                continue
            width = min(len(words), SHINGLE_WORDS)
            codes, first = np.unique(shingle_codes(words, width), return_index=True)
            shingles = [" ".join(words[i : i + width]) for i in first.tolist()]
            level, keys = None, codes.view(np.int64)
            if len(codes) > TINY:
                level = size_class(len(codes))
                keys = _join(*_minimum_halves(step_minima(codes).min(axis=1), level))
            chosen.append(at)
            rows.append((width, level, keys, codes.view(np.int64), shingles))
        width, level, keys, codes, shingles = zip(*rows, strict=True) if rows else [()] * 5
        yield pa.record_batch(
            {
                "item": batch.column("item").take(pa.array(chosen, pa.int64())),
                "width": pa.array(width, pa.int32()),
                "level": pa.array(level, pa.int32()),
                "keys": pa.array(keys, pa.list_(pa.int64())),
                "codes": pa.array(codes, pa.list_(pa.int64())),
                "shingles": pa.array(shingles, pa.list_(pa.string())),
            }
        )


def _key_filter(items: DataFrame) -> tuple[int, dict[int, bytes]]:
    """The table of bits for all keys and shingles of the items: its size, and its parts of 32,768 bits by number."""
    n_keys = items.agg(F.sum(F.size("keys") + F.size("codes"))).first()[0] or 0
    log2 = min(max((PLACES_PER_KEY * n_keys).bit_length(), 15), MOST_PLACES_LOG2)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high = _halves(batch.column("key").to_numpy().view(np.uint64))
            found = np.concatenate([_place(low, high, i, log2) for i in range(len(_FACTORS))]).astype(np.int64)
            yield pa.record_batch({"part": found >> 15, "bit": found & 0x7FFF})

    keys = items.select(F.explode(F.concat("keys", "codes")).alias("key"))
    parts = keys.mapInArrow(places, "part long, bit long").groupBy("part").agg(F.bitmap_construct_agg("bit"))
    return log2, {number: bytes(bits) for number, bits in parts.collect()}


def _search(shared: Broadcast, levels: list[int], widths: list[int]):
    """For each document that may hold an item, its keys and shingles that some item may have."""

    def held(text: str | None, known: KeyFilter) -> tuple[np.ndarray, list[str]]:
        words = words_of(text)
        keys, shingles = [np.empty(0, np.int64)], []
        for width in widths:
            codes, first = np.unique(shingle_codes(words, width), return_index=True)
            places, found = known.passing(*_halves(codes))
            keys.append(found)
            shingles += [" ".join(words[i : i + width]) for i in first[places].tolist()]
        codes = shingle_codes(words) if shingles and levels else ()
        if len(codes):
            level, minima = 0, step_minima(codes)
            for wanted in levels:
                while level < wanted:  # twice the step: the lesser of two neighbours
                    minima = np.minimum.reduceat(minima, np.arange(0, minima.shape[1], 2), axis=1)
                    level += 1
                windows = minima.copy()  # two steps each, overlapping by one
                np.minimum(windows[:, :-1], minima[:, 1:], out=windows[:, :-1])
                keys.append(known.passing(*_minimum_halves(windows, level))[1])
        return np.unique(np.concatenate(keys)), shingles

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KeyFilter(*shared.value)
        for batch in batches:
            found = [held(text, known) for text in batch.column("text").to_pylist()]
            chosen = [at for at, (_, shingles) in enumerate(found) if shingles]
            yield pa.record_batch(
                {
                    "doc": batch.column("doc").take(pa.array(chosen, pa.int64())),
                    "keys": pa.array([found[at][0] for at in chosen], pa.list_(pa.int64())),
                    "shingles": pa.array([found[at][1] for at in chosen], pa.list_(pa.string())),
                }
            )

    return search


def _contained(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each ``doc`` and ``item`` with their ``containment``, from rows of ``doc`` and ``text``."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = benchmark.select(_fingerprint("text").alias("item"), "text").dropDuplicates(["item"])
    items = texts.mapInArrow(_sketch_items, _ITEMS).checkpoint()
    levels, widths = (
        sorted(r[0] for r in items.select(c).where(F.col(c).isNotNull()).distinct().collect()) for c in ("level", "width")
    )
    search = _search(spark.sparkContext.broadcast(_key_filter(items)), levels, widths)
    held = docs.mapInArrow(search, _HELD).dropDuplicates(["doc"]).checkpoint()

    pairs = (
        held.select("doc", F.explode("keys").alias("key"))
        .join(items.select("item", F.explode("keys").alias("key")), "key")
        .select("doc", "item")
        .distinct()
    )
    parts = items.select("item", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    return (
        pairs.join(parts, "item")
        .join(held.select("doc", F.explode("shingles").alias("shingle")), ["doc", "shingle"])
        .groupBy("doc", "item", "n")
        .agg((F.count("*") / F.col("n")).alias("containment"))
        .where(F.col("containment") >= MIN_CONTAINMENT)
    )


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which documents contain which benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other columns are
    ignored.  Words are compared in lower case and without punctuation.  An item counts as
    contained if a document has at least 80 % of its distinct five-word shingles, anywhere.
    An item of fewer than five words has no shingle; it is contained if its words stand in a
    document one after the other.  Null texts and texts without words match nothing.
    Repeated rows of a document or an item count once.  Different texts are different items, also if they
    share an ``item_id`` or have none, and different documents, also if they share a ``doc_id`` or have none.

    Returns ``doc_id``, ``item_id`` and ``containment`` for each contained item; clean documents have no row.
    """
    doc = F.struct(F.col("doc_id").cast("long").alias("doc_id"), _fingerprint("text").alias("text"))
    ids = benchmark.select(_fingerprint("text").alias("item"), F.col("item_id").cast("long").alias("item_id")).distinct()
    found = _contained(docs.select(doc.alias("doc"), "text"), benchmark)
    return found.join(ids, "item").select("doc.doc_id", "item_id", "containment")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item, all columns unchanged.

    Each row is judged by its own text, whatever its id.
    """
    doc = F.struct(F.lit(None).cast("long").alias("doc_id"), _fingerprint("text").alias("text"))
    found = _contained(docs.select(doc.alias("doc"), "text"), benchmark)
    leaks = found.select(F.col("doc.text").alias("leak")).distinct().checkpoint()
    if leaks.count() <= BROADCAST_LEAKS:
        leaks = F.broadcast(leaks)
    return docs.join(leaks, _fingerprint("text") == leaks["leak"], "left_anti")
