"""Removal of repeated passages by blockwise suffix sorting with a cover sample.

Every string of ``LENGTH`` bytes that also starts earlier in the corpus is removed.  Sorting all
suffixes at once would need many times the corpus in memory, so suffixes are sorted one
bucket at a time.  A cover sample of positions, computed beforehand, says which buckets can
hold a repeat at all and which suffixes belong together:

1. Each string of ``LENGTH`` bytes contains one sampled position, chosen by its content alone, so
   equal strings have it at the same distance from their start.
2. Samples whose own bytes occur once in the corpus rule out all strings around them.
3. The rest form buckets by sample, and a task sorts one block of buckets at a time.  Suffixes are
   sorted by their first ``PERIOD`` bytes only.  Long ties are resolved by ranks that were computed
   beforehand for a difference cover of the block, a fifth of its positions: any two suffixes reach the
   cover together after fewer than ``PERIOD`` steps.  Of equal strings all but the earliest are repeats.

A sample with very many occurrences does not make a large bucket: the strings around it are
dealt out to buckets by their whole content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.session import checkpoint_root

# Bytes of a string that counts as a repeat, and of the sampled strings within it.
LENGTH = 100
SAMPLE = 24

# Occurrences from which on a sample's surroundings are dealt out one string at a time.
WIDE = 20_000

# Occurrences within one document, such as a log, from which on each of them is counted.
OFTEN = 32

# Residues modulo PERIOD whose differences give every residue: a perfect difference cover.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)

# Strings handled at a time, a memory bound for very long texts.
_BLOCK = 1 << 19

_PLACE = np.uint64((1 << 20) - 1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def cover_sample(content: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sample of a text: code of each sampled string, and the range of starts of the strings it stands for.

    The sampled string is the one with the least hash among all within ``LENGTH`` bytes, the
    first of several.
    """
    parts = []
    for at in range(0, len(content) - LENGTH + 1, _BLOCK):
        block = content[at : at + _BLOCK + LENGTH - 1]
        codes, size = block.astype(np.uint64) + np.uint64(1), 1
        while size < SAMPLE:  # two strings that adjoin or overlap give the code of a longer one
            more = min(size, SAMPLE - size)
            codes = codes[:-more] * (_MULTIPLIER + np.uint64(2 * size)) + codes[more:]
            codes ^= codes >> np.uint64(31)
            size += more
        least, size, width = codes & ~_PLACE | np.arange(len(codes), dtype=np.uint64), 1, LENGTH - SAMPLE + 1
        while 2 * size <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if width > size:
            least = np.minimum(least[: size - width], least[width - size :])
        first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        end = np.concatenate([first[1:], [len(least)]])
        parts.append((codes[(least[first] & _PLACE).astype(np.int64)].view(np.int64), first + at, end + at))
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The codes of each document's sample; one that it has several times comes twice, or as often as it is there from ``OFTEN`` on."""
    for batch in batches:
        codes, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            found, n = np.unique(cover_sample(np.frombuffer(_bytes(text), np.uint8))[0], return_counts=True)
            codes.append(np.repeat(found, np.where(n < OFTEN, np.minimum(n, 2), n)))
            owners.append(np.full(len(codes[-1]), doc_id, np.int64))
        yield pa.record_batch({"code": np.concatenate(codes), "doc_id": np.concatenate(owners)})


_PASSAGES = "bucket long, doc_id long, first long, n long, content binary"


class _Rows:
    """Rows collected for one output batch."""

    def __init__(self, schema: pa.Schema) -> None:
        self.schema, self.rows = schema, []

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [[] for _ in self.schema]
        self.rows = []
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, self.schema, strict=True)], schema=self.schema)


_PASSAGE_SCHEMA = pa.schema(
    [("bucket", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int64()), ("n", pa.int64()), ("content", pa.binary())]
)
_RANGE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("n", pa.int64())])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The surroundings of repeated samples, with the bucket that compares them.

    ``n`` strings start from ``first`` on, all within ``content``.  If an earlier document of the
    batch has the same content, the strings are known to be repeats and it is left out.
    """
    out = _Rows(_PASSAGE_SCHEMA)
    for batch in batches:
        seen: set[bytes] = set()
        seen_strings: set[bytes] = set()
        columns = [batch.column(c).to_pylist() for c in ("doc_id", "text")]
        last = None
        for at in np.argsort(columns[0], kind="stable").tolist():
            if last == (columns[0][at], columns[1][at]):
                continue  # a repeated row is the same document
            last = columns[0][at], columns[1][at]
            doc_id, content = columns[0][at], _bytes(columns[1][at])
            repeated = {
                name: batch.column(name)[at].values.to_numpy(zero_copy_only=False) for name in ("narrow", "wide")
            }
            codes, firsts, ends = cover_sample(np.frombuffer(content, np.uint8))
            narrow, wide = np.isin(codes, repeated["narrow"]), np.isin(codes, repeated["wide"])
            chosen = narrow | wide
            for code, first, end, single in zip(
                codes[chosen].tolist(), firsts[chosen].tolist(), ends[chosen].tolist(), wide[chosen].tolist(), strict=True
            ):
                passage = content[first : end + LENGTH - 1]
                if passage in seen:
                    out.rows.append((doc_id, doc_id, first, end - first, None))
                    continue
                seen.add(passage)
                if not single:
                    out.rows.append((code, doc_id, first, end - first, passage))
                    continue
                for start in range(first, end):
                    string = content[start : start + LENGTH]
                    if string in seen_strings:
                        out.rows.append((doc_id, doc_id, start, 1, None))
                        continue
                    seen_strings.add(string)
                    bucket = xxhash.xxh3_64_intdigest(string) - (1 << 63)
                    out.rows.append((bucket, doc_id, start, 1, string))
            if len(out.rows) > 20_000:
                yield out.batch()
    yield out.batch()


def repeated_starts(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indexes into ``starts`` of the strings of ``LENGTH`` bytes that equal an earlier one of the list."""
    padded = np.concatenate([text, np.zeros(LENGTH + PERIOD, np.uint8)])

    def strings(at: np.ndarray, size: int) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(padded, size)[at]

    _, heads, n = np.unique(strings(starts, PERIOD).view(f"S{PERIOD}").ravel(), return_inverse=True, return_counts=True)
    tied = np.flatnonzero(n[heads] > 1)
    heads, starts = heads[tied], starts[tied]

    # Ranks of the cover's strings, for the positions that a tied string can reach.
    in_cover = np.isin(np.arange(PERIOD), COVER)
    reached = np.zeros(len(padded), bool)
    for step in range(PERIOD):
        reached[starts + step] = True
    cover = np.flatnonzero(reached)
    cover = cover[in_cover[cover % PERIOD]]
    cover = cover[np.argsort(strings(cover, LENGTH).view(f"S{LENGTH}").ravel())]
    rank = np.zeros(len(padded), np.int64)
    rank[cover] = np.arange(len(cover))
    # Bytes that each string of the cover shares with the one before it.
    shared = np.zeros(len(cover), np.int64)
    for at in range(1, len(cover), _BLOCK):
        ordered = strings(cover[at - 1 : at + _BLOCK], LENGTH)
        differs = ordered[1:] != ordered[:-1]
        shared[at : at + _BLOCK] = np.where(differs.any(axis=1), differs.argmax(axis=1), LENGTH)

    repeated = np.zeros(len(starts), bool)
    for step in range(PERIOD):
        here = np.flatnonzero(in_cover[(starts + step) % PERIOD])
        # Strings of the cover that agree in the bytes still to be compared have one rank.
        rest = np.cumsum(shared < LENGTH - step)[rank[starts[here] + step]] if len(here) else here
        key = heads[here] * (len(cover) + 1) + rest
        order = np.argsort(key, kind="stable")  # equal strings stay in corpus order
        repeated[here[order[1:][key[order[1:]] == key[order[:-1]]]]] = True
    return tied[repeated]


def repeats_among(passages: list[tuple[int, int, int, bytes]]) -> list[tuple[int, int, int]]:
    """Ranges of repeated strings among passages (doc_id, first, n, content) given in corpus order."""
    repeats, distinct, seen = [], [], set()
    for doc_id, first, n, content in passages:
        if content in seen:
            repeats.append((doc_id, first, n))
        else:
            seen.add(content)
            distinct.append((doc_id, first, n, content))
    if not distinct:
        return repeats
    doc_ids, firsts, counts = (np.array(column, np.int64) for column in list(zip(*distinct, strict=True))[:3])
    begins = np.cumsum([0] + [len(content) for *_, content in distinct[:-1]])
    owner = np.repeat(np.arange(len(distinct)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    text = np.frombuffer(b"".join(content for *_, content in distinct), np.uint8)
    found = np.sort(repeated_starts(text, begins[owner] + within))
    if len(found):  # neighbouring strings of a passage form one range
        new = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (np.diff(owner[found], prepend=-1) != 0))
        of, start = owner[found[new]], within[found[new]]
        sizes = np.diff(new, append=len(found))
        repeats += zip(doc_ids[of].tolist(), (firsts[of] + start).tolist(), sizes.tolist(), strict=True)
    return repeats


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated strings, from passages ordered by bucket and place in the corpus."""
    out, block, strings = _Rows(_RANGE_SCHEMA), [], 0
    bucket, passages = None, []

    def close_bucket() -> int:
        if len(passages) > 1:  # equal strings share a bucket, so several buckets can be sorted together
            block.extend(passages)
            return sum(n for _, _, n, _ in passages)
        return 0

    for batch in batches:
        for key, *passage in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if passage[-1] is None:
                out.rows.append(tuple(passage[:3]))
                continue
            if key != bucket:
                strings += close_bucket()
                bucket, passages = key, []
                if strings > _BLOCK:
                    out.rows += repeats_among(block)
                    block, strings = [], 0
            if not passages or passages[-1] != passage:  # a repeated row gives the same passage again
                passages.append(passage)
        yield out.batch()
    close_bucket()
    out.rows += repeats_among(block)
    yield out.batch()


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {"doc_id": batch.column("doc_id"), "kept": [], "n_bytes": [], "spans": []}
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges"), strict=True):
            content = _bytes(text)
            spans = []
            if ranges.is_valid and len(ranges.values):
                first = ranges.values.field("first").to_numpy()
                end = first + ranges.values.field("n").to_numpy() + LENGTH - 1
                order = np.argsort(first, kind="stable")
                first, reach = first[order], np.maximum.accumulate(end[order])
                new = np.concatenate([[True], first[1:] > reach[:-1]])
                starts = np.flatnonzero(new)
                spans = list(zip(first[starts].tolist(), reach[np.append(starts[1:], len(first)) - 1].tolist(), strict=True))
            pieces, at = [], 0
            for start, end in spans:
                pieces.append(content[at:start])
                at = end
            out["kept"].append(b"".join([*pieces, content[at:]]))
            out["n_bytes"].append(len(content))
            out["spans"].append([{"first": a, "end": b} for a, b in spans])
        span = pa.struct([("first", pa.int64()), ("end", pa.int64())])
        yield pa.record_batch(
            {
                "doc_id": out["doc_id"],
                "n_bytes": pa.array(out["n_bytes"], pa.int64()),
                "spans": pa.array(out["spans"], pa.list_(span)),
                "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in out["kept"]], pa.string()),
                "kept": pa.array(out["kept"], pa.binary()),
            }
        )


def _numbered(rows: DataFrame) -> DataFrame:
    """A number for each document, (doc_id, digest), in corpus order: by id, those without one last, then by digest."""
    order = F.col("doc_id").asc_nulls_last(), F.col("digest")
    checkpoint_root(rows.sparkSession)
    return (
        rows.select("doc_id", "digest")
        .distinct()
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("number", F.monotonically_increasing_id())
        .checkpoint()
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Texts without the passages that also occur earlier in the corpus.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts are taken
    as UTF-8 bytes, a null text as empty.  A byte is removed if some string of 100 bytes that
    covers it also starts earlier: in a document with a smaller ``doc_id``, or in the same
    document before it.  Strings never cross documents, and are judged on the input, not on what is left.

    Rows with the same id and text are one document and get the same result.  Different texts
    that share an id are documents of their own, in the order of their SHA-256.  Rows without an id come
    after all others, in the same order, and those with equal texts are one document.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the removed byte ranges, ``end`` exclusive), ``kept`` (the
    remaining bytes, which may split a character) and ``kept_sha256``.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    digested = rows.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    texts = digested.groupBy("doc_id").agg(F.min("digest").alias("least"), F.max("digest").alias("most"))
    if texts.where(F.col("doc_id").isNull() | (F.col("least") != F.col("most"))).isEmpty():
        return _remove_numbered(rows)
    numbers = _numbered(digested)
    same = digested["doc_id"].eqNullSafe(numbers["doc_id"]) & (digested["digest"] == numbers["digest"])
    found = _remove_numbered(digested.join(numbers, same).select(F.col("number").alias("doc_id"), "text"))
    names = numbers.select("number", F.col("doc_id").alias("id"))
    columns = [F.col("id").alias("doc_id"), *found.columns[1:]]
    return found.join(names, F.col("doc_id") == F.col("number")).select(*columns)


def _remove_numbered(docs: DataFrame) -> DataFrame:
    """:func:`remove_repeats` of documents that each have an id of their own."""
    # Both joins below read this selection; with the filter spelled out, Spark shuffles it once for both.
    rows = docs.where(F.col("doc_id").isNotNull())
    samples = rows.mapInArrow(_samples, "code long, doc_id long")
    repeated = samples.groupBy("code").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    of_document = (
        samples.join(repeated, "code")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(F.col("n") < WIDE, F.col("code"))).alias("narrow"),
            F.collect_list(F.when(F.col("n") >= WIDE, F.col("code"))).alias("wide"),
        )
    )
    ranges = (
        rows.join(of_document.hint("shuffle_hash"), "doc_id")
        .mapInArrow(_passages, _PASSAGES)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "doc_id", "first")
        .mapInArrow(_resolve, "doc_id long, first long, n long")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first", "n")).alias("ranges"))
    )
    return rows.join(ranges.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        _remove,
        "doc_id long, n_bytes long, spans array<struct<first long, end long>>, kept_sha256 string, kept binary",
    )
