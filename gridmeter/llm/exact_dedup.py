"""Exact deduplication of texts by Grace hashing.

Records are partitioned by a digest of their content until what has to be held at
once fits a bounded hash table, and only that table decides equality, by comparing
complete contents.  Spark does the partitioning: the shuffle files are the first
level, and the digest-ordered runs that its external sort spills are the deeper ones.
Every digest boundary in such a run is a valid bucket boundary, so a table is emptied
as soon as it reaches its budget, whatever the size of the partition.

Copies are folded together before the shuffle, so that a text with a third of all
rows arrives as a few rows per input partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.llm.rows import keep_one_row

# Characters that do not count when texts are compared.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Content bytes that one table holds before it is emptied.
TABLE_BYTES = 64 << 20

_MEMBERS = "doc_id long, points long, digest binary"
_CLASSES = "digest binary, content binary, points long, keep_id long, copies long"


def _normalised(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(None, WHITE_SPACE)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "points": pa.array([len(t or "") for t in texts], pa.int64()),
                "digest": pa.array([hashlib.sha256(_normalised(t)).digest() for t in texts], pa.binary()),
            }
        )


def _rank(points: int, doc_id: int | None) -> tuple[int, bool, int]:
    """Orders the rows of a class, the one that stays first; rows without an id come last among equals."""
    return -points, doc_id is None, doc_id or 0


class _Table:
    """Classes of equal content: best original length, the id that stays, number of copies."""

    def __init__(self) -> None:
        self.classes: dict[bytes, list] = {}
        self.held = 0

    def add(self, content: bytes, digest: bytes | None, points: int, doc_id: int | None, copies: int) -> None:
        known = self.classes.get(content)
        if known is None:
            self.classes[content] = [digest, points, doc_id, copies]
            self.held += len(content) + 200
            return
        if _rank(points, doc_id) < _rank(known[1], known[2]):
            known[1], known[2] = points, doc_id
        known[3] += copies

    def batch(self, with_content: bool) -> pa.RecordBatch:
        contents, rows = list(self.classes), list(self.classes.values())
        digests = [r[0] or hashlib.sha256(c).digest() for c, r in zip(contents, rows, strict=True)]
        if not with_content and len(set(digests)) < len(digests):
            raise RuntimeError("two different texts have the same SHA-256 digest")
        self.__init__()
        return pa.record_batch(
            {
                "digest": pa.array(digests, pa.binary()),
                "content": pa.array(contents if with_content else [None] * len(rows), pa.binary()),
                "points": pa.array([r[1] for r in rows], pa.int64()),
                "keep_id": pa.array([r[2] for r in rows], pa.int64()),
                "copies": pa.array([r[3] for r in rows], pa.int64()),
            }
        )


def _fold_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The classes within one input partition; a full table is sent on and started anew."""
    table = _Table()
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            table.add(_normalised(text), None, len(text or ""), doc_id, 1)
            if table.held > TABLE_BYTES:
                yield table.batch(with_content=True)
    if table.classes:
        yield table.batch(with_content=True)


def _resolve_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Final classes from rows in digest order, one table-sized bucket after the other."""
    table, last = _Table(), None
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("digest", "content", "points", "keep_id", "copies")]
        for digest, content, points, doc_id, copies in zip(*columns, strict=True):
            if table.held > TABLE_BYTES and digest != last:
                yield table.batch(with_content=False)
            table.add(content, digest, points, doc_id, copies)
            last = digest
    if table.classes:
        yield table.batch(with_content=False)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which texts are equal apart from white space, and which row of each class stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    A null text counts as empty, and all texts without visible characters form one class.
    Of equal texts, the row with the most code points in its original text stays; among
    those, the smallest ``doc_id``, and one without an id only if none has any.  Repeated rows
    count as copies, and each has a row in the result.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``digest``, the SHA-256 of the text without white space.  An empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    members = rows.mapInArrow(_digests, _MEMBERS).select("doc_id", "digest")
    classes = (
        rows.mapInArrow(_fold_copies, _CLASSES)
        .repartition("digest")
        .sortWithinPartitions("digest")
        .mapInArrow(_resolve_buckets, _CLASSES)
        .select("digest", "keep_id", F.col("copies").alias("group_size"))
    )
    return members.join(classes, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of equal texts, all its columns unchanged."""
    found = exact_duplicates(docs).select("doc_id", "keep_id", F.col("digest").alias("class"), F.col("digest").alias("key"))
    white_space = WHITE_SPACE.decode()
    digest = F.unhex(F.sha2(F.translate(F.coalesce("text", F.lit("")), white_space, ""), 256))
    return keep_one_row(docs, found, digest)
