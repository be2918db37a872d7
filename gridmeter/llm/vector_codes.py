"""Compression of vectors to one short code per part, with dictionaries of each dimension's values.

A vector is cut into equal parts, and each part is replaced by the nearest entry of that part's
codebook.  Vectors are integers, so a dimension has few distinct values, far fewer than there
are rows.  Each block of rows keeps a dictionary of them per dimension.  The squared
difference of every value to every codebook entry is then tabulated once per block, and
the distance of a part is a sum of table rows looked up by dictionary code.

Codebooks are learned from all vectors.  A round sends only sums and counts for each codebook entry to
the driver, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.llm.vectors import is_finite, scaled
from gridmeter.session import checkpoint_root

# Rows that share their dictionaries; codes of 16 bits suffice for them.
BLOCK_ROWS = 1 << 14

_BLOCKS = "vec_id array<long>, label array<string>, sizes array<int>, values binary, codes binary"


def _blocks(vectors: DataFrame, scale: int) -> DataFrame:
    """Blocks of rows: ids, labels, the distinct values of each dimension, and every value's code by dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(at, BLOCK_ROWS)
                found = [np.unique(column, return_inverse=True) for column in scaled(batch.column("embedding"), scale).T]
                row = {
                    "vec_id": batch.column("vec_id").to_pylist(),
                    "label": batch.column("label").to_pylist(),
                    "sizes": [len(values) for values, _ in found],
                    "values": b"".join(values.tobytes() for values, _ in found),
                    "codes": b"".join(codes.astype(np.uint16).tobytes() for _, codes in found),
                }
                yield pa.RecordBatch.from_pylist([row], schema=_schema)

    _schema = pa.schema(
        [
            ("vec_id", pa.list_(pa.int64())),
            ("label", pa.list_(pa.string())),
            ("sizes", pa.list_(pa.int32())),
            ("values", pa.binary()),
            ("codes", pa.binary()),
        ]
    )
    return vectors.mapInArrow(pack, _BLOCKS)


@dataclass
class _Block:
    """A block's dictionaries and codes, one of each per dimension."""

    values: list[np.ndarray]
    codes: np.ndarray

    @classmethod
    def of(cls, row: dict) -> _Block:
        borders = np.cumsum(row["sizes"])[:-1]
        codes = np.frombuffer(row["codes"], np.uint16).reshape(len(row["sizes"]), -1)
        return cls(np.split(np.frombuffer(row["values"], np.int64), borders), codes)

    def nearest(self, part: int, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry to each vector's part, the first of several, and its squared distance."""
        width = entries.shape[1]
        distance = np.zeros((self.codes.shape[1], len(entries)), np.int64)
        for column in range(width):
            dimension = part * width + column
            table = (self.values[dimension][:, None] - entries[:, column]) ** 2
            distance += table[self.codes[dimension]]
        best = distance.argmin(axis=1)
        return best, distance[np.arange(len(best)), best]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _moved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the floored means of the parts nearest to them; unused entries stay."""
    parts, n_entries, width = codebooks.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the parts.
        totals = np.zeros((parts, n_entries, width + 1), np.int64)
        for row in _rows(batches):
            block = _Block.of(row)
            for part in range(parts):
                best, _ = block.nearest(part, codebooks[part])
                for column in range(width):
                    dimension = part * width + column
                    # Occurrences of each dictionary value under each entry.
                    size = len(block.values[dimension])
                    pairs = np.bincount(best * size + block.codes[dimension], minlength=n_entries * size)
                    totals[part, :, column] += pairs.reshape(n_entries, size) @ block.values[dimension]
                totals[part, :, width] += np.bincount(best, minlength=n_entries)
        used = np.flatnonzero(totals)
        yield pa.record_batch({"place": used, "total": totals.ravel()[used]})

    found = blocks.mapInArrow(total, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    totals = np.zeros(parts * n_entries * (width + 1), np.int64)
    for place, value in found.collect():
        totals[place] = value
    totals = totals.reshape(parts, n_entries, width + 1)
    counts = totals[:, :, width:]
    return np.where(counts > 0, totals[:, :, :width] // np.maximum(counts, 1), codebooks)


def _assigned(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = _Block.of(row)
            found = [block.nearest(part, entries) for part, entries in enumerate(codebooks)]
            codes = np.stack([best for best, _ in found], axis=1)
            yield pa.record_batch(
                {
                    "vec_id": pa.array(row["vec_id"], pa.int64()),
                    "label": pa.array(row["label"], pa.string()),
                    "codes": pa.FixedSizeListArray.from_arrays(codes.ravel().astype(np.int32), len(codebooks)).cast(
                        pa.list_(pa.int32())
                    ),
                    "error": sum(distance for _, distance in found),
                }
            )

    return blocks.mapInArrow(assign, "vec_id long, label string, codes array<int>, error long")


def compress_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks learned from them.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored.  Components
    become ``floor(scale * x)``.  Each codebook starts as the parts of the ``entries`` rows with the smallest
    ``vec_id`` and moves ``rounds`` times to the floored means of the parts nearest to its entries.

    Rows whose vector is null, or holds null or non-finite components, are left out.  Repeated rows are
    coded each for itself; rows without an id come last in the order of ids.  With fewer rows than
    ``entries``, codebooks are that much shorter.  An empty table gives no rows and empty codebooks.
    Vectors of different lengths, or of a length that ``parts`` doesn't divide, are an error.

    Returns ``vec_id``, ``label`` (as text), ``codes`` (an entry's index for each part) and ``error`` (the squared distance to
    the entries), and an array of codebooks by part, entry and position.
    """
    checkpoint_root(vectors.sparkSession)
    kept = vectors.where(is_finite("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding"
    )
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow()
    start = scaled(first.column("embedding").combine_chunks(), scale)
    width, rest = divmod(start.shape[1], parts)
    if rest:
        raise ValueError(f"vectors of length {start.shape[1]} can't be cut into {parts} equal parts")
    codebooks = start.reshape(len(start), parts, width).transpose(1, 0, 2)
    blocks = _blocks(kept, scale).checkpoint()
    if len(start):
        for _ in range(rounds):
            codebooks = _moved(blocks, codebooks)
    return _assigned(blocks, codebooks), codebooks
