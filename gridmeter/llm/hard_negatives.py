"""Hard negatives for contrastive training, by a vertical scan of vectors that are stored by dimension.

Rows are kept in blocks, dimension by dimension.  For each anchor, a block's dimensions are read
in descending order of the anchor's magnitude there, so the largest contributions to the inner product
come first.  The block's least and greatest value in every dimension bound what the unread
dimensions can still add.  Rows whose bounds leave the wanted range of scores are struck off, and
the rest is read on until the exact scores are known.

Two searches use this scan: one for an anchor's best rows of the same label (its positives), one for
the best rows of other labels whose scores lie in a window below each positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmeter.llm.vectors import is_finite, scaled
from gridmeter.session import checkpoint_root

# Anchors compared with all rows in one pass; a bound for what is sent to every task.
ANCHORS_PER_PASS = 1 << 15

# Shares of the dimensions after which rows are struck off.
CHECKS = (0.5, 0.75, 0.875, 1.0)

# Scores are sums of 64-bit floats, which are exact for integers below this.
EXACT = float(1 << 53)

_BLOCKS = "vec_id binary, label binary, columns binary"


def _blocks(rows: DataFrame, scale: int) -> DataFrame:
    """Blocks of rows in order of label, their components stored by dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column("label").to_numpy()
            order = np.argsort(label, kind="stable")
            columns = scaled(batch.column("embedding"), scale)[order].T
            if len(columns) * float(np.abs(columns).max(initial=0)) ** 2 >= EXACT:
                raise ValueError("vectors are too long for exact scores at this scale")
            yield pa.record_batch(
                {
                    "vec_id": pa.array([batch.column("vec_id").to_numpy()[order].tobytes()]),
                    "label": pa.array([label[order].tobytes()]),
                    "columns": pa.array([columns.astype(np.int32).tobytes()]),
                }
            )

    return rows.mapInArrow(pack, _BLOCKS)


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and columns of a block."""
    ids, labels = (np.frombuffer(row[name], np.int64) for name in ("vec_id", "label"))
    return ids, labels, np.frombuffer(row["columns"], np.int32).reshape(-1, len(ids)).astype(np.float64)


class _Anchors:
    """Anchors of one pass, with the order in which their dimensions are read."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, columns: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, columns.T
        self.order = np.argsort(-np.abs(self.vectors), axis=1, kind="stable").astype(np.int32)
        width = self.vectors.shape[1]
        self.checks = sorted({max(1, round(width * share)) for share in CHECKS})


def _scan(
    columns: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    anchor: np.ndarray,
    order: np.ndarray,
    checks: list[int],
    rows: np.ndarray,
    floor: float,
    ceiling: float,
    wanted: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Rows with scores from ``floor`` to ``ceiling``, and these scores.

    With ``wanted``, rows that at least that many others exceed for certain may be missing too.
    """
    weights = anchor[order]
    ends = weights * low[order], weights * high[order]
    least, most = np.minimum(*ends), np.maximum(*ends)
    scores, start = np.zeros(len(rows)), 0
    for end in checks:
        dims = order[start:end]
        scores += weights[start:end] @ columns[dims[:, None], rows]
        if wanted and len(rows) > wanted:
            floor = max(floor, np.partition(scores, -wanted)[-wanted] + least[end:].sum())
        # The bitmap of rows that can still end within the range.
        alive = (scores + most[end:].sum() >= floor) & (scores + least[end:].sum() <= ceiling)
        rows, scores, start = rows[alive], scores[alive], end
        if not len(rows):
            break
    return rows, scores


def _picked(scores: np.ndarray, lows: np.ndarray, highs: np.ndarray, wanted: int) -> np.ndarray:
    """Places of the first ``wanted`` scores in each window, -1 beyond; ``scores`` descend."""
    place = np.searchsorted(-scores, -highs)[:, None] + np.arange(wanted)
    inside = place < len(scores)
    inside[inside] = (scores[place[inside]] >= np.broadcast_to(lows[:, None], place.shape)[inside])
    return np.where(inside, place, -1)


def _best(
    blocks: DataFrame, anchors: _Anchors, lows: np.ndarray, highs: np.ndarray, wanted: int, same_label: bool
) -> DataFrame:
    """The ``wanted`` rows with the highest scores in each window of each anchor.

    ``lows`` and ``highs`` bound the windows, a row for each anchor.  Returns ``anchor`` and ``window`` (their places),
    ``vec_id``, ``score`` and ``rank``.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What each anchor has found so far in this task: ids and scores, highest first.
        found = {}
        floors = lows.copy()
        for batch in batches:
            for at in range(batch.num_rows):
                ids, labels, columns = _unpacked(batch.slice(at, 1).to_pylist()[0])
                low, high = columns.min(axis=1), columns.max(axis=1)
                first, last = (np.searchsorted(labels, anchors.labels, side) for side in ("left", "right"))
                every = np.arange(len(ids))
                for k in np.flatnonzero((lows <= highs).any(axis=1)):
                    if same_label:
                        rows = every[first[k] : last[k]]
                        rows = rows[ids[rows] != anchors.ids[k]]
                    else:
                        rows = np.concatenate([every[: first[k]], every[last[k] :]])
                    open_ = lows[k] <= highs[k]
                    rows, scores = _scan(
                        columns,
                        low,
                        high,
                        anchors.vectors[k],
                        anchors.order[k],
                        anchors.checks,
                        rows,
                        floors[k][open_].min(),
                        highs[k].max(),
                        wanted if same_label else 0,
                    )
                    if not len(rows):
                        continue
                    names = ids[rows]
                    if k in found:
                        names, scores = np.concatenate([found[k][0], names]), np.concatenate([found[k][1], scores])
                    order = np.lexsort([names, -scores])
                    names, scores = names[order], scores[order]
                    place = _picked(scores, lows[k], highs[k], wanted)
                    full = place[:, -1] >= 0
                    floors[k][full] = scores[place[full, -1]]
                    kept = np.unique(place[place >= 0])
                    found[k] = names[kept], scores[kept]
        parts = [(empty := np.empty(0, np.int64), empty, empty, empty)]
        for k, (names, scores) in found.items():
            place = _picked(scores, lows[k], highs[k], wanted)
            window, rank = np.nonzero(place >= 0)
            place = place[window, rank]
            parts.append((np.full(len(place), k), window, names[place], scores[place].astype(np.int64)))
        columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
        yield pa.record_batch(columns, ["anchor", "window", "vec_id", "score"])

    rows = blocks.mapInArrow(search, "anchor long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def _passes(blocks: DataFrame, size: int) -> Iterator[_Anchors]:
    """All rows of ``blocks`` as anchors, about ``size`` at a time."""
    waiting, n = [], 0
    for row in blocks.toLocalIterator():
        waiting.append(_unpacked(row.asDict()))
        n += len(waiting[-1][0])
        if n >= size:
            yield _Anchors(*(np.concatenate(parts, axis=-1) for parts in zip(*waiting, strict=True)))
            waiting, n = [], 0
    if n:
        yield _Anchors(*(np.concatenate(parts, axis=-1) for parts in zip(*waiting, strict=True)))


_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
) -> DataFrame:
    """The hardest rows of other labels for each anchor and each of its positives.

    ``vectors`` needs ``vec_id``, ``embedding`` and an integer ``label``; other columns are ignored.  ``is_anchor`` tells
    which rows are anchors.  Components become ``floor(scale * x)``, and a score is the inner product of two
    such vectors.  An anchor's positives are the ``positives`` rows of its label with the highest scores.  For each of
    them, the first ``negatives`` rows of other labels are returned whose scores are ``least_percent`` to ``most_percent``
    of the positive's, which leaves out rows so close that their label may be wrong.  Equal scores go by ``vec_id``.

    Rows without an id or label, and those whose vector is null or holds null or non-finite components,
    take no part.  A repeated row counts as often as it occurs, except that rows with an anchor's id are
    never its positives; a repeated anchor has its result once.  Anchors without positives or negatives, and empty tables, give no rows.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (of the negative, from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite("embedding"))
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding"]
    blocks = _blocks(rows.select(*columns), scale).checkpoint()
    found = spark.createDataFrame([], _RESULT)
    chosen = rows.where(is_anchor).select(*columns).dropDuplicates(["vec_id"])
    for anchors in _passes(_blocks(chosen, scale), ANCHORS_PER_PASS):
        n = len(anchors.ids)
        everything = np.full((n, 1), np.inf)
        near = _best(blocks, anchors, -everything, everything, positives, same_label=True).toArrow()
        anchor, window = near.column("anchor").to_numpy(), near.column("rank").to_numpy() - 1
        ids, scores = np.zeros((n, positives), np.int64), np.zeros((n, positives), np.int64)
        ids[anchor, window], scores[anchor, window] = near.column("vec_id").to_numpy(), near.column("score").to_numpy()
        # Windows of whole scores; one that ends before it starts is closed.
        lows, highs = np.full((n, positives), np.inf), np.full((n, positives), -np.inf)
        lows[anchor, window] = -(-least_percent * scores[anchor, window] // 100)
        highs[anchor, window] = most_percent * scores[anchor, window] // 100
        hard = _best(blocks, anchors, lows, highs, negatives, same_label=False)
        named = spark.createDataFrame(
            pa.table(
                {
                    "anchor": anchor,
                    "window": window.astype(np.int64),
                    "anchor_id": anchors.ids[anchor],
                    "positive_id": ids[anchor, window],
                    "positive_score": scores[anchor, window],
                }
            )
        )
        pairs = hard.join(named, ["anchor", "window"]).select(
            "anchor_id",
            "positive_id",
            "rank",
            F.col("vec_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
        # Written, so that a lost executor doesn't repeat earlier passes.
        found = found.union(pairs.checkpoint())
    return found
