"""Ordered per-device sequences that stay parallel when one device dominates.

Rules such as the 30-reading spike check, gap detection and episode grouping
need each device's readings in event order.  A window partitioned by device
alone would put a whole device history into one task, and one device may send
a large share of all rows.  Instead:

1. ``running_totals`` numbers rows (and counts flags) per device in event order
   by working inside (device, hour) chunks and adding each chunk's offset, taken
   from a small per-chunk count table with a window over chunks.
2. ``block_window`` cuts each device sequence into fixed-size blocks of
   ``block_size`` rows, copies the few neighbouring rows a frame needs from the
   adjacent blocks, evaluates the window per (device, block), and keeps only the
   block's own rows.  Every task is bounded by the block size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Event order of a device's readings: time with nulls last, then batch, then list position.
EVENT_ORDER = ("ts", "batch_id", "reading_pos")
DEFAULT_BLOCK_ROWS = 8_192
_LAST_CHUNK = 2**62


def event_order(cols=EVENT_ORDER) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def hour_chunk(ts: str = "ts", batch: str = "batch_id") -> Column:
    """Epoch hour of ``ts``; rows without a time follow in one chunk per batch, in order of batch."""
    hour = F.coalesce(F.floor(F.unix_seconds(F.col(ts)) / 3600), F.lit(_LAST_CHUNK))
    untimed = F.when(F.col(ts).isNull(), F.coalesce(F.col(batch).cast("string"), F.lit("\U0010ffff")))
    return F.struct(hour.alias("hour"), F.coalesce(untimed, F.lit("")).alias("batch"))


def running_totals(
    rows: DataFrame,
    key: str,
    totals: dict[str, Column],
    order: list[Column] | None = None,
    chunk: Column | None = None,
) -> DataFrame:
    """Add inclusive running sums per ``key`` in ``order`` for each ``totals`` expression.

    The work happens per (key, chunk); chunk offsets come from a per-chunk table
    that holds one row per device-hour.
    """
    order = order or event_order()
    chunk = chunk if chunk is not None else hour_chunk()
    tmp = rows.withColumn("_chunk", chunk)
    for name, expr in totals.items():
        tmp = tmp.withColumn(f"_v_{name}", expr)
    local_w = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for name in totals:
        tmp = tmp.withColumn(f"_l_{name}", F.sum(f"_v_{name}").over(local_w))
    sizes = tmp.groupBy(key, "_chunk").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in totals])
    chunk_w = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        key,
        "_chunk",
        *[F.coalesce(F.sum(f"_t_{n}").over(chunk_w), F.lit(0)).alias(f"_o_{n}") for n in totals],
    )
    out = tmp.join(offsets, [key, "_chunk"])
    for name in totals:
        out = out.withColumn(name, F.col(f"_o_{name}") + F.col(f"_l_{name}"))
    drop = ["_chunk"] + [f"_{p}_{n}" for n in totals for p in ("v", "l", "o")]
    return out.drop(*drop)


def with_sequence_index(
    rows: DataFrame, key: str = "device_id", order: list[Column] | None = None, name: str = "seq"
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in its device's event order."""
    out = running_totals(rows, key, {name: F.lit(1).cast("long")}, order)
    return out.withColumn(name, F.col(name) - 1)


def block_window(
    rows: DataFrame,
    build: Callable[[DataFrame, Window], DataFrame],
    key: str = "device_id",
    seq: str = "seq",
    before: int = 0,
    after: int = 0,
    block_size: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Evaluate window columns over each device's sequence in bounded blocks.

    ``build(df, w)`` adds columns using window functions over ``w``, which is
    partitioned by (key, block) and ordered by ``seq``; frames may reach at most
    ``before`` rows back and ``after`` rows ahead.  Rows copied in as context are
    removed afterwards, so the result has one row per input row.
    """
    if before >= block_size or after >= block_size:
        raise ValueError("frame reach must be smaller than the block size")
    block = F.floor(F.col(seq) / block_size)
    pos = F.col(seq) - block * block_size
    homes = [F.struct(block.alias("b"), F.lit(True).alias("home"))]
    if before:
        homes.append(F.when(pos >= block_size - before, F.struct((block + 1).alias("b"), F.lit(False).alias("home"))))
    if after:
        homes.append(F.when((pos < after) & (block > 0), F.struct((block - 1).alias("b"), F.lit(False).alias("home"))))
    copies = F.filter(F.array(*homes), lambda x: x.isNotNull())
    spread = rows.withColumn("_copy", F.explode(copies)).withColumn("_block", F.col("_copy.b"))
    w = Window.partitionBy(key, "_block").orderBy(seq)
    built = build(spread, w)
    return built.where(F.col("_copy.home")).drop("_copy", "_block")


def prior_max(
    rows: DataFrame,
    key: str,
    value: str,
    out: str,
    order: list[Column],
    chunk: Column,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same key strictly before each row.

    As in ``running_totals``, the running maximum is taken inside chunks and
    combined with the maximum of all earlier chunks from a per-chunk table.
    """
    tmp = rows.withColumn("_chunk", chunk)
    local_w = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    tmp = tmp.withColumn("_local", F.max(value).over(local_w))
    tops = tmp.groupBy(key, "_chunk").agg(F.max(value).alias("_top"))
    chunk_w = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tops.select(key, "_chunk", F.max("_top").over(chunk_w).alias("_before"))
    joined = tmp.join(offsets, [key, "_chunk"])
    return joined.withColumn(out, F.greatest("_local", "_before")).drop("_chunk", "_local", "_before")
