"""From delivered batches to curated readings.

``dedup_batches`` keeps the first copy of each batch in file order,
``explode_readings`` flattens and types the readings, and ``curate_readings``
drops those taken before their device's commissioning.  The batch-level
deduplication runs before the explode, and its shuffle moves only batches that may have copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmeter import schemas
from gridmeter.functions import parse_instant

# Position of a copy in the landing area: earlier file (binary text order), then earlier line.
FILE_ORDER = ["source_file", "line_number"]

# Bins of hashed keys.  Bins that hold wanted keys are broadcast, so their number bounds what is sent.
KEY_BINS = 1 << 22


def _bin(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(KEY_BINS)).cast("int").alias("_bin")


def split_by_bins(rows: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that may have a key of ``wanted``, and rows that surely have none; neither are moved."""
    hashed = F.xxhash64(*wanted.columns)
    marked = F.broadcast(wanted.select(_bin(hashed)).distinct())
    binned = rows.withColumn("_bin", _bin(hashed))
    return binned.join(marked, "_bin", "left_semi").drop("_bin"), binned.join(marked, "_bin", "left_anti").drop("_bin")


def with_keys(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows whose values in all columns of ``wanted`` stand there in one row; nulls are equal.

    Rows in bins without a wanted key are left out before the others are shuffled to compare their keys.
    """
    keys = wanted.columns
    hashed = F.xxhash64(*keys)
    likely, _ = split_by_bins(rows, wanted)
    named = wanted.select(hashed.alias("_hash"), *[F.col(c).alias(f"_wanted_{c}") for c in keys])
    same = F.col("_row_hash") == F.col("_hash")
    for c in keys:
        same &= F.col(c).eqNullSafe(F.col(f"_wanted_{c}"))
    return likely.withColumn("_row_hash", hashed).join(named, same, "left_semi").drop("_row_hash")


def dedup_batches(
    batches: DataFrame, key: str = "batch_id", order: list[str] | None = None, known: DataFrame | None = None
) -> DataFrame:
    """One row per ``batch_id``: the copy with the smallest ``(source_file, line_number)``.

    Payload, emptiness and ``ingested_at`` play no part.  Ids that stand in ``known`` are left out; a missing id never
    counts as known.  Most batches come once, so only ids are counted at
    first, by their hashes.  Hashes that come again mark their bins, and only batches of marked bins are
    shuffled to find the first copy; the others stay where they are read.  The bins bound what is broadcast.
    """
    order = order or FILE_ORDER
    hashed = F.xxhash64(key)
    ids = batches.select(hashed.alias("_hash"))
    if known is not None:
        ids = ids.unionByName(known.select(hashed.alias("_hash")))
    repeated = ids.groupBy("_hash").agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    marked = F.broadcast(repeated.select(_bin(F.col("_hash"))).distinct())
    binned = batches.withColumn("_bin", _bin(hashed))
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    copies = binned.join(marked, "_bin", "left_semi").withColumn("_copy", F.row_number().over(w))
    first = copies.where(F.col("_copy") == 1).drop("_copy")
    if known is not None:
        likely = known.select(key, _bin(hashed)).join(marked, "_bin", "left_semi")
        first = first.join(likely, key, "left_anti")
    return binned.join(marked, "_bin", "left_anti").unionByName(first).select(*batches.columns)


def empty_batches(winners: DataFrame) -> DataFrame:
    """Winners delivered with an empty readings list; a null list is not empty."""
    return winners.where(F.size("readings") == 0).drop("readings")


def non_nan(c: Column) -> Column:
    """NaN as null, so that range checks and averages skip it."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def explode_readings(
    winners: DataFrame, extra_batch: Sequence[str] = (), extra_reading: Sequence[str] = ()
) -> DataFrame:
    """One typed row per element of each winner's readings list.

    Null and empty lists give no rows.  ``reading_pos`` is the 0-based index in
    the list, ``ts`` the parsed UTC instant, and a NaN ``value`` becomes null.
    Extra batch and reading fields follow the declared ones.
    """
    batch_cols = [c for c in schemas.BATCH_COLUMNS if c != "readings" and c in winners.columns]
    exploded = winners.select(*batch_cols, *extra_batch, F.posexplode("readings").alias("reading_pos", "r"))
    return exploded.select(
        *batch_cols,
        F.col("reading_pos").cast("int").alias("reading_pos"),
        parse_instant(F.col("r.ts")).alias("ts"),
        non_nan(F.col("r.value")).alias("value"),
        F.col("r.rate").alias("rate"),
        F.col("r.state").alias("state"),
        F.col("r.temperature").alias("temperature"),
        *extra_batch,
        *[F.col("r")[name].alias(name) for name in extra_reading],
    )


def _with_commissioning(readings: DataFrame, devices: DataFrame) -> DataFrame:
    registry = devices.select("device_id", F.col("commissioned_at").alias("_commissioned_at"))
    return readings.join(registry, "device_id", "left")


def _before_commissioning() -> Column:
    return F.coalesce(F.col("ts") < F.col("_commissioned_at"), F.lit(False))


def split_commissioning(readings: DataFrame, devices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Match readings to every registry row of their device; return ``(kept, dropped)``.

    A reading is dropped when both times are known and ``ts < commissioned_at``.
    Unregistered devices and null times are kept.  A device listed twice gives
    each reading twice, as a plain join does.
    """
    matched = _with_commissioning(readings, devices)
    cols = [c for c in readings.columns]
    kept = matched.where(~_before_commissioning()).select(*cols)
    dropped = matched.where(_before_commissioning()).select(
        *cols, F.col("_commissioned_at").alias("commissioned_at")
    )
    return kept, dropped


def curate_readings(
    winners: DataFrame, devices: DataFrame, extra_batch: Sequence[str] = (), extra_reading: Sequence[str] = ()
) -> DataFrame:
    """Curated readings: exploded winners minus readings taken before commissioning."""
    kept, _ = split_commissioning(explode_readings(winners, extra_batch, extra_reading), devices)
    declared = [c for c in schemas.CURATED_COLUMNS if c in kept.columns]
    return kept.select(*declared, *extra_batch, *extra_reading)


def pre_commissioning_dropped(winners: DataFrame, devices: DataFrame) -> DataFrame:
    """The (reading, registry row) pairs that curation removes."""
    _, dropped = split_commissioning(explode_readings(winners), devices)
    return dropped.select("batch_id", "device_id", "reading_pos", "ts", "commissioned_at")
