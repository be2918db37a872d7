"""Data-quality rules over curated readings.

R1 flags values outside 0..1000, R2 the FAULT state, R3 spikes beyond five
population standard deviations of the device's previous 30 readings, and R4
whole hours in which a frequently reporting device sent nothing.  Every rule
returns the same seven columns, at most one row per (device_id, ts); a flagged
reading stays in the curated data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmeter import schemas
from gridmeter.functions import ceil_hour, floor_hour, hour_text, python_float_text, two_decimal_text
from gridmeter.operators.sequence import DEFAULT_BLOCK_ROWS, block_window, running_totals

# Rule thresholds.
VALUE_MIN = 0.0
VALUE_MAX = 1000.0
SPIKE_HISTORY = 30
SPIKE_SIGMAS = 5.0
SILENCE_MAX_INTERVAL_S = 300

SEVERITY = {"R1": "error", "R2": "warning", "R3": "warning", "R4": "error"}


def _one_per_reading_time(hits: DataFrame) -> DataFrame:
    """Keep the hit with the smallest batch_id, then reading_pos, per (device_id, ts)."""
    w = Window.partitionBy("device_id", "ts").orderBy(
        F.col("batch_id").asc_nulls_last(), F.col("reading_pos").asc_nulls_last()
    )
    return hits.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1).drop("_k")


def anomaly_envelope(hits: DataFrame, rule_id: str, details: Column) -> DataFrame:
    """Tag rule hits with rule, severity and details in the shared anomaly layout."""
    return hits.select(
        F.lit(rule_id).alias("rule_id"),
        "device_id",
        "site_id",
        "ts",
        F.lit(SEVERITY[rule_id]).alias("severity"),
        F.col("batch_id").cast("string").alias("batch_id"),
        details.cast("string").alias("details"),
    )


def rule_out_of_range(curated: DataFrame, low: float = VALUE_MIN, high: float = VALUE_MAX) -> DataFrame:
    """R1: value below ``low`` or above ``high``; the bounds, null and NaN pass."""
    hits = curated.where((F.col("value") < low) | (F.col("value") > high))
    return anomaly_envelope(_one_per_reading_time(hits), "R1", python_float_text("value"))


def rule_fault_state(curated: DataFrame) -> DataFrame:
    """R2: state exactly ``FAULT`` (case-sensitive)."""
    hits = curated.where(F.col("state") == "FAULT")
    return anomaly_envelope(_one_per_reading_time(hits), "R2", F.lit("FAULT"))


def trailing_stats(
    curated: DataFrame, history: int = SPIKE_HISTORY, block_size: int = DEFAULT_BLOCK_ROWS, seq: str | None = None
) -> DataFrame:
    """Mean, population standard deviation and z-score of each reading's previous ``history`` values.

    ``mu`` and ``sigma`` are null unless ``history`` rows precede the reading in
    its device's event order and all of their values are known.  ``seq`` may name a column that numbers each
    device's readings in event order without gaps, from any start; it saves finding their order.
    """
    if seq:

        def over_known(df: DataFrame, w: Window) -> DataFrame:
            frame = w.rowsBetween(-history, -1)
            known = F.count("value").over(frame)
            return df.withColumns(
                {"_known": known, "_mu": F.avg("value").over(frame), "_sd": F.stddev_pop("value").over(frame)}
            )

        stats = block_window(curated, over_known, seq=seq, before=history, block_size=block_size)
        return _with_z(stats, F.col("_known") == history).drop("_known", seq)

    # Besides the position in the device sequence, count the unknown values up
    # to each row; the frame holds ``history`` known values exactly when it
    # starts at or after position ``history`` and no unknown value lies in it.
    indexed = running_totals(
        curated,
        "device_id",
        {"seq": F.lit(1).cast("long"), "_unknown": F.col("value").isNull().cast("long")},
    ).withColumn("seq", F.col("seq") - 1)

    def build(df: DataFrame, w: Window) -> DataFrame:
        frame = w.rowsBetween(-history, -1)
        unknown_before = F.col("_unknown") - F.col("value").isNull().cast("long")
        return (
            df.withColumn("_n", F.least(F.col("seq"), F.lit(history)))
            .withColumn(
                "_nv",
                F.lit(history)
                - (unknown_before - F.coalesce(F.lag("_unknown", history + 1).over(w), F.lit(0))),
            )
            .withColumn("_mu", F.avg("value").over(frame))
            .withColumn("_sd", F.stddev_pop("value").over(frame))
        )

    stats = block_window(indexed, build, before=history + 1, block_size=block_size)
    judged = (F.col("_n") == history) & (F.col("_nv") == history)
    return _with_z(stats, judged).drop("_n", "_nv", "seq", "_unknown")


def _with_z(stats: DataFrame, judged: Column) -> DataFrame:
    return (
        stats.withColumn("mu", F.when(judged, F.col("_mu")))
        .withColumn("sigma", F.when(judged, F.col("_sd")))
        .withColumn("z", F.when(F.col("sigma") != 0, (F.col("value") - F.col("mu")) / F.col("sigma")))
        .drop("_mu", "_sd")
    )


def rule_spike(
    curated: DataFrame,
    history: int = SPIKE_HISTORY,
    sigmas: float = SPIKE_SIGMAS,
    block_size: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """R3: ``sigma > 0`` and ``|value - mu| > sigmas * sigma``; details is the z-score to two places."""
    s = trailing_stats(curated, history, block_size)
    hits = s.where(
        F.col("value").isNotNull()
        & (F.col("sigma") > 0)
        & (F.abs(F.col("value") - F.col("mu")) > F.lit(sigmas) * F.col("sigma"))
    )
    return anomaly_envelope(_one_per_reading_time(hits), "R3", two_decimal_text("z"))


def observed_hours(curated: DataFrame) -> DataFrame:
    """Distinct (device_id, hour_utc) with at least one timed reading."""
    return (
        curated.where(F.col("ts").isNotNull())
        .select("device_id", floor_hour("ts").alias("hour_utc"))
        .distinct()
    )


def device_last_seen(curated: DataFrame) -> DataFrame:
    """Latest non-null event time per device present in the readings."""
    return curated.groupBy("device_id").agg(F.max("ts").alias("last_ts"))


def _frequent_reporters(devices: DataFrame, max_interval_s: int) -> DataFrame:
    """Devices checked for silence: ``device_id``, first full hour of service and their registry rows."""
    candidates = devices.where(
        (F.col("expected_interval_s") <= max_interval_s) & F.col("commissioned_at").isNotNull()
    ).select("device_id", "site_id", ceil_hour("commissioned_at").alias("_first"))
    # A device listed more than once has one service, from its earliest start.
    return candidates.groupBy("device_id").agg(
        F.min("_first").alias("_first"),
        F.collect_set(F.struct("_first", "site_id")).alias("_rows"),
    )


def _site_by_hour() -> Column:
    """The site of an hour, from the registry rows that have started by then."""
    covering = F.filter("_rows", lambda r: r["_first"] <= F.col("hour_utc"))
    return F.array_min(F.transform(covering, lambda r: r["site_id"]))


def silence_hour_grid(
    curated: DataFrame, devices: DataFrame, max_interval_s: int = SILENCE_MAX_INTERVAL_S
) -> DataFrame:
    """Hours each frequent reporter should cover, from commissioning (rounded up) to its last reading.

    Candidates are registry rows with ``expected_interval_s <= max_interval_s``
    and a commissioning time; the grid is built from one row per device, never
    from readings.  ``observed`` tells whether the hour has a reading.
    Returns ``device_id, hour_utc, site_id, observed``.
    """
    last = curated.where(F.col("ts").isNotNull()).groupBy("device_id").agg(
        floor_hour(F.max("ts")).alias("_last")
    )
    starts = _frequent_reporters(devices, max_interval_s)
    bounds = last.join(starts, "device_id", "inner").where(F.col("_first") <= F.col("_last"))
    hours = bounds.select(
        "device_id", "_rows", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 HOUR"))).alias("hour_utc")
    )
    grid = hours.select("device_id", "hour_utc", _site_by_hour().alias("site_id"))
    seen = observed_hours(curated).withColumn("observed", F.lit(True))
    return grid.join(seen, ["device_id", "hour_utc"], "left").select(
        "device_id", "hour_utc", "site_id", F.coalesce(F.col("observed"), F.lit(False)).alias("observed")
    )


def rule_silence(
    curated: DataFrame, devices: DataFrame, max_interval_s: int = SILENCE_MAX_INTERVAL_S
) -> DataFrame:
    """R4: one row per hour of :func:`silence_hour_grid` without any reading of the device.

    Only the gaps between neighbouring observed hours are listed, so the work follows the hours
    with readings and the silent ones, not the length of each device's service.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    seen = observed_hours(curated).join(_frequent_reporters(devices, max_interval_s), "device_id")
    earlier = F.lag("hour_utc").over(Window.partitionBy("device_id").orderBy("hour_utc"))
    gaps = (
        seen.where(F.col("hour_utc") >= F.col("_first"))
        .withColumn("_from", F.coalesce(earlier + hour, "_first"))
        .where(F.col("_from") < F.col("hour_utc"))
    )
    silent = gaps.select("device_id", "_rows", F.explode(F.sequence("_from", F.col("hour_utc") - hour, hour)).alias("hour_utc"))
    hits = silent.select(
        "device_id",
        _site_by_hour().alias("site_id"),
        F.col("hour_utc").alias("ts"),
        F.lit(None).cast("string").alias("batch_id"),
    )
    return anomaly_envelope(hits, "R4", hour_text("ts"))


def reading_rule_hits(
    curated: DataFrame, block_size: int = DEFAULT_BLOCK_ROWS, seq: str | None = None
) -> DataFrame:
    """R1, R2 and R3 from one pass: the trailing statistics carry every reading, each
    reading is tagged with the rules it breaks, and one window keeps the smallest
    batch_id, then reading_pos, per (rule_id, device_id, ts)."""
    s = trailing_stats(curated, block_size=block_size, seq=seq)
    r1 = (F.col("value") < VALUE_MIN) | (F.col("value") > VALUE_MAX)
    r2 = F.col("state") == "FAULT"
    r3 = (
        F.col("value").isNotNull()
        & (F.col("sigma") > 0)
        & (F.abs(F.col("value") - F.col("mu")) > F.lit(SPIKE_SIGMAS) * F.col("sigma"))
    )
    rules = F.filter(
        F.array(F.when(r1, F.lit("R1")), F.when(r2, F.lit("R2")), F.when(r3, F.lit("R3"))),
        lambda r: r.isNotNull(),
    )
    hits = s.withColumn("_rules", rules).where(F.size("_rules") > 0).withColumn("rule_id", F.explode("_rules"))
    w = Window.partitionBy("rule_id", "device_id", "ts").orderBy(
        F.col("batch_id").asc_nulls_last(), F.col("reading_pos").asc_nulls_last()
    )
    first = hits.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1)
    rule = F.col("rule_id")
    details = (
        F.when(rule == "R1", python_float_text("value"))
        .when(rule == "R2", F.lit("FAULT"))
        .otherwise(two_decimal_text("z"))
    )
    severity = F.when(rule == "R1", F.lit(SEVERITY["R1"])).otherwise(F.lit(SEVERITY["R2"]))
    return first.select(
        "rule_id",
        "device_id",
        "site_id",
        "ts",
        severity.alias("severity"),
        F.col("batch_id").cast("string").alias("batch_id"),
        details.alias("details"),
    )


def detect_anomalies(
    curated: DataFrame, devices: DataFrame, block_size: int = DEFAULT_BLOCK_ROWS, seq: str | None = None
) -> DataFrame:
    """All four rules in one table; a reading may appear under several rules.

    ``seq`` is as in :func:`trailing_stats`.
    """
    out = reading_rule_hits(curated, block_size, seq).unionByName(rule_silence(curated, devices))
    return out.select(*schemas.ANOMALY_COLUMNS)
