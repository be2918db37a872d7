"""Reports derived from the curated readings, the hourly usage and the bills.

They answer operational questions: what billing leaves out, which batches were
retried or arrived out of order, which devices moved, went quiet or lost
readings before commissioning, and how usage and anomalies roll up by day,
month, site and device type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmeter.functions import epoch_seconds, floor_hour, parse_instant, seconds_between, utc_day
from gridmeter.operators import metering
from gridmeter.operators.curation import with_keys
from gridmeter.operators.sequence import (
    DEFAULT_BLOCK_ROWS,
    block_window,
    event_order,
    prior_max,
    running_totals,
    with_sequence_index,
)

# ---------------------------------------------------------------- billing gaps


def unpriced_usage(hourly: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Hourly rows billing leaves out: no rate row for the exact device type, or no site."""
    priced = rate_card.select("device_type").distinct().withColumn("_priced", F.lit(True))
    rows = hourly.join(priced, "device_type", "left")
    return rows.where(F.col("_priced").isNull() | F.col("site_id").isNull()).select(
        "device_id", "site_id", "device_type", "hour_utc", "samples_count", "delivered_units"
    )


def usage_audit(hourly: DataFrame) -> DataFrame:
    """Device-hours whose units are null because of a missing rate, or negative."""
    issue = (
        F.when((F.col("samples_count") >= 2) & F.col("delivered_units").isNull(), F.lit("null_units"))
        .when(F.col("delivered_units") < 0, F.lit("negative_units"))
    )
    return hourly.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "device_id", "hour_utc", "issue", "site_id", "samples_count", "delivered_units"
    )


# ---------------------------------------------------------------- deliveries


def _positions(batches: DataFrame) -> DataFrame:
    """Batches with ``_rank``: dense rank of the copy's file position within its batch_id."""
    w = Window.partitionBy("batch_id").orderBy("source_file", "line_number")
    return batches.withColumn("_rank", F.dense_rank().over(w))


def retry_report(batches: DataFrame) -> DataFrame:
    """Batches found at two or more file positions: copies, winner and how the copies disagree."""
    w_all = Window.partitionBy("batch_id").orderBy("source_file", "line_number").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Few batches come twice; the keys alone say which, before any payload is sorted.
    place = F.struct("source_file", "line_number")
    places = batches.groupBy("batch_id").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = places.where(F.col("first") < F.col("last")).alias("repeated")
    batches = batches.alias("batch").join(repeated, F.expr("batch.batch_id <=> repeated.batch_id"), "left_semi")
    payload = F.struct("device_id", "site_id", "device_type", "readings")
    ranked = (
        _positions(batches)
        .withColumn("_payload", payload)
        .withColumn("_win_payload", F.first("_payload").over(w_all))
        .withColumn("_win_ingested", F.first("ingested_at").over(w_all))
    )
    loser = F.col("_rank") > 1
    g = ranked.groupBy("batch_id").agg(
        F.max("_rank").cast("long").alias("copies"),
        F.min_by("device_id", "_rank").alias("device_id"),
        F.min_by("source_file", "_rank").alias("winner_file"),
        F.min_by("line_number", "_rank").alias("winner_line"),
        F.min_by(F.coalesce(F.size("readings") == 0, F.lit(False)), "_rank").alias("winner_empty"),
        F.max(loser & ~F.col("_payload").eqNullSafe(F.col("_win_payload"))).alias("payload_differs"),
        F.max(loser & (F.col("ingested_at") < F.col("_win_ingested"))).alias("loser_claims_earlier"),
    )
    return g.where(F.col("copies") >= 2).select(
        "batch_id",
        "device_id",
        "copies",
        "winner_file",
        "winner_line",
        "winner_empty",
        F.coalesce("payload_differs", F.lit(False)).alias("payload_differs"),
        F.coalesce("loser_claims_earlier", F.lit(False)).alias("loser_claims_earlier"),
    )


def summarise_readings(batches: DataFrame) -> DataFrame:
    """Batches with ``n_readings``, ``first_ts`` and ``last_ts`` in place of their readings.

    Taken before deduplication, this reads only the readings' times and keeps them out of shuffles.
    """
    times = F.transform(F.col("readings.ts"), parse_instant)
    return batches.select(
        *[c for c in batches.columns if c != "readings"],
        F.greatest(F.size("readings.ts"), F.lit(0)).alias("n_readings"),
        F.array_min(times).alias("first_ts"),
        F.array_max(times).alias("last_ts"),
    )


def arrival_file_profile(batches: DataFrame) -> DataFrame:
    """Per landed file: lines, batches, retry copies, readings and devices; exact repeats once."""
    w_pos = Window.partitionBy("batch_id", "source_file", "line_number").orderBy("ingested_at")
    slim = batches.select(
        "batch_id",
        "source_file",
        "line_number",
        "ingested_at",
        "device_id",
        F.greatest(F.size("readings.ts"), F.lit(0)).alias("n_readings"),
    )
    once = _positions(slim).withColumn("_dup", F.row_number().over(w_pos)).where(F.col("_dup") == 1)
    return once.groupBy("source_file").agg(
        F.count_distinct("line_number").alias("lines"),
        F.count_distinct("batch_id").alias("batches"),
        F.count_if(F.col("_rank") > 1).alias("retry_copies"),
        F.coalesce(F.sum("n_readings"), F.lit(0)).cast("long").alias("readings"),
        F.count_distinct("device_id").alias("devices"),
    )


def out_of_order_batches(winners: DataFrame) -> DataFrame:
    """Winners (with summarised readings) older in part than what the same device delivered earlier in file order."""
    rows = winners.select(
        "batch_id",
        "device_id",
        "source_file",
        "line_number",
        F.col("first_ts").alias("min_ts"),
        F.col("last_ts").alias("_max_ts"),
    )
    # Files are the chunks: per device, the running maximum is carried from file to file.
    with_prior = prior_max(
        rows,
        "device_id",
        "_max_ts",
        "prior_max_ts",
        order=[F.col("line_number").asc()],
        chunk=F.col("source_file"),
    )
    hits = with_prior.where(F.col("min_ts") < F.col("prior_max_ts"))
    return hits.select(
        "batch_id",
        "device_id",
        "source_file",
        "line_number",
        "min_ts",
        "prior_max_ts",
        seconds_between("min_ts", "prior_max_ts").alias("behind_seconds"),
    )


def batch_delays(winners: DataFrame) -> DataFrame:
    """Winners (with summarised readings) that have a timed one: ``device_type, delay`` (seconds, to the millisecond), ``day``."""
    rows = winners.select("device_type", parse_instant("ingested_at").alias("_arrival"), F.col("last_ts").alias("_last"))
    rows = rows.where(F.col("_last").isNotNull())
    delay = (F.unix_millis("_arrival") - F.unix_millis("_last")) / F.lit(1000.0)
    return rows.select("device_type", delay.alias("delay"), utc_day("_last").alias("day"))


def nearest_rank_percentiles(
    rows: DataFrame, keys: list[str], value: str, qs: dict[str, float], coarse: float = 1.0
) -> DataFrame:
    """Exact nearest-rank percentiles per group: the least value with at least q of the group at or below it.

    No group is ever sorted in one task.  Values are first counted per group
    and coarse bucket (``floor(value / coarse)``), a map-side-combined
    aggregation; running counts over each group's buckets locate the bucket
    holding each target rank; only that bucket's distinct values are then
    counted and ranked.  Returns ``keys``, ``_count``, ``_max`` and one column
    per percentile.
    """
    bucket = F.floor(F.col(value) / F.lit(coarse))
    hist = rows.groupBy(*keys, bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_c"), F.max(value).alias("_top"))
    w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    cum = hist.select(
        *keys,
        "_bucket",
        "_c",
        (F.sum("_c").over(w) - F.col("_c")).alias("_before"),
        F.sum("_c").over(whole).alias("_count"),
        F.max("_top").over(whole).alias("_max"),
    )
    # For each percentile, the bucket holding rank ceil(q * n) and the rank within it.
    targets = None
    for name, q in qs.items():
        rank = F.greatest(F.ceil(F.lit(q) * F.col("_count")), F.lit(1))
        t = cum.where((F.col("_before") < rank) & (rank <= F.col("_before") + F.col("_c"))).select(
            *keys, "_bucket", F.lit(name).alias("_q"), (rank - F.col("_before")).alias("_r")
        )
        targets = t if targets is None else targets.unionByName(t)
    # Distinct values inside the target buckets only, with their running counts.
    inside = rows.withColumn("_bucket", bucket).join(targets.select(*keys, "_bucket").distinct(), [*keys, "_bucket"], "left_semi")
    values = inside.groupBy(*keys, "_bucket", value).agg(F.count(F.lit(1)).alias("_vc"))
    vw = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    values = values.withColumn("_upto", F.sum("_vc").over(vw))
    picked = targets.join(values, [*keys, "_bucket"]).where(
        (F.col("_upto") >= F.col("_r")) & (F.col("_upto") - F.col("_vc") < F.col("_r"))
    )
    wide = picked.groupBy(*keys).pivot("_q", list(qs)).agg(F.first(value))
    totals = cum.select(*keys, "_count", "_max").distinct()
    return totals.join(wide, keys, "left")


def ingest_delay_daily(winners: DataFrame) -> DataFrame:
    """Delivery delay per device type and day: count, exact p50 and p95, maximum."""
    p = nearest_rank_percentiles(batch_delays(winners), ["device_type", "day"], "delay", {"p50": 0.5, "p95": 0.95})
    return p.select(
        "device_type", "day", F.col("_count").cast("long").alias("batches"), "p50", "p95", F.col("_max").alias("max_delay")
    )


# ---------------------------------------------------------------- registry and devices


def unregistered_devices(winners: DataFrame, devices: DataFrame) -> DataFrame:
    """Devices among winners (with summarised readings) that the registry does not list, with what they sent."""
    registry = devices.select("device_id").distinct()
    rows = winners.join(registry, "device_id", "left_anti")
    return rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("n_readings").cast("long").alias("readings"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def site_relocations(curated: DataFrame, devices: DataFrame) -> DataFrame:
    """Devices reporting under two or more sites: volume and period under each site."""
    per_site = curated.groupBy("device_id", "site_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    sites = per_site.withColumn("_sites", F.count(F.lit(1)).over(Window.partitionBy("device_id")))
    moved = sites.where(F.col("_sites") >= 2)
    reg_pairs = devices.select("device_id", "site_id").distinct().withColumn("_pair", F.lit(True))
    reg_ids = devices.select("device_id").distinct().withColumn("_known", F.lit(True))
    out = moved.join(reg_pairs, ["device_id", "site_id"], "left").join(reg_ids, "device_id", "left")
    flag = F.when(F.col("_known").isNull(), F.lit(None).cast("boolean")).otherwise(F.col("_pair").isNotNull())
    return out.select("device_id", "site_id", "readings", "first_ts", "last_ts", flag.alias("registry_site"))


def registry_validation(devices: DataFrame) -> DataFrame:
    """Registry issues per device: repeats, conflicting repeats and missing values."""
    row = F.struct(*devices.columns)
    g = devices.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(row).alias("distinct_rows"),
        F.count_if(F.col("commissioned_at").isNull()).alias("null_commissioned_at"),
        F.count_if(F.col("expected_interval_s").isNull()).alias("null_expected_interval"),
        F.count_if(F.col("site_id").isNull()).alias("null_site"),
        F.count_if(F.col("device_type").isNull()).alias("null_type"),
    )
    issues = g.select(
        "device_id",
        F.explode(
            F.array(
                F.struct(F.lit("repeated_device").alias("issue"), F.when(F.col("n") >= 2, F.col("n")).alias("rows")),
                F.struct(
                    F.lit("conflicting_rows").alias("issue"),
                    F.when(F.col("distinct_rows") > 1, F.col("n")).alias("rows"),
                ),
                *[
                    F.struct(F.lit(c).alias("issue"), F.when(F.col(c) > 0, F.col(c)).alias("rows"))
                    for c in ("null_commissioned_at", "null_expected_interval", "null_site", "null_type")
                ],
            )
        ).alias("i"),
    )
    return issues.where(F.col("i.rows").isNotNull()).select(
        "device_id", F.col("i.issue").alias("issue"), F.col("i.rows").cast("long").alias("rows")
    )


def rate_card_validation(rate_card: DataFrame, devices: DataFrame, winners: DataFrame) -> DataFrame:
    """Rate card issues per device type: repeats, conflicts, types without price, unused prices."""
    rates = rate_card.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("rate_rows"),
        F.count_distinct(F.to_json(F.struct("unit_price", "currency"))).alias("prices"),
    )
    used = (
        winners.groupBy("device_type").agg(F.count(F.lit(1)).alias("batches"))
        .join(devices.select("device_type").distinct().withColumn("_registered", F.lit(True)), "device_type", "full")
    )
    both = rates.join(used, "device_type", "full")
    in_use = F.col("batches").isNotNull() | F.col("_registered").isNotNull()
    has_price = F.col("rate_rows").isNotNull()
    issues = both.select(
        "device_type",
        F.explode(
            F.array(
                F.struct(
                    F.lit("repeated_price").alias("issue"),
                    F.when(F.col("rate_rows") >= 2, F.col("rate_rows")).alias("rows"),
                ),
                F.struct(
                    F.lit("conflicting_price").alias("issue"),
                    F.when(F.col("prices") > 1, F.col("rate_rows")).alias("rows"),
                ),
                F.struct(
                    F.lit("unpriced_type").alias("issue"),
                    F.when(in_use & ~has_price, F.coalesce(F.col("batches"), F.lit(0))).alias("rows"),
                ),
                F.struct(
                    F.lit("unused_price").alias("issue"),
                    F.when(has_price & ~in_use, F.col("rate_rows")).alias("rows"),
                ),
            )
        ).alias("i"),
    )
    return issues.where(F.col("i.rows").isNotNull()).select(
        "device_type", F.col("i.issue").alias("issue"), F.col("i.rows").cast("long").alias("rows")
    )


def commissioning_audit(exploded: DataFrame, devices: DataFrame) -> DataFrame:
    """Per registered device: commissioning, first reading, readings lost before commissioning."""
    reg = devices.groupBy("device_id").agg(F.min("commissioned_at").alias("commissioned_at"))
    reg_small = reg
    seen = exploded.select("device_id", "ts").join(reg_small, "device_id", "inner")
    before = F.col("ts") < F.col("commissioned_at")
    at_or_after = F.col("ts") >= F.col("commissioned_at")
    stats = seen.groupBy("device_id").agg(
        F.min("ts").alias("first_reading_ts"),
        F.count_if(before).alias("readings_before"),
        F.min(F.when(at_or_after, F.col("ts"))).alias("_first_kept"),
    )
    out = reg.join(stats, "device_id", "left")
    first_kept = F.when(F.col("commissioned_at").isNull(), F.col("first_reading_ts")).otherwise(F.col("_first_kept"))
    return out.select(
        "device_id",
        "commissioned_at",
        "first_reading_ts",
        F.coalesce("readings_before", F.lit(0)).cast("long").alias("readings_before"),
        first_kept.alias("first_kept_ts"),
    )


def stale_devices(curated: DataFrame, devices: DataFrame, silent_hours: float = 24.0) -> DataFrame:
    """Devices silent for more than ``silent_hours`` before the latest reading in the data."""
    latest = curated.agg(F.max("ts")).scalar()
    last = curated.groupBy("device_id").agg(F.max("ts").alias("last_ts"))
    registered = devices.select("device_id").distinct().withColumn("registered", F.lit(True))
    every = last.join(registered, "device_id", "full")
    hours = (F.unix_micros(latest) - F.unix_micros("last_ts")) / F.lit(3_600_000_000.0)
    stale = F.col("last_ts").isNull() | (
        F.unix_micros("last_ts") < F.unix_micros(latest) - F.lit(int(silent_hours * 3_600_000_000))
    )
    return every.where(stale).select(
        "device_id",
        "last_ts",
        hours.alias("hours_silent"),
        F.coalesce("registered", F.lit(False)).alias("registered"),
    )


def device_intervals(devices: DataFrame) -> DataFrame:
    """Least non-null expected interval per registered device."""
    return devices.where(F.col("expected_interval_s").isNotNull()).groupBy("device_id").agg(
        F.min("expected_interval_s").alias("expected_interval_s")
    )


# ---------------------------------------------------------------- device sequences


def next_readings(curated: DataFrame, block_size: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Timed readings with the device's next timed reading across hours: ``next_ts``."""
    timed = with_sequence_index(curated.where(F.col("ts").isNotNull()))

    def build(df: DataFrame, w: Window) -> DataFrame:
        return df.withColumn("next_ts", F.lead("ts").over(w))

    return block_window(timed, build, after=1, block_size=block_size)


def reading_gaps(curated: DataFrame, devices: DataFrame, factor: float = 3.0, block_size: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Consecutive readings further apart than ``factor`` times the device's expected interval."""
    pairs = next_readings(curated, block_size).where(F.col("next_ts").isNotNull())
    rows = pairs.join(device_intervals(devices), "device_id", "inner")
    micros = F.unix_micros("next_ts") - F.unix_micros("ts")
    hits = rows.where(micros > F.lit(factor * 1_000_000) * F.col("expected_interval_s"))
    return hits.select(
        "device_id",
        F.col("ts").alias("gap_start"),
        F.col("next_ts").alias("gap_end"),
        seconds_between("ts", "next_ts").alias("gap_seconds"),
        "expected_interval_s",
    )


def interval_compliance_daily(
    curated: DataFrame, devices: DataFrame, factor: float = 1.5, block_size: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Per device and day: reading intervals, and how many kept within ``factor`` times the expected interval."""
    pairs = next_readings(curated, block_size).where(F.col("next_ts").isNotNull())
    rows = pairs.join(device_intervals(devices), "device_id", "inner")
    micros = F.unix_micros("next_ts") - F.unix_micros("ts")
    on_time = micros <= F.lit(factor * 1_000_000) * F.col("expected_interval_s")
    g = rows.groupBy("device_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(on_time).alias("on_time")
    )
    return g.select("device_id", "day", "pairs", "on_time", (F.col("on_time") / F.col("pairs")).alias("share"))


def fault_episodes(curated: DataFrame) -> DataFrame:
    """Maximal runs of consecutive FAULT readings per device, across batches, hours and gaps."""
    timed = curated.where(F.col("ts").isNotNull())
    is_fault = F.coalesce(F.col("state") == "FAULT", F.lit(False))
    counted = running_totals(
        timed.withColumn("_fault", is_fault), "device_id", {"_seq": F.lit(1).cast("long"), "_faults": is_fault.cast("long")}
    )
    # Within a run both counters advance together, so their difference names the run.
    runs = counted.where(F.col("_fault")).withColumn("_run", F.col("_seq") - F.col("_faults"))
    g = runs.groupBy("device_id", "_run").agg(
        F.min_by("ts", "_seq").alias("start_ts"),
        F.max_by("ts", "_seq").alias("end_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.min_by("batch_id", "_seq").alias("first_batch_id"),
    )
    return g.select("device_id", "start_ts", "end_ts", "readings", "first_batch_id")


def _site_stays(timed: DataFrame) -> DataFrame:
    """Runs of readings under one site within each device-hour, numbered in event order by ``_stay``.

    Most device-hours have one site, and are summed up where their readings are read.  Only the readings of the
    others are put in order.
    """
    figures = [
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("readings"),
    ]
    hour = ["device_id", "hour_utc"]
    whole = Window.partitionBy(*hour)
    by_site = timed.groupBy(*hour, "site_id").agg(*figures).withColumn("_sites", F.count(F.lit(1)).over(whole))
    settled = by_site.where(F.col("_sites") == 1).withColumn("_stay", F.lit(1).cast("long")).drop("_sites")

    in_order = whole.orderBy(*event_order())
    moving = with_keys(timed, by_site.where(F.col("_sites") > 1).select(*hour).distinct())
    starts = (F.row_number().over(in_order) == 1) | ~F.col("site_id").eqNullSafe(F.lag("site_id").over(in_order))
    numbered = moving.withColumn("_start", starts.cast("long")).withColumn("_stay", F.sum("_start").over(
        in_order.rowsBetween(Window.unboundedPreceding, 0)
    ))
    return settled.unionByName(numbered.groupBy(*hour, "site_id", "_stay").agg(*figures))


def device_site_timeline(curated: DataFrame) -> DataFrame:
    """Periods during which each device reported under one site, numbered from 1 in order of time."""
    timed = curated.where(F.col("ts").isNotNull()).select(
        "device_id", "site_id", "ts", "batch_id", "reading_pos", floor_hour("ts").alias("hour_utc")
    )
    # At most one row per device-hour and change of site goes through these windows.
    by_device = Window.partitionBy("device_id").orderBy("hour_utc", "_stay")
    starts = (F.row_number().over(by_device) == 1) | ~F.col("site_id").eqNullSafe(F.lag("site_id").over(by_device))
    numbered = _site_stays(timed).withColumn("_start", starts.cast("long")).withColumn(
        "period", F.sum("_start").over(by_device.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("device_id", "period", "site_id").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("readings").alias("readings")
    )


def active_sessions(curated: DataFrame, max_gap_s: int = 900, block_size: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Runs of consecutive ACTIVE readings per device, broken by another state or a wait over ``max_gap_s``."""
    timed = with_sequence_index(curated.where(F.col("ts").isNotNull()))

    def build(df: DataFrame, w: Window) -> DataFrame:
        return df.withColumn("_prev_ts", F.lag("ts").over(w)).withColumn("_prev_state", F.lag("state").over(w))

    linked = block_window(timed, build, before=1, block_size=block_size)
    active = F.coalesce(F.col("state") == "ACTIVE", F.lit(False))
    prev_active = F.coalesce(F.col("_prev_state") == "ACTIVE", F.lit(False))
    waited = F.unix_micros("ts") - F.unix_micros("_prev_ts") > F.lit(max_gap_s * 1_000_000)
    starts = active & (F.col("_prev_ts").isNull() | ~prev_active | waited)
    numbered = running_totals(
        linked.withColumn("_active", active),
        "device_id",
        {"_session": starts.cast("long")},
        order=[F.col("seq").asc()],
    )
    g = numbered.where(F.col("_active")).groupBy("device_id", "_session").agg(
        F.min_by("ts", "seq").alias("session_start"),
        F.max_by("ts", "seq").alias("session_end"),
        F.count(F.lit(1)).alias("readings"),
    )
    return g.select(
        "device_id",
        "session_start",
        "session_end",
        "readings",
        (epoch_seconds("session_end") - epoch_seconds("session_start")).cast("long").alias("duration_seconds"),
    )


# ---------------------------------------------------------------- calendar rollups


def state_counts_pivot(curated: DataFrame) -> DataFrame:
    """Readings per site and day, split by exact state; ``other`` holds null and any other text."""
    rows = curated.where(F.col("ts").isNotNull())
    states = {"active": "ACTIVE", "idle": "IDLE", "fault": "FAULT"}
    g = rows.groupBy("site_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("state") == v).alias(k) for k, v in states.items()],
    )
    return g.select(
        "site_id", "day", *states, (F.col("_n") - F.col("active") - F.col("idle") - F.col("fault")).alias("other")
    )


def hour_of_day_profile(hourly: DataFrame) -> DataFrame:
    """Average units and active seconds per device-hour by device type and UTC hour of day."""
    return hourly.groupBy("device_type", F.hour("hour_utc").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("device_hours"),
        F.avg("delivered_units").alias("avg_units"),
        F.avg("active_seconds").alias("avg_active_seconds"),
    )


def temperature_hourly_stats(curated: DataFrame) -> DataFrame:
    """Temperature count, mean, least and greatest per device and hour."""
    rows = curated.where(F.col("ts").isNotNull() & F.col("temperature").isNotNull())
    return rows.groupBy("device_id", floor_hour("ts").alias("hour_utc")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("temp_avg"),
        F.min("temperature").alias("temp_min"),
        F.max("temperature").alias("temp_max"),
    )


def state_time_breakdown(segments: DataFrame) -> DataFrame:
    """Seconds and segments per device, hour and the segment's starting state."""
    return segments.groupBy("device_id", "hour_utc", "state").agg(
        F.sum("dt_seconds").cast("long").alias("seconds"), F.count(F.lit(1)).alias("segments")
    )


def site_daily_bill(billing: DataFrame) -> DataFrame:
    """Daily units, amount and billed hours per site and currency."""
    return billing.groupBy("site_id", utc_day("hour_utc").alias("day"), "currency").agg(
        F.sum("total_delivered_units").alias("total_delivered_units"),
        F.sum("amount").alias("amount"),
        F.count_distinct("hour_utc").alias("billed_hours"),
    )


def site_monthly_invoice(billing: DataFrame) -> DataFrame:
    """Monthly invoice lines per site, device type and currency."""
    return billing.groupBy(
        "site_id", F.date_format("hour_utc", "yyyy-MM").alias("month"), "device_type", "currency"
    ).agg(F.sum("total_delivered_units").alias("units"), F.sum("amount").alias("amount"))


def device_daily_usage(hourly: DataFrame) -> DataFrame:
    """Daily samples, units, active seconds and reporting hours per device."""
    return hourly.groupBy("device_id", utc_day("hour_utc").alias("day")).agg(
        F.sum("samples_count").cast("long").alias("samples"),
        F.sum("delivered_units").alias("delivered_units"),
        F.sum("active_seconds").cast("long").alias("active_seconds"),
        F.count(F.lit(1)).alias("hours_reported"),
    )


def usage_rollup_site_type_day(hourly: DataFrame) -> DataFrame:
    """Daily units and devices per site and type, per site, and over all sites."""
    rows = hourly.withColumn("day", utc_day("hour_utc"))
    g = rows.rollup("day", "site_id", "device_type").agg(
        F.sum("delivered_units").alias("delivered_units"),
        F.count_distinct("device_id").alias("devices"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, F.lit("site_type")).when(F.col("_gid") == 1, F.lit("site")).otherwise(F.lit("all"))
    # grouping_id bits, most significant first: day, site_id, device_type.
    keep = (
        ((F.col("_gid") == 0) & F.col("site_id").isNotNull() & F.col("device_type").isNotNull())
        | ((F.col("_gid") == 1) & F.col("site_id").isNotNull())
        | (F.col("_gid") == 3)
    )
    return g.where(keep).select(level.alias("level"), "day", "site_id", "device_type", "delivered_units", "devices")


def device_health_daily(hourly: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Per device and day: samples and anomaly rows by rule, for every day with either."""
    zero = F.lit(0).cast("long")
    usage = hourly.select(
        "device_id", utc_day("hour_utc").alias("day"), F.col("samples_count").alias("samples"),
        *[zero.alias(r) for r in ("r1", "r2", "r3", "r4")],
    )
    flags = anomalies.where(F.col("ts").isNotNull()).select(
        "device_id", utc_day("ts").alias("day"), zero.alias("samples"),
        *[(F.col("rule_id") == f"R{i}").cast("long").alias(f"r{i}") for i in range(1, 5)],
    )
    return usage.unionByName(flags).groupBy("device_id", "day").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("samples", "r1", "r2", "r3", "r4")]
    )


def site_anomaly_rate_daily(curated: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Share of a site-day's readings flagged by R1, R2 or R3."""
    readings = curated.where(F.col("ts").isNotNull()).select(
        "site_id", utc_day("ts").alias("day"), F.lit(1).alias("_r"), F.lit(0).alias("_f")
    )
    flagged = anomalies.where(F.col("rule_id").isin("R1", "R2", "R3") & F.col("ts").isNotNull()).select(
        "site_id", utc_day("ts").alias("day"), F.lit(0).alias("_r"), F.lit(1).alias("_f")
    )
    g = readings.unionByName(flagged).groupBy("site_id", "day").agg(
        F.sum("_r").cast("long").alias("readings"), F.sum("_f").cast("long").alias("flagged")
    )
    return g.where(F.col("readings") > 0).select(
        "site_id", "day", "readings", "flagged", (F.col("flagged") / F.col("readings")).alias("rate")
    )


def top_devices_by_usage(hourly: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` devices by delivered units per site and day; ties by device_id."""
    rows = hourly.where(F.col("delivered_units").isNotNull() & F.col("site_id").isNotNull())
    per_device = rows.groupBy("site_id", utc_day("hour_utc").alias("day"), "device_id").agg(
        F.sum("delivered_units").alias("delivered_units")
    )
    w = Window.partitionBy("site_id", "day").orderBy(F.col("delivered_units").desc(), F.col("device_id").asc())
    ranked = per_device.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("site_id", "day", "rank", "device_id", "delivered_units")


def cumulative_site_usage(hourly: DataFrame) -> DataFrame:
    """Hourly units per site and the running total since the site's first hour.

    The running window sees one pre-aggregated row per site-hour, so its size
    follows the length of the history, not the number of readings.
    """
    per_hour = hourly.where(F.col("site_id").isNotNull()).groupBy("site_id", "hour_utc").agg(
        F.coalesce(F.sum("delivered_units"), F.lit(0.0)).alias("units")
    )
    w = Window.partitionBy("site_id").orderBy("hour_utc").rowsBetween(Window.unboundedPreceding, 0)
    return per_hour.withColumn("running_units", F.sum("units").over(w))


def rolling_24h_usage(hourly: DataFrame, hours: int = 24) -> DataFrame:
    """Per device-hour: units and hourly rows over the trailing ``hours`` hours, this one included."""
    w = (
        Window.partitionBy("device_id")
        .orderBy(F.unix_seconds("hour_utc"))
        .rangeBetween(-(hours - 1) * 3600, 0)
    )
    return hourly.select(
        "device_id",
        "hour_utc",
        F.sum("delivered_units").over(w).alias("units_24h"),
        F.count(F.lit(1)).over(w).alias("hours_24h"),
    )


# ---------------------------------------------------------------- restatement


def late_data_restatement(curated: DataFrame, grace_hours: int = 2) -> DataFrame:
    """Device-hours whose figures changed after the hour's early deliveries, with early and final figures.

    Early figures use only readings whose batch claims arrival at most
    ``grace_hours`` after the start of the reading's hour.
    """
    arrival = parse_instant("ingested_at")
    cutoff = floor_hour("ts") + F.expr(f"INTERVAL {grace_hours} HOURS")
    in_time = F.coalesce(arrival <= cutoff, F.lit(False))
    hour = Window.partitionBy("device_id", floor_hour("ts"))
    # An hour without late readings has the same figures twice.
    marked = curated.withColumn("_early", in_time).withColumn("_unchanged", F.min("_early").over(hour))
    restated = marked.where(~F.col("_unchanged"))
    final = metering.hourly_aggregates(restated)
    early = metering.hourly_aggregates(restated.where("_early")).select(
        "device_id",
        "hour_utc",
        F.col("samples_count").alias("_e_samples"),
        F.col("delivered_units").alias("early_units"),
        F.col("active_seconds").alias("early_active_seconds"),
    )
    both = final.join(early, ["device_id", "hour_utc"], "left").withColumn(
        "early_samples", F.coalesce("_e_samples", F.lit(0)).cast("long")
    )
    changed = (
        ~F.col("samples_count").eqNullSafe(F.col("early_samples"))
        | ~F.col("delivered_units").eqNullSafe(F.col("early_units"))
        | ~F.col("active_seconds").eqNullSafe(F.col("early_active_seconds"))
    )
    return both.where(changed).select(
        "device_id",
        "hour_utc",
        "early_samples",
        F.col("samples_count").alias("final_samples"),
        "early_units",
        F.col("delivered_units").alias("final_units"),
        "early_active_seconds",
        F.col("active_seconds").alias("final_active_seconds"),
    )


def batches_as_of(batches: DataFrame, as_of: str) -> DataFrame:
    """Deliveries whose claimed arrival is at or before ``as_of`` (ISO 8601 text; other text is an error)."""
    dt.datetime.fromisoformat(as_of)
    return batches.where(parse_instant("ingested_at") <= F.lit(as_of).try_cast("timestamp"))
