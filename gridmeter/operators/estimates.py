"""Usage between metered hours, peak demand and incidents, from curated readings and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmeter.operators.metering import paired_readings
from gridmeter.operators.quality import SEVERITY
from gridmeter.operators.sequence import hour_chunk, prior_max, running_totals

INCIDENT_GAP_MINUTES = 15


def unmetered_usage(curated: DataFrame) -> DataFrame:
    """Usage between a device's last reading in one hour and its first in a later one, by hour.

    Hourly metering pairs readings within an hour only.  Here the rate runs in a straight line between the
    two readings of such a gap, and each hour gets the seconds and the units that fall into it.  Gaps next to a
    reading without a rate are left out.  ``silent`` tells that the device has no reading in the hour.
    """
    # Two readings for each device-hour, so the window over a device's hours stays small.
    edge = F.struct(F.col("_s").alias("s"), "rate")
    hours = (
        paired_readings(curated)
        .where((F.col("_rn") == 1) | F.col("next_ts").isNull())
        .groupBy("device_id", "hour_utc")
        .agg(
            F.max(F.when(F.col("_rn") == 1, edge)).alias("_first"),
            F.max(F.when(F.col("next_ts").isNull(), edge)).alias("_last"),
        )
    )
    following = Window.partitionBy("device_id").orderBy("hour_utc")
    gaps = hours.select(
        "device_id",
        F.col("hour_utc").alias("_from"),
        F.lead("hour_utc").over(following).alias("_to"),
        F.col("_last").alias("a"),
        F.lead("_first").over(following).alias("b"),
    )
    known = F.col("a.rate").isNotNull() & ~F.isnan("a.rate") & F.col("b.rate").isNotNull() & ~F.isnan("b.rate")
    spread = gaps.where(known).select(
        "*", F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 HOUR"))).alias("hour_utc")
    )
    hour = F.unix_seconds("hour_utc")
    start, end = F.greatest(F.col("a.s"), hour), F.least(F.col("b.s"), hour + 3600)
    slope = (F.col("b.rate") - F.col("a.rate")) / (F.col("b.s") - F.col("a.s"))
    middle = F.col("a.rate") + slope * ((start + end) / 2 - F.col("a.s"))
    parts = spread.select(
        "device_id",
        "hour_utc",
        (end - start).alias("_seconds"),
        (middle * (end - start)).alias("_units"),
        ((F.col("hour_utc") > F.col("_from")) & (F.col("hour_utc") < F.col("_to"))).alias("_silent"),
    )
    return (
        parts.where(F.col("_seconds") > 0)
        .groupBy("device_id", "hour_utc")
        .agg(
            F.sum("_seconds").alias("missing_seconds"),
            F.sum("_units").alias("estimated_units"),
            F.bool_or("_silent").alias("silent"),
        )
    )


def site_peak_demand(curated: DataFrame) -> DataFrame:
    """The highest combined rate of a site's devices at any one moment of each day.

    A reading holds until the device's next one, but never beyond its hour, so every hour of a
    site is summed up on its own.  Unknown rates count as 0.
    """
    rate = F.when(F.isnan("rate"), 0.0).otherwise(F.coalesce("rate", F.lit(0.0)))
    until = F.coalesce("next_ts", F.col("hour_utc") + F.expr("INTERVAL 1 HOUR"))
    held = (
        paired_readings(curated)
        .select("site_id", "hour_utc", "ts", until.alias("_until"), rate.alias("_rate"))
        .where(F.col("site_id").isNotNull() & (F.col("ts") < F.col("_until")))
    )
    steps = held.select(
        "site_id",
        "hour_utc",
        F.explode(
            F.array(
                F.struct(F.col("ts").alias("at"), F.lit(1).alias("n"), F.col("_rate").alias("rate")),
                F.struct(F.col("_until").alias("at"), F.lit(-1).alias("n"), (-F.col("_rate")).alias("rate")),
            )
        ).alias("step"),
    )
    moments = steps.groupBy("site_id", "hour_utc", F.col("step.at").alias("_at")).agg(
        F.sum("step.n").alias("_n"), F.sum("step.rate").alias("_change")
    )
    so_far = Window.partitionBy("site_id", "hour_utc").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    demand = moments.select(
        "site_id", "hour_utc", "_at", F.sum("_n").over(so_far).alias("_held"), F.sum("_change").over(so_far).alias("_rate")
    ).where(F.col("_held") > 0)
    # Running sums carry rounding errors, so of moments with nearly the same demand the first counts.
    order = F.struct(F.round("_rate", 6), -F.unix_micros("_at"))
    return demand.groupBy("site_id", F.to_date("hour_utc").alias("day")).agg(
        F.max_by("_rate", order).alias("peak_rate"), F.max_by("_at", order).alias("peak_ts")
    )


def site_incidents(anomalies: DataFrame, gap_minutes: int = INCIDENT_GAP_MINUTES) -> DataFrame:
    """Anomalies of a site that overlap or follow each other within ``gap_minutes``, as one incident each.

    A silent hour lasts an hour, any other anomaly an instant.
    """
    rows = anomalies.where(F.col("site_id").isNotNull() & F.col("ts").isNotNull()).select(
        "site_id",
        "ts",
        F.when(F.col("rule_id") == "R4", F.col("ts") + F.expr("INTERVAL 1 HOUR")).otherwise(F.col("ts")).alias("_end"),
        "device_id",
        "rule_id",
        "batch_id",
    )
    order = [F.col(c).asc_nulls_last() for c in ("ts", "rule_id", "device_id", "batch_id")]
    seen = prior_max(rows, "site_id", "_end", "_reached", order, hour_chunk())
    begins = F.col("_reached").isNull() | (
        F.col("ts") > F.col("_reached") + F.make_dt_interval(mins=F.lit(gap_minutes))
    )
    numbered = running_totals(seen, "site_id", {"_incident": begins.cast("long")}, order)
    rules = [F.count_if(F.col("rule_id") == rule).alias(rule) for rule in SEVERITY]
    found = numbered.groupBy("site_id", "_incident").agg(
        F.min("ts").alias("start_ts"),
        F.max("_end").alias("end_ts"),
        F.count_distinct("device_id").alias("devices"),
        F.count(F.lit(1)).alias("anomalies"),
        *rules,
    )
    by_rule = F.struct(*SEVERITY).alias("by_rule")
    return found.select("site_id", "start_ts", "end_ts", "devices", "anomalies", by_rule)
