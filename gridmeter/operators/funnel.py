"""Run counters: how many batches and readings pass each ingestion stage, and anomaly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmeter import schemas
from gridmeter.functions import parse_instant


def ingest_funnel(
    batches: DataFrame, winners: DataFrame, devices: DataFrame, curated: DataFrame | None = None
) -> DataFrame:
    """One row of ingestion counters: all ``batches`` read, and the ``winners`` kept of them.

    Readings are counted inside their batch, never multiplied into rows.  A
    device registered several times counts each reading once per registry row,
    as curation does.  Where the ``curated`` readings are already written, they are counted there instead of
    comparing the time of each reading with its device's commissioning again.
    """
    raw = batches.agg(
        F.count_distinct("source_file").alias("files_read"), F.count(F.lit(1)).alias("batches_total")
    )
    by_device = Window.partitionBy("device_id").orderBy(F.col("_start").asc_nulls_first())
    registry = (
        devices.groupBy("device_id", F.col("commissioned_at").alias("_start"))
        .agg(F.count(F.lit(1)).alias("_listed"))
        .withColumn("_first", F.row_number().over(by_device) == 1)
    )
    times = [] if curated is not None else [F.col("readings.ts").alias("_ts")]
    sizes = winners.select("batch_id", "device_id", *times, F.size("readings.ts").alias("_n")).join(
        registry, "device_id", "left"
    )
    # Each winner meets one row per commissioning time; batch counters take the first of them.
    first = F.coalesce(F.col("_first"), F.lit(True))
    listed = F.coalesce(F.col("_listed"), F.lit(1))
    readings = F.greatest(F.col("_n"), F.lit(0))
    counters = [
        F.count_if(first & F.col("batch_id").isNotNull()).alias("batches_unique"),
        F.count_if(first & (F.col("_n") == 0)).alias("empty_batches"),
        F.sum(F.when(first, readings)).alias("readings_total"),
    ]
    if curated is None:
        early = F.when(
            F.col("_start").isNotNull() & (F.col("_n") > 0),
            F.size(F.filter("_ts", lambda ts: parse_instant(ts) < F.col("_start"))),
        ).otherwise(F.lit(0))
        kept = sizes.agg(
            *counters,
            F.sum(early * listed).alias("pre_commissioning_dropped"),
            F.sum((readings - early) * listed).alias("readings_kept"),
        )
    else:
        matched = sizes.agg(*counters, F.coalesce(F.sum(readings * listed), F.lit(0)).alias("_matched"))
        kept = (
            matched.crossJoin(curated.agg(F.count(F.lit(1)).alias("readings_kept")))
            .withColumn("pre_commissioning_dropped", F.col("_matched") - F.col("readings_kept"))
            .drop("_matched")
        )
    both = raw.unionByName(kept, allowMissingColumns=True)
    counts = both.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in both.columns])
    discarded = F.col("batches_total") - F.col("batches_unique")
    return counts.withColumn("batches_duplicate_discarded", discarded).select(
        *[F.col(c).cast("long").alias(c) for c in schemas.FUNNEL_COLUMNS]
    )


RULES = ("R1", "R2", "R3", "R4")
SEVERITIES = ("error", "warning")


def anomaly_totals(anomalies: DataFrame) -> DataFrame:
    """One row: a count per rule and per severity, zero when absent."""
    return anomalies.agg(
        *[F.count_if(F.col("rule_id") == r).alias(r) for r in RULES],
        *[F.count_if(F.col("severity") == s).alias(s) for s in SEVERITIES],
    )


def anomaly_counts(anomalies: DataFrame) -> DataFrame:
    """Six rows ``dimension, name, anomalies``: every rule and severity, zero when absent."""
    pairs = [("rule", r) for r in RULES] + [("severity", s) for s in SEVERITIES]
    stack = ", ".join(f"'{d}', '{n}', cast(`{n}` as bigint)" for d, n in pairs)
    return anomaly_totals(anomalies).selectExpr(f"stack({len(pairs)}, {stack}) as (dimension, name, anomalies)")
