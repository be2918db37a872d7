"""Curation, rules, hourly usage and billing as jobs over a folder of telemetry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmeter.operators import curation, funnel, metering, quality
from gridmeter.sources import TelemetryTables


def load(spark: SparkSession, folder: str) -> TelemetryTables:
    return TelemetryTables.load(spark, folder)


def winners(spark: SparkSession, folder: str) -> DataFrame:
    return curation.dedup_batches(load(spark, folder).reading_batches)


def curated(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder)
    return curation.curate_readings(curation.dedup_batches(t.reading_batches), t.devices)


def dedup_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The first copy of each batch in file order."""
    return winners(spark, folder)


def empty_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Winning batches delivered with an empty readings list."""
    return curation.empty_batches(winners(spark, folder))


def explode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of every winning batch, before the registry check."""
    return curation.explode_readings(winners(spark, folder))


def curate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Curated readings: typed, flattened, commissioning applied."""
    return curated(spark, folder)


def pre_commissioning_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Readings removed because they precede their device's commissioning."""
    t = load(spark, folder)
    return curation.pre_commissioning_dropped(curation.dedup_batches(t.reading_batches), t.devices)


def hourly_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Per device and hour: samples, value statistics, delivered units and active seconds."""
    return metering.hourly_aggregates(curated(spark, folder))


def hourly_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Per site, hour and device type: units and amount priced with the rate card."""
    t = load(spark, folder)
    cur = curation.curate_readings(curation.dedup_batches(t.reading_batches), t.devices)
    return metering.hourly_billing(metering.hourly_aggregates(cur), t.rate_card)


def reading_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading paired with the next one of its device-hour."""
    return metering.reading_segments(curated(spark, folder))


def observed_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct event hours in which each device reported."""
    return quality.observed_hours(curated(spark, folder))


def device_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Latest event time per device."""
    return quality.device_last_seen(curated(spark, folder))


def trailing_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, standard deviation and z-score over each reading's previous 30 readings."""
    s = quality.trailing_stats(curated(spark, folder))
    return s.select("device_id", "batch_id", "reading_pos", "ts", "value", "mu", "sigma", "z")


def rule_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """R1 hits."""
    return quality.rule_out_of_range(curated(spark, folder))


def rule_fault_state(spark: SparkSession, folder: str) -> DataFrame:
    """R2 hits."""
    return quality.rule_fault_state(curated(spark, folder))


def rule_spike(spark: SparkSession, folder: str) -> DataFrame:
    """R3 hits."""
    return quality.rule_spike(curated(spark, folder))


def rule_silence(spark: SparkSession, folder: str) -> DataFrame:
    """R4 hits."""
    t = load(spark, folder)
    cur = curation.curate_readings(curation.dedup_batches(t.reading_batches), t.devices)
    return quality.rule_silence(cur, t.devices)


def silence_hour_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Expected reporting hours of frequent reporters, with whether each was observed."""
    t = load(spark, folder)
    cur = curation.curate_readings(curation.dedup_batches(t.reading_batches), t.devices)
    return quality.silence_hour_grid(cur, t.devices).select("device_id", "hour_utc", "observed")


def detect_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """R1-R4 in one anomaly table."""
    t = load(spark, folder)
    cur = curation.curate_readings(curation.dedup_batches(t.reading_batches), t.devices)
    return quality.detect_anomalies(cur, t.devices)


def ingest_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Batch and reading counts at each ingestion stage."""
    t = load(spark, folder)
    return funnel.ingest_funnel(t.reading_batches, curation.dedup_batches(t.reading_batches), t.devices)


def anomaly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Anomalies per rule and per severity, every rule and severity listed."""
    return funnel.anomaly_counts(detect_anomalies(spark, folder))
