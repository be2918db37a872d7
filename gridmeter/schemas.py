"""Declared schemas of the input and output tables."""

from __future__ import annotations

from pyspark.sql import types as T

READING = T.StructType(
    [
        T.StructField("ts", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("state", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
    ]
)

BATCH = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("ingested_at", T.StringType()),
        T.StructField("readings", T.ArrayType(READING)),
    ]
)

BATCH_COLUMNS = [f.name for f in BATCH.fields] + ["source_file", "line_number"]

DEVICES = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("expected_interval_s", T.LongType()),
        T.StructField("commissioned_at", T.TimestampType()),
    ]
)

RATE_CARD = T.StructType(
    [
        T.StructField("device_type", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("currency", T.StringType()),
    ]
)

CURATED_COLUMNS = [
    "batch_id",
    "device_id",
    "site_id",
    "device_type",
    "ingested_at",
    "source_file",
    "line_number",
    "reading_pos",
    "ts",
    "value",
    "rate",
    "state",
    "temperature",
]

ANOMALY_COLUMNS = ["rule_id", "device_id", "site_id", "ts", "severity", "batch_id", "details"]

HOURLY_COLUMNS = [
    "device_id",
    "site_id",
    "device_type",
    "hour_utc",
    "samples_count",
    "value_avg",
    "value_min",
    "value_max",
    "delivered_units",
    "active_seconds",
]

BILLING_COLUMNS = ["site_id", "hour_utc", "device_type", "total_delivered_units", "amount", "currency"]

FUNNEL_COLUMNS = [
    "files_read",
    "batches_total",
    "batches_unique",
    "batches_duplicate_discarded",
    "empty_batches",
    "readings_total",
    "pre_commissioning_dropped",
    "readings_kept",
]
