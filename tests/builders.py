"""Small inline tables for tests, in the input layouts.

Devices, sites, batch ids and readings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from gridmeter import schemas

UTC = dt.timezone.utc


def t(text: str) -> dt.datetime:
    """An ISO instant as an aware datetime."""
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)


def reading(ts, value=50.0, rate=1.0, state="ACTIVE", temperature=None):
    return (ts, value, rate, state, temperature)


def batch(batch_id, readings, device="dev-1", site="site-1", dtype="type_a", ingested="2026-04-01T13:00:00.000Z",
          source_file="raw/readings/f1.ndjson", line=0):
    return (batch_id, device, site, dtype, ingested, readings, source_file, line)


def batches_df(spark, rows):
    schema = schemas.BATCH
    from pyspark.sql import types as T

    full = T.StructType(schema.fields + [T.StructField("source_file", T.StringType()), T.StructField("line_number", T.LongType())])
    return spark.createDataFrame(rows, full)


def devices_df(spark, rows):
    return spark.createDataFrame(rows, schemas.DEVICES)


def rate_card_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RATE_CARD)


def curated_from(spark, batches, devices):
    from gridmeter.operators import curation

    return curation.curate_readings(curation.dedup_batches(batches_df(spark, batches)), devices_df(spark, devices))
