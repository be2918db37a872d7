"""Model jobs over a folder of telemetry tables; each takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from gridmeter.operators import metering, models
from gridmeter.plans.core import curated


def usage_forecast_next_day(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day delivered units per device."""
    return models.usage_forecast_next_day(metering.hourly_aggregates(curated(spark, folder)))


def learned_anomaly_score(spark: SparkSession, folder: str) -> DataFrame:
    """How unusual each device-hour is against the device's own history."""
    return models.learned_anomaly_score(metering.hourly_aggregates(curated(spark, folder)))


def device_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Devices clustered by hour-of-day usage shape."""
    hourly = metering.hourly_aggregates(curated(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    return models.device_profile_clusters(hourly)


def fault_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Next-hour FAULT probability per device-hour."""
    cur = curated(spark, folder)
    return models.fault_risk_model(cur, metering.hourly_aggregates(cur))
