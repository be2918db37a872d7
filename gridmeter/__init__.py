"""gridmeter: device-telemetry curation, quality rules, metering and billing on Spark.

Every stage is a DataFrame -> DataFrame transformation built from Spark's own
operators; the jobs in :mod:`gridmeter.plans` compose them over Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
