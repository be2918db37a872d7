"""Readers for the telemetry tables and the raw NDJSON landing files, and published sets of tables."""

from gridmeter.sources.landing import classify_lines, number_lines, parse_batch_lines, read_ndjson_lines
from gridmeter.sources.tables import LandingDirectory, TelemetryTables, read_csv_dimension, read_table

__all__ = [
    "LandingDirectory",
    "TelemetryTables",
    "classify_lines",
    "number_lines",
    "parse_batch_lines",
    "read_csv_dimension",
    "read_ndjson_lines",
    "read_table",
]
