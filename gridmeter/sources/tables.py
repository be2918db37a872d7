"""Parquet and CSV readers for the telemetry tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmeter import schemas
from gridmeter.session import configure
from gridmeter.sources.landing import count_files, number_lines, parse_batch_lines, read_placed_lines


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; columns are pruned and filters pushed by Catalyst."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv_dimension(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV dimension (device registry or rate card) with a declared schema."""
    return spark.read.csv(path, schema=schema, header=True, mode="FAILFAST")


@dataclass(frozen=True)
class LandingDirectory:
    """A directory with ``raw/readings/*.ndjson``, ``devices.csv`` and ``rate_card.csv``."""

    path: str
    readings_glob: str = "*.ndjson"

    def _at(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def placed_lines(self, spark: SparkSession) -> DataFrame:
        """Lines of the readings files with their places; ``source_file`` is the path below the directory."""
        lines = read_placed_lines(spark, self._at("raw/readings"), self.readings_glob)
        return lines.withColumn("source_file", F.concat(F.lit("raw/readings/"), F.col("source_file")))

    def lines(self, spark: SparkSession) -> DataFrame:
        """Lines of the readings files with their 0-based numbers."""
        return number_lines(self.placed_lines(spark))

    def count_files(self, spark: SparkSession) -> int:
        return count_files(spark, self._at("raw/readings"), self.readings_glob)

    def devices(self, spark: SparkSession) -> DataFrame:
        return read_csv_dimension(spark, self._at("devices.csv"), schemas.DEVICES)

    def rate_card(self, spark: SparkSession) -> DataFrame:
        return read_csv_dimension(spark, self._at("rate_card.csv"), schemas.RATE_CARD)


@dataclass(frozen=True)
class TelemetryTables:
    """The four input tables of one data folder."""

    reading_batches: DataFrame
    devices: DataFrame
    rate_card: DataFrame
    batch_lines: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TelemetryTables":
        configure(spark)
        batches = read_table(spark, folder, "reading_batches").select(*schemas.BATCH_COLUMNS)
        return cls(
            reading_batches=batches,
            devices=read_table(spark, folder, "devices"),
            rate_card=read_table(spark, folder, "rate_card"),
            batch_lines=read_table(spark, folder, "batch_lines"),
        )

    @classmethod
    def from_landing(
        cls,
        spark: SparkSession,
        data_dir: str,
        readings_glob: str = "*.ndjson",
        strict: bool = True,
    ) -> "TelemetryTables":
        """Tables from a landing directory: ``raw/readings/*.ndjson``, ``devices.csv``, ``rate_card.csv``.

        Each NDJSON line is one batch; ``source_file`` is the path relative to
        ``data_dir`` and ``line_number`` the 0-based physical line.  With
        ``strict`` a blank or malformed line fails the load, naming the first
        bad lines; otherwise such lines are left out (see
        :func:`gridmeter.sources.landing.parse_batch_lines` for the quarantine).
        """
        configure(spark)
        landing = LandingDirectory(data_dir, readings_glob)
        lines = landing.lines(spark)
        batches, bad = parse_batch_lines(lines)
        if strict:
            first_bad = bad.orderBy("source_file", "line_number").limit(3).collect()
            if first_bad:
                where = ", ".join(f"{r['source_file']}:{r['line_number']} ({r['reason']})" for r in first_bad)
                raise ValueError(f"unreadable batch lines: {where}")
        return cls(
            reading_batches=batches.select(*schemas.BATCH_COLUMNS),
            devices=landing.devices(spark),
            rate_card=landing.rate_card(spark),
            batch_lines=lines,
        )
