"""Command line: ``python -m gridmeter --data-dir <landing directory> --out-dir <output directory>``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from gridmeter.plans.refresh import refresh_directory


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gridmeter", description="Full refresh from landed files to site bills.")
    parser.add_argument("--data-dir", required=True, help="holds raw/readings/*.ndjson, devices.csv and rate_card.csv")
    parser.add_argument("--out-dir", required=True, help="gets the written tables and the run summary")
    options = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("gridmeter").getOrCreate()
    summary = refresh_directory(spark, options.data_dir, options.out_dir)
    print(summary.toJSON().first())


if __name__ == "__main__":
    main()
