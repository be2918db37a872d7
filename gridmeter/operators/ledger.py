"""An append-only ledger of site bills: what each day of deliveries changed.

A later delivery may replace the standing copy of a batch, add readings to old
hours or take them away.  Each reading therefore stands from the day its copy
arrived until the day a better copy did, and a device-hour is billed anew only
on the days on which its readings changed.  Each of these versions posts its
units on its first day and takes them back on the day the next one replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmeter.functions import floor_hour, parse_instant, utc_day
from gridmeter.operators import curation, metering

ACCOUNT = ["site_id", "device_type", "currency"]


def standing_copies(batches: DataFrame) -> DataFrame:
    """Copies that were the first of their batch in file order for a time, with ``_from`` and ``_until`` days.

    ``_until`` is the day an earlier copy in file order arrived, null if none did.
    Copies whose ``ingested_at`` is not an instant are left out.
    """
    ahead = Window.partitionBy("batch_id").orderBy(*curation.FILE_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    dated = batches.withColumn("_from", utc_day(parse_instant("ingested_at"))).where(F.col("_from").isNotNull())
    return dated.withColumn("_until", F.min("_from").over(ahead)).where(
        F.col("_until").isNull() | (F.col("_from") < F.col("_until"))
    )


def usage_versions(readings: DataFrame) -> DataFrame:
    """Hourly usage of every version of a device-hour, with its ``_day`` and the ``_next`` version's day."""
    w = Window.partitionBy("device_id", "hour_utc")
    changes = F.array_union(F.collect_set("_from").over(w), F.collect_set("_until").over(w))
    versions = F.transform(
        F.col("_changes"), lambda day, i: F.struct(day.alias("day"), F.get(F.col("_changes"), i + 1).alias("next"))
    )
    standing = F.filter(
        versions,
        lambda v: (v["day"] >= F.col("_from")) & (F.col("_until").isNull() | (v["day"] < F.col("_until"))),
    )
    rows = (
        readings.where(F.col("ts").isNotNull())
        .withColumn("hour_utc", floor_hour("ts"))
        .withColumn("_changes", F.array_sort(changes))
        .withColumn("_version", F.explode(standing))
        .withColumn("_day", F.col("_version.day"))
        .withColumn("_next", F.col("_version.next"))
        .drop("_changes", "_version")
    )
    return metering.hourly_aggregates(rows, by=("_day", "_next"))


def billing_ledger(batches: DataFrame, devices: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Balance and posting per book date and account (site, device type and currency).

    A book date is a day on which some delivery arrived.  An account has a row
    on every book date from its first bill on; its balance is 0.0 while no bill
    stands.
    """
    readings = curation.curate_readings(standing_copies(batches), devices, extra_batch=("_from", "_until"))
    priced = metering.priced_usage(usage_versions(readings), rate_card)
    units = F.coalesce(F.col("delivered_units"), F.lit(0.0))

    def posting(day: str, sign: int):
        return F.struct(
            F.col(day).alias("day"),
            (units * sign).alias("units"),
            (units * F.col("unit_price") * sign).alias("amount"),
            F.lit(sign).alias("bills"),
        )

    changes = (
        priced.select(*ACCOUNT, F.explode(F.array(posting("_day", 1), posting("_next", -1))).alias("p"))
        .where(F.col("p.day").isNotNull())
        .groupBy(*ACCOUNT, F.col("p.day").alias("_day"))
        .agg(F.sum("p.units").alias("_units"), F.sum("p.amount").alias("_amount"), F.sum("p.bills").alias("_bills"))
    )
    account = Window.partitionBy(*ACCOUNT).orderBy("_day")

    def balance(name: str):
        return F.when(F.sum("_bills").over(account) > 0, F.sum(name).over(account)).otherwise(F.lit(0.0))

    balances = changes.select(
        *ACCOUNT,
        "_day",
        F.lead("_day").over(account).alias("_next"),
        balance("_units").alias("balance_units"),
        balance("_amount").alias("balance_amount"),
    )
    # One array of days: its length is bounded by the calendar, not by the deliveries.
    book_dates = (
        batches.select(utc_day(parse_instant("ingested_at")).alias("day")).agg(F.collect_set("day")).scalar()
    )
    until_next = F.filter(
        F.col("_dates"), lambda d: (d >= F.col("_day")) & (F.col("_next").isNull() | (d < F.col("_next")))
    )
    rows = balances.withColumn("_dates", book_dates).withColumn("book_date", F.explode(until_next))
    before = F.lag("balance_amount", 1, 0.0).over(Window.partitionBy(*ACCOUNT).orderBy("book_date"))
    return rows.select(
        "book_date",
        *ACCOUNT,
        "balance_units",
        "balance_amount",
        (F.col("balance_amount") - before).alias("posted_amount"),
    )
