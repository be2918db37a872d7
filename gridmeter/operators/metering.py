"""Hourly usage per device and its pricing per site.

Readings are grouped by (device, event hour).  Consecutive readings of a group
form segments; the trapezoid of their rates over whole-second time steps gives
delivered units, and segments that start in state ACTIVE give active seconds.
Segments never cross an hour, and late batches count in their event hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmeter import schemas
from gridmeter.functions import epoch_seconds, floor_hour
from gridmeter.operators.curation import with_keys
from gridmeter.operators.sequence import event_order

MAX_ACTIVE_SECONDS = 3600


def _hour_window(by: Sequence[str] = ()) -> Window:
    return Window.partitionBy("device_id", "hour_utc", *by).orderBy(*event_order())


def paired_readings(curated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Timed readings with their hour, whole seconds and the next reading of the same device-hour.

    Readings may come with their ``hour_utc``.  If they are already divided by device and hour, they aren't moved again.
    """
    w = _hour_window(by)
    rows = curated.where(F.col("ts").isNotNull())
    if "hour_utc" not in rows.columns:
        rows = rows.withColumn("hour_utc", floor_hour("ts"))
    return (
        rows.withColumn("_rn", F.row_number().over(w))
        .withColumn("next_ts", F.lead("ts").over(w))
        .withColumn("next_rate", F.lead("rate").over(w))
        .withColumn("_s", epoch_seconds("ts"))
        .withColumn("_next_s", epoch_seconds("next_ts"))
    )


def reading_segments(curated: DataFrame) -> DataFrame:
    """One row per reading that has a next reading in its device-hour."""
    p = paired_readings(curated).where(F.col("next_ts").isNotNull())
    dt = F.col("_next_s") - F.col("_s")
    return p.select(
        "device_id",
        "hour_utc",
        "batch_id",
        "reading_pos",
        "ts",
        "next_ts",
        dt.cast("long").alias("dt_seconds"),
        "rate",
        "next_rate",
        "state",
        (F.lit(0.5) * (F.col("rate") + F.col("next_rate")) * dt).alias("segment_units"),
    )


def _usage_totals(whole: Window, fractional: bool, prefix: str = "") -> list[Column]:
    """Window sums over a device-hour from which :func:`_usage` gives its units and active seconds."""
    has_next = F.col("next_ts").isNotNull()
    if fractional:
        dt = F.unix_micros("next_ts") - F.unix_micros("ts")
        seconds = dt / F.lit(1_000_000.0)
    else:
        dt = seconds = F.col("_next_s") - F.col("_s")
    segment = F.when(has_next, F.lit(0.5) * (F.col("rate") + F.col("next_rate")) * seconds)
    active = F.when(has_next & (F.col("state") == "ACTIVE"), dt)
    return [F.sum(segment).over(whole).alias(f"{prefix}_units"), F.sum(active).over(whole).alias(f"{prefix}_active")]


def _usage(fractional: bool, prefix: str = "") -> tuple[Column, Column]:
    """Delivered units and active seconds of a device-hour; needs ``samples_count`` and ``_rates``."""
    units = (
        F.when(F.col("samples_count") == 1, F.lit(0.0))
        .when(F.col("_rates") < F.col("samples_count"), F.lit(None).cast("double"))
        .otherwise(F.col(f"{prefix}_units"))
    )
    active = F.coalesce(F.col(f"{prefix}_active"), F.lit(0))
    if fractional:  # from microseconds, with an exact half to the even second
        active = F.bround(active.cast("decimal(20,0)") * F.lit("0.000001").cast("decimal(7,6)"))
    return units, F.least(F.greatest(active, F.lit(0)), F.lit(MAX_ACTIVE_SECONDS)).cast("long")


def hourly_aggregates(curated: DataFrame, by: Sequence[str] = (), fractional: bool = False) -> DataFrame:
    """Samples, value statistics, delivered units and active seconds per device and hour.

    ``site_id`` and ``device_type`` come from the hour's first reading.  A group
    with one reading delivers 0.0 units; any null rate in a larger group makes
    the units null.  Active seconds are clamped to 0..3600.  Columns named in
    ``by`` divide device-hours further and lead the result.  Times are floored to whole
    seconds before they are subtracted, unless ``fractional`` asks for microseconds.

    All figures are window aggregates over the (device, hour) partition that
    the pairing window already built, read off the hour's first row; this
    avoids a second grouping and the sort-based aggregation that carrying the
    first reading's text columns through a grouping would need.
    """
    p = paired_readings(curated, by)
    whole = Window.partitionBy("device_id", "hour_utc", *by)
    g = p.select(
        *by,
        "device_id",
        "site_id",
        "device_type",
        "hour_utc",
        "_rn",
        F.count(F.lit(1)).over(whole).alias("samples_count"),
        F.avg("value").over(whole).alias("value_avg"),
        F.min("value").over(whole).alias("value_min"),
        F.max("value").over(whole).alias("value_max"),
        F.count("rate").over(whole).alias("_rates"),
        *_usage_totals(whole, fractional),
    ).where(F.col("_rn") == 1)
    units, active = _usage(fractional)
    return g.select(
        *by,
        "device_id",
        "site_id",
        "device_type",
        "hour_utc",
        "samples_count",
        "value_avg",
        "value_min",
        "value_max",
        units.alias("delivered_units"),
        active.alias("active_seconds"),
    )


def fractional_seconds_effect(curated: DataFrame) -> DataFrame:
    """Units and active seconds of each device-hour by fractional seconds, beside those by whole seconds."""
    whole = Window.partitionBy("device_id", "hour_utc")
    g = paired_readings(curated).select(
        "device_id",
        "hour_utc",
        "_rn",
        F.count(F.lit(1)).over(whole).alias("samples_count"),
        F.count("rate").over(whole).alias("_rates"),
        *_usage_totals(whole, True, "fractional"),
        *_usage_totals(whole, False, "whole"),
    )
    units, active = _usage(True, "fractional")
    whole_units, whole_active = _usage(False, "whole")
    return g.where(F.col("_rn") == 1).select(
        "device_id",
        "hour_utc",
        units.alias("delivered_units"),
        active.alias("active_seconds"),
        whole_units.alias("whole_units"),
        whole_active.alias("whole_active_seconds"),
    )


def priced_usage(hourly: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Hourly rows with a site, matched to every rate row of the same device type."""
    rates = rate_card.select("device_type", "unit_price", "currency")
    return hourly.where(F.col("site_id").isNotNull()).join(rates, "device_type")


BILL_KEYS = ["site_id", "hour_utc", "device_type", "currency", "unit_price"]


def bills_by_price(hourly: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Units and amount per (site, hour, device type, currency, price); unpriced usage is left out."""
    g = priced_usage(hourly, rate_card).groupBy(*BILL_KEYS).agg(
        F.coalesce(F.sum("delivered_units"), F.lit(0.0)).alias("total_delivered_units")
    )
    return g.withColumn("amount", F.col("total_delivered_units") * F.col("unit_price"))


def hourly_billing(hourly: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Bills as :func:`bills_by_price` gives them, without the price."""
    return bills_by_price(hourly, rate_card).select(*schemas.BILLING_COLUMNS)


def bill_restatement(before: DataFrame, after: DataFrame, touched: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Bills that changed batches touch, by the curated readings ``before`` and ``after`` the change.

    ``touched`` has the ``batch_id`` of each changed batch.  A bill is touched if a device-hour with a reading of
    such a batch is priced into it, before or after, even if its figures stay the same.
    """
    both = with_keys(before.unionByName(after), touched.select("batch_id")).where(F.col("ts").isNotNull())
    device_hours = both.select("device_id", floor_hour("ts").alias("hour_utc")).distinct()
    hours = F.broadcast(device_hours.select("hour_utc").distinct())  # as many as the calendar has
    bills, keys = [], None
    for readings, name in ((before, "old"), (after, "new")):
        # Bills never cross an hour, so only touched hours are metered.
        rows = readings.withColumn("hour_utc", floor_hour("ts")).join(hours, "hour_utc", "left_semi").drop("hour_utc")
        hourly = hourly_aggregates(rows)
        priced = priced_usage(hourly.join(device_hours, ["device_id", "hour_utc"], "left_semi"), rate_card).select(*BILL_KEYS)
        keys = priced if keys is None else keys.unionByName(priced)
        bills.append(
            bills_by_price(hourly, rate_card)
            .withColumnRenamed("total_delivered_units", f"{name}_units")
            .withColumnRenamed("amount", f"{name}_amount")
        )
    return keys.distinct().join(bills[0], BILL_KEYS, "left").join(bills[1], BILL_KEYS, "left")


def bill_lineage(curated: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Landed files behind each site bill, with the batches and readings each file gave it.

    A reading belongs to the bills of its device-hour, whose site and device type
    are those of the hour's first reading.  Every reading counts once, however
    many prices its type has in a currency; unpriced hours give no row.
    """
    w = _hour_window()
    rows = (
        curated.where(F.col("ts").isNotNull())
        .select("device_id", "site_id", "device_type", "ts", "batch_id", "reading_pos", "source_file")
        .withColumn("hour_utc", floor_hour("ts"))
        .withColumn("_site", F.first("site_id").over(w))
        .withColumn("_type", F.first("device_type").over(w))
        .where(F.col("_site").isNotNull())
    )
    by_file = rows.groupBy(
        F.col("_site").alias("site_id"), "hour_utc", F.col("_type").alias("device_type"), "source_file"
    ).agg(F.count_distinct("batch_id").alias("batches"), F.count(F.lit(1)).alias("readings"))
    currencies = rate_card.select("device_type", "currency").distinct()
    return by_file.join(currencies, "device_type").select(
        "site_id", "hour_utc", "device_type", "currency", "source_file", "batches", "readings"
    )


def dated_price_billing(hourly: DataFrame, prices: DataFrame) -> DataFrame:
    """Bills from a price list with dated entries: ``device_type``, ``currency``, ``unit_price`` and ``valid_from``.

    An entry holds from ``valid_from`` until the next one of its device type and currency.  An hour is priced by
    the entries that hold when it begins, so a change within an hour counts from the next one on.  An entry
    listed twice charges twice, and hours before the first entry are left out.
    """
    starts = prices.select("device_type", "currency", "valid_from").distinct()
    following = Window.partitionBy("device_type", "currency").orderBy("valid_from")
    periods = starts.withColumn("_until", F.lead("valid_from").over(following))
    # The periods of each type form one short list, so usage is joined by equality and not by a range of times.
    entries = (
        prices.join(periods, ["device_type", "currency", "valid_from"])
        .groupBy("device_type")
        .agg(F.collect_list(F.struct("currency", "valid_from", "_until", "unit_price")).alias("_entries"))
    )
    hour = F.col("hour_utc")
    holding = F.filter(
        "_entries", lambda e: (e["valid_from"] <= hour) & (e["_until"].isNull() | (hour < e["_until"]))
    )
    priced = (
        hourly.where(F.col("site_id").isNotNull())
        .join(entries, "device_type")
        .select("site_id", "hour_utc", "device_type", "delivered_units", F.explode(holding).alias("_entry"))
        .select("*", "_entry.currency", "_entry.valid_from", "_entry.unit_price")
    )
    return priced.groupBy("site_id", "hour_utc", "device_type", "currency", "valid_from").agg(
        F.coalesce(F.sum("delivered_units"), F.lit(0.0)).alias("total_delivered_units"),
        F.coalesce(F.sum(F.col("delivered_units") * F.col("unit_price")), F.lit(0.0)).alias("amount"),
    )
