"""Report jobs over a folder of telemetry tables; each takes ``(spark, folder)``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmeter.operators import curation, estimates, graph, ledger, line_fields, metering, quality, reports, sketches
from gridmeter.plans.core import curated, load
from gridmeter.session import checkpoint_root
from gridmeter.sources import PublishedTables, classify_lines, parse_batch_lines, read_table
from gridmeter.sources.landing import count_lines, require_ids
from gridmeter.streaming.batches import BatchStore
from gridmeter.streaming.store import EpochStore

# Default moment for bills as they stood part-way through the data.
DEFAULT_AS_OF = "2026-03-16T00:00:00Z"

# Fields that newer devices add to their batches: firmware version and signal data.
DEVICE_FIELDS = "fw STRING, meta STRUCT<rssi: BIGINT, note: STRING>"


def _hourly(spark: SparkSession, folder: str) -> DataFrame:
    return metering.hourly_aggregates(curated(spark, folder))


def _slim_winners(spark: SparkSession, folder: str) -> DataFrame:
    return curation.dedup_batches(reports.summarise_readings(load(spark, folder).reading_batches))


def _billing(spark: SparkSession, folder: str) -> DataFrame:
    return metering.hourly_billing(_hourly(spark, folder), load(spark, folder).rate_card)


def _anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.detect_anomalies(curated(spark, folder), load(spark, folder).devices)


def unpriced_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly usage that billing leaves out for want of a price or a site."""
    return reports.unpriced_usage(_hourly(spark, folder), load(spark, folder).rate_card)


def device_site_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Periods during which each device reported under each site, for relocation reviews."""
    return reports.device_site_timeline(curated(spark, folder))


def usage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Device-hours with null or negative delivered units."""
    return reports.usage_audit(_hourly(spark, folder))


def retry_report(spark: SparkSession, folder: str) -> DataFrame:
    """Batches delivered more than once and how their copies differ."""
    return reports.retry_report(load(spark, folder).reading_batches)


def arrival_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, batches, retries, readings and devices per landed file."""
    return reports.arrival_file_profile(load(spark, folder).reading_batches)


def out_of_order_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches older than what their device delivered earlier in file order."""
    return reports.out_of_order_batches(_slim_winners(spark, folder))


def ingest_delay_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Exact delivery-delay percentiles per device type and day."""
    return reports.ingest_delay_daily(_slim_winners(spark, folder))


def unregistered_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices that send data but are missing from the registry."""
    return reports.unregistered_devices(_slim_winners(spark, folder), load(spark, folder).devices)


def site_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Devices reporting under more than one site."""
    return reports.site_relocations(curated(spark, folder), load(spark, folder).devices)


def registry_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated devices and missing values in the registry."""
    return reports.registry_validation(load(spark, folder).devices)


def rate_card_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated, conflicting, missing and unused prices."""
    t = load(spark, folder)
    return reports.rate_card_validation(t.rate_card, t.devices, curation.dedup_batches(t.reading_batches))


def commissioning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Commissioning time against first reading per registered device."""
    t = load(spark, folder)
    return reports.commissioning_audit(curation.explode_readings(curation.dedup_batches(t.reading_batches)), t.devices)


def stale_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices silent for more than a day before the latest reading."""
    return reports.stale_devices(curated(spark, folder), load(spark, folder).devices)


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps longer than three expected intervals."""
    return reports.reading_gaps(curated(spark, folder), load(spark, folder).devices)


def interval_compliance_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of on-time reading intervals per device."""
    return reports.interval_compliance_daily(curated(spark, folder), load(spark, folder).devices)


def fault_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive FAULT readings per device."""
    return reports.fault_episodes(curated(spark, folder))


def active_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of continuous ACTIVE operation per device."""
    return reports.active_sessions(curated(spark, folder))


def state_counts_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per site and day by state."""
    return reports.state_counts_pivot(curated(spark, folder))


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Usage per device-hour by device type and hour of day."""
    return reports.hour_of_day_profile(_hourly(spark, folder))


def temperature_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly temperature statistics per device."""
    return reports.temperature_hourly_stats(curated(spark, folder))


def state_time_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds per state, device and hour."""
    return reports.state_time_breakdown(metering.reading_segments(curated(spark, folder)))


def site_daily_bill(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bill per site and currency."""
    return reports.site_daily_bill(_billing(spark, folder))


def site_monthly_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly invoice lines per site."""
    return reports.site_monthly_invoice(_billing(spark, folder))


def device_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Daily usage per device."""
    return reports.device_daily_usage(_hourly(spark, folder))


def usage_rollup_site_type_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily units with site-and-type, site and overall subtotals."""
    return reports.usage_rollup_site_type_day(_hourly(spark, folder))


def device_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily samples and anomalies by rule per device."""
    t = load(spark, folder)
    cur = curation.curate_readings(curation.dedup_batches(t.reading_batches), t.devices)
    return reports.device_health_daily(metering.hourly_aggregates(cur), quality.detect_anomalies(cur, t.devices))


def site_anomaly_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Share of readings flagged by R1-R3 per site and day."""
    t = load(spark, folder)
    cur = curation.curate_readings(curation.dedup_batches(t.reading_batches), t.devices)
    return reports.site_anomaly_rate_daily(cur, quality.reading_rule_hits(cur))


def top_devices_by_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Three devices with the most units per site and day."""
    return reports.top_devices_by_usage(_hourly(spark, folder))


def cumulative_site_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly site units with running totals."""
    return reports.cumulative_site_usage(_hourly(spark, folder))


def rolling_24h_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 24-hour units per device-hour."""
    return reports.rolling_24h_usage(_hourly(spark, folder))


def late_data_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Device-hours restated by deliveries that came after the hour's grace period."""
    return reports.late_data_restatement(curated(spark, folder))


def billing_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Bills from only the deliveries claimed to have arrived by ``as_of``."""
    t = load(spark, folder)
    early = reports.batches_as_of(t.reading_batches, as_of)
    cur = curation.curate_readings(curation.dedup_batches(early), t.devices)
    return metering.hourly_billing(metering.hourly_aggregates(cur), t.rate_card)


def approx_value_quantiles_device_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate value percentiles per device and day."""
    return sketches.approx_value_quantiles_device_day(curated(spark, folder))


def approx_distinct_devices_site_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reporting devices per site and day."""
    return sketches.approx_distinct_devices_site_day(curated(spark, folder))


def approx_ingest_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate delivery-delay percentiles per device type."""
    return sketches.approx_ingest_delay_quantiles(reports.batch_delays(_slim_winners(spark, folder)))


def approx_heavy_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices sending at least one percent of the curated readings."""
    return sketches.approx_heavy_devices(curated(spark, folder))


def site_relocation_components(spark: SparkSession, folder: str) -> DataFrame:
    """Sites connected through devices that reported under several of them."""
    return graph.site_relocation_components(curated(spark, folder), load(spark, folder).devices)


def write_lines(classified: DataFrame, root: str) -> PublishedTables:
    """Publish classified lines as ``batches``, ``quarantine`` and ``line_counts`` below ``root``; each line is parsed once."""
    spark = classified.sparkSession
    published = PublishedTables(spark, root)
    with published.new_version() as out:
        classified.write.mode("overwrite").parquet(f"{out}/lines")
        lines = spark.read.parquet(f"{out}/lines")
        good = F.col("reason").isNull()
        tables = {
            "batches": lines.where(good).drop("line", "reason"),
            "quarantine": lines.where(~good).select("source_file", "line_number", "line", "reason"),
            "line_counts": count_lines(lines),
        }
        for name, rows in tables.items():
            rows.write.mode("overwrite").parquet(f"{out}/{name}")
    return published


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/gridmeter/{name}/{uuid.uuid4().hex}"


def ingest_batch_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw NDJSON batch lines parsed against the batch schema.

    Lines that are no batches and the counts of lines per file are written beside the result.
    """
    classified = classify_lines(load(spark, folder).batch_lines)
    return write_lines(classified, _new_folder(spark, "batch_lines")).read("batches")


def batch_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The raw lines that are not valid batches, with provenance and a reason."""
    _, bad = parse_batch_lines(load(spark, folder).batch_lines)
    return bad


def merge_late_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The batch store after merging parsed late-landing lines into the delivered batches."""
    t = load(spark, folder)
    parsed, _ = parse_batch_lines(t.batch_lines)
    store = BatchStore(EpochStore(spark, _new_folder(spark, "batch_store")))
    store.merge(t.reading_batches, 0)
    store.merge(parsed, 1)
    return store.read()


def replay_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Site bills touched by batches that collectors sent again as raw lines, before and after merging them."""
    t = load(spark, folder)
    root = _new_folder(spark, "replay")
    lines = write_lines(require_ids(classify_lines(read_table(spark, folder, "replay_lines"))), f"{root}/lines")
    store = BatchStore(EpochStore(spark, f"{root}/store"))
    store.merge(t.reading_batches, 0)
    touched = store.merge(lines.read("batches"), 1).select("batch_id")
    before, after = (curation.curate_readings(store.read(before=n), t.devices) for n in (1, 2))
    return metering.bill_restatement(before, after, touched, t.rate_card).select(
        *metering.BILL_KEYS, "old_units", "old_amount", "new_units", "new_amount"
    )


def batch_field_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, wrongly typed and unknown fields of the raw batch lines."""
    return line_fields.field_report(classify_lines(load(spark, folder).batch_lines))


def curate_extra_fields(
    spark: SparkSession, folder: str, extra_batch: str = DEVICE_FIELDS, extra_reading: str = ""
) -> DataFrame:
    """Curated readings of the raw batch lines, with further batch and reading fields given as DDL text."""
    t = load(spark, folder)
    of_batch, of_reading = (T.StructType.fromDDL(d) if d else T.StructType([]) for d in (extra_batch, extra_reading))
    parsed, _ = parse_batch_lines(t.batch_lines, of_batch, of_reading)
    kept = curation.dedup_batches(parsed.where(F.col("batch_id").isNotNull()))
    return curation.curate_readings(kept, t.devices, of_batch.names, of_reading.names)


def bill_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that each site bill rests on."""
    return metering.bill_lineage(curated(spark, folder), load(spark, folder).rate_card)


def billing_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Balances and postings of site bills for each day of deliveries."""
    t = load(spark, folder)
    return ledger.billing_ledger(t.reading_batches, t.devices, t.rate_card)


def fractional_seconds_metering(spark: SparkSession, folder: str) -> DataFrame:
    """What metering by fractional instead of whole seconds changes in each device-hour."""
    return metering.fractional_seconds_effect(curated(spark, folder))


def unmetered_usage_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Usage between the readings of different hours, which hourly metering leaves out."""
    return estimates.unmetered_usage(curated(spark, folder))


def site_peak_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's highest combined flow rate per day, for capacity planning."""
    return estimates.site_peak_demand(curated(spark, folder))


def site_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Anomalies of each site grouped into incidents, so that one disturbance gives one alert."""
    return estimates.site_incidents(_anomalies(spark, folder))
