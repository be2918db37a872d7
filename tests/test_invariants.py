"""Identities that hold between the stages, and results that do not depend on the partition count."""

from pyspark.sql import functions as F

import support
from gridmeter.operators import curation, funnel, metering, quality
from gridmeter.sources import TelemetryTables


def _stages(spark, name="odd"):
    t = TelemetryTables.load(spark, support.data_dir(name))
    winners = curation.dedup_batches(t.reading_batches)
    kept, dropped = curation.split_commissioning(curation.explode_readings(winners), t.devices)
    return t, winners, kept, dropped


def test_counter_identities(spark):
    t, winners, kept, dropped = _stages(spark)
    c = funnel.ingest_funnel(t.reading_batches, winners, t.devices).first()
    assert c["readings_kept"] == kept.count() and c["pre_commissioning_dropped"] == dropped.count()
    assert c == funnel.ingest_funnel(t.reading_batches, winners, t.devices, kept).first()
    assert c["batches_total"] == c["batches_unique"] + c["batches_duplicate_discarded"]
    assert c["batches_unique"] == winners.count()
    # Registry duplicates can only add rows, never lose them.
    assert c["readings_kept"] + c["pre_commissioning_dropped"] >= c["readings_total"]


def test_hourly_samples_cover_every_timed_reading(spark):
    _, _, kept, _ = _stages(spark)
    hourly = metering.hourly_aggregates(kept)
    assert hourly.agg(F.sum("samples_count")).first()[0] == kept.where(F.col("ts").isNotNull()).count()


def test_severities_add_up(spark):
    t, _, kept, _ = _stages(spark)
    counts = funnel.anomaly_totals(quality.detect_anomalies(kept, t.devices)).first()
    assert counts["error"] == counts["R1"] + counts["R4"]
    assert counts["warning"] == counts["R2"] + counts["R3"]


def test_results_do_not_depend_on_partition_count(spark):
    t, _, kept, _ = _stages(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")

    def run():
        bills = metering.hourly_billing(metering.hourly_aggregates(kept), t.rate_card)
        flags = quality.detect_anomalies(kept, t.devices)
        return sorted(map(tuple, bills.collect())), sorted(map(tuple, flags.collect()), key=str)

    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = run()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        thirteen = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three[1] == thirteen[1]
    assert len(three[0]) == len(thirteen[0])
    for a, b in zip(three[0], thirteen[0]):
        assert a[:3] == b[:3] and a[5] == b[5]
        assert abs(a[3] - b[3]) <= 1e-9 * max(1.0, abs(a[3]))
