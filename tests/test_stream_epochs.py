"""Micro-batch handling of the telemetry stream: replayed epochs change nothing, late copies are ignored."""

from builders import batch, batches_df, curated_from, devices_df, rate_card_df, reading, t
from gridmeter.operators import quality
from gridmeter.streaming import TelemetryStream

DEVICES = [("dev-1", "site-1", "type_a", 60, t("2026-04-01T00:00:00Z"))]
RATES = [("type_a", 0.5, "EUR")]


def _tables(stream):
    return {
        "curated": sorted(map(tuple, stream.curated().collect())),
        "hourly": sorted(map(tuple, stream.hourly().collect())),
        "billing": sorted(map(tuple, stream.billing().collect())),
        "alerts": sorted(map(tuple, stream.alerts().collect())),
        "spikes": sorted(map(tuple, stream.spikes().collect())),
        "funnel": [tuple(stream.funnel().first())],
        "status": sorted(map(tuple, stream.status().collect())),
    }


def test_replayed_epoch_and_late_copy(spark, tmp_path):
    stream = TelemetryStream(spark, str(tmp_path / "landing"), str(tmp_path / "state"), devices_df(spark, DEVICES), rate_card_df(spark, RATES))
    first = batches_df(
        spark,
        [batch("B1", [reading("2026-04-01T12:00:00Z", 50.0), reading("2026-04-01T12:00:30Z", 1500.0)], source_file="f1")],
    )
    # Made-up late file: a retry of B1 and a batch with an earlier reading in the same hour.
    second = batches_df(
        spark,
        [
            batch("B1", [reading("2026-04-01T12:00:00Z", 99.0)], source_file="f2"),
            batch("B2", [reading("2026-04-01T12:00:10Z", 60.0, state="FAULT")], source_file="f2", line=1),
        ],
    )
    stream.process(first, 0)
    stream.process(second, 1)
    before = _tables(stream)
    stream.process(second, 1)
    assert _tables(stream) == before
    hourly = stream.hourly().first()
    assert hourly["samples_count"] == 3
    assert [r["value"] for r in stream.curated().orderBy("ts").collect()] == [50.0, 60.0, 1500.0]
    counts = stream.funnel().first()
    assert counts["batches_total"] == 3 and counts["batches_unique"] == 2 and counts["batches_duplicate_discarded"] == 1
    assert sorted(r["rule_id"] for r in stream.alerts().collect()) == ["R1", "R2"]
    assert stream.status().first()["value"] == 1500.0


def test_restating_hours_reads_only_the_days_of_new_readings(spark, tmp_path):
    stream = TelemetryStream(spark, str(tmp_path / "landing"), str(tmp_path / "state"), devices_df(spark, DEVICES), rate_card_df(spark, RATES))
    days = ["2026-04-01", "2026-04-02", "2026-04-02"]
    for epoch, day in enumerate(days):
        rows = [batch(f"B{epoch}", [reading(f"{day}T12:00:{epoch:02d}Z")], source_file=f"f{epoch}")]
        stream.process(batches_df(spark, rows), epoch)
    same = stream.same_days(2)
    assert {r["batch_id"] for r in same.collect()} == {"B1", "B2"}
    plan = same._jdf.queryExecution().executedPlan().toString()
    assert "day_folder" in plan.split("PartitionFilters:")[1].split("PushedFilters")[0]
    assert sorted(r["samples_count"] for r in stream.hourly().collect()) == [1, 2]


def test_a_stream_of_empty_batches_keeps_typed_empty_tables(spark, tmp_path):
    stream = TelemetryStream(spark, str(tmp_path / "landing"), str(tmp_path / "state"), devices_df(spark, DEVICES), rate_card_df(spark, RATES))
    stream.process(batches_df(spark, [batch("B1", [])]), 0)
    assert stream.curated().count() == stream.hourly().count() == stream.billing().count() == 0
    assert stream.funnel().first()["empty_batches"] == 1


def _stream(spark, root, sink):
    return TelemetryStream(spark, str(root / "landing"), str(root / "state"), devices_df(spark, DEVICES), sinks=[sink])


def test_known_ids_are_looked_up_in_their_buckets_and_merged(spark, tmp_path):
    stream = _stream(spark, tmp_path, "curated")
    stream.ids.merge_every = 2
    for epoch in range(5):
        # Every file brings a new batch and a retry of the first one.
        rows = [batch(f"B{epoch}", [reading(f"2026-04-0{epoch + 1}T12:00:00Z")], source_file=f"f{epoch}"), batch("B0", [], source_file=f"g{epoch}")]
        stream.process(batches_df(spark, rows), epoch)
    assert sorted(r["batch_id"] for r in stream.curated().collect()) == [f"B{i}" for i in range(5)]
    assert stream.ids.merged.read("before").first()["epoch"] == 4
    found = stream.ids.like(batches_df(spark, [batch("B3", [])]), 5)
    assert {r["batch_id"] for r in found.collect()} == {"B3"}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert all("bucket" in part.split("PushedFilters")[0] for part in plan.split("PartitionFilters:")[1:])


def test_spike_history_comes_from_kept_readings_and_late_ones_revise_it(spark, tmp_path):
    stream, landed = _stream(spark, tmp_path, "spikes"), []

    def deliver(epoch, day, minutes, values):
        readings = [reading(f"2026-04-{day:02d}T12:{m:02d}:00Z", v) for m, v in zip(minutes, values, strict=True)]
        landed.append(batch(f"B{epoch}", readings, source_file=f"f{epoch}"))
        stream.process(batches_df(spark, landed[-1:]), epoch)
        curated = curated_from(spark, landed, DEVICES)
        assert sorted(map(tuple, stream.spikes().collect())) == sorted(map(tuple, quality.rule_spike(curated).collect()))

    deliver(0, 2, range(20), [50.0 + i % 2 for i in range(20)])
    deliver(1, 3, range(15), [50.0 + i % 2 for i in range(15)])
    deliver(2, 5, [0], [90.0])
    assert stream.spikes().count() == 1
    # On-time readings leave the earlier days unread: one folder, and that of readings without a time.
    assert len(stream.days_from(stream.curated().where("ts > '2026-04-05'"), 2)) == 2
    # A late outlier widens the spread of the history, which withdraws the verdict.
    deliver(3, 3, [30], [400.0])
    assert {r["ts"].day for r in stream.spikes().collect()} == {3}
