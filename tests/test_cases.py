"""Small cases with known answers: file-order deduplication, curation, the rules, usage and billing."""

from __future__ import annotations

import datetime as dt
import math


from builders import UTC, batch, batches_df, curated_from, devices_df, rate_card_df, reading, t
from gridmeter.operators import curation, funnel, metering, quality, reports

DEVICE = [("dev-1", "site-1", "type_a", 60, t("2026-04-01T00:00:00Z"))]
RATES = [("type_a", 0.2, "EUR"), ("type_x", 3.0, "EUR")]


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_file_order_beats_line_numbers_and_claimed_times(spark):
    late_line = batch("again", [reading("2026-04-02T08:00:00Z", 7.0)], ingested="2026-04-03T00:00:00.000Z",
                      source_file="a/09.ndjson", line=44)
    early_line = batch("again", [reading("2026-04-02T08:00:00Z", 8.0)], ingested="2026-04-01T00:00:00.000Z",
                       source_file="a/10.ndjson", line=0)
    other_case = batch("AGAIN", None, source_file="a/11.ndjson")
    out = curation.dedup_batches(batches_df(spark, [early_line, other_case, late_line, late_line]))
    assert _rows(out, "batch_id", "line_number") == [("AGAIN", 0), ("again", 44)]


def test_empty_first_copy_hides_a_full_retry(spark):
    rows = [
        batch("B9", [], ingested="2026-04-01T10:05:00.000Z", line=9),
        batch("B9", [reading("2026-04-01T10:00:00.000Z")], ingested="2026-04-01T10:04:00.000Z", line=10),
    ]
    winners = curation.dedup_batches(batches_df(spark, rows))
    assert _rows(winners, "line_number") == [(9,)]
    assert curation.empty_batches(winners).count() == 1
    assert curation.explode_readings(winners).count() == 0


def test_null_readings_are_neither_empty_nor_exploded(spark):
    b = batches_df(spark, [batch("B1", None)])
    winners = curation.dedup_batches(b)
    assert curation.empty_batches(winners).count() == 0
    assert curation.explode_readings(winners).count() == 0
    counts = funnel.ingest_funnel(b, winners, devices_df(spark, DEVICE)).first()
    assert counts["empty_batches"] == 0 and counts["readings_total"] == 0


def test_units_follow_a_rate_that_turns_negative(spark):
    times = ["2026-04-02T06:10:00Z", "2026-04-02T06:10:30Z", "2026-04-02T06:12:00Z"]
    first, second, third = (reading(ts, 5.0, rate) for ts, rate in zip(times, [0.4, 0.8, -0.2]))
    rows = [batch("later", [third]), batch("sooner", [second, first], line=1)]
    hourly = metering.hourly_aggregates(curated_from(spark, rows, DEVICE)).first()
    # 30 s at a mean of 0.6, then 90 s at a mean of 0.3
    assert math.isclose(hourly["delivered_units"], 18.0 + 27.0) and hourly["samples_count"] == 3


def test_only_values_beyond_the_bounds_are_flagged(spark):
    values = [1000.0, 1000.25, 0.0, -0.5, 42.0]
    rows = [batch("mixed", [reading(f"2026-04-02T06:0{i}:00Z", v) for i, v in enumerate(values)])]
    r1 = quality.rule_out_of_range(curated_from(spark, rows, DEVICE))
    assert _rows(r1, "details", "severity") == [("-0.5", "error"), ("1000.25", "error")]


def test_bounds_nan_and_null_are_in_range(spark):
    values = [0.0, 1000.0, float("nan"), None]
    rows = [batch("B1", [reading(f"2026-04-01T12:0{i}:00Z", v) for i, v in enumerate(values)])]
    assert quality.rule_out_of_range(curated_from(spark, rows, DEVICE)).count() == 0


def test_value_text_follows_python(spark):
    rows = [batch("B1", [reading("2026-04-01T12:00:00Z", -0.0001), reading("2026-04-01T12:01:00Z", 1e7)])]
    r1 = quality.rule_out_of_range(curated_from(spark, rows, DEVICE))
    assert sorted(r["details"] for r in r1.collect()) == ["-0.0001", "10000000.0"]


def test_same_time_fault_keeps_smallest_batch(spark):
    rows = [
        batch("B2", [reading("2026-04-01T12:00:00Z", state="FAULT")], line=0),
        batch("B1", [reading("2026-04-01T12:00:00Z", state="FAULT")], line=1),
        batch("B3", [reading("2026-04-01T12:05:00Z", state="fault")], line=2),
    ]
    cur = curated_from(spark, rows, DEVICE)
    assert cur.count() == 3
    assert _rows(quality.rule_fault_state(cur), "batch_id", "details") == [("B1", "FAULT")]


def test_commissioning_boundary_and_unknown_devices(spark):
    devices = [("dev-1", "site-1", "type_a", 60, t("2026-04-01T12:00:00Z"))]
    rows = [
        batch("B1", [reading("2026-04-01T11:59:59.999Z"), reading("2026-04-01T12:00:00.000Z"), reading(None)]),
        batch("B2", [reading("2026-04-01T10:00:00Z")], device="dev-unknown", line=1),
    ]
    kept, dropped = curation.split_commissioning(
        curation.explode_readings(curation.dedup_batches(batches_df(spark, rows))), devices_df(spark, devices)
    )
    assert kept.count() == 3
    assert _rows(dropped, "batch_id", "reading_pos") == [("B1", 0)]


def test_null_time_is_curated_but_not_aggregated(spark):
    rows = [batch("B1", [reading(None), reading("2026-04-01T12:00:00Z")])]
    cur = curated_from(spark, rows, DEVICE)
    assert cur.count() == 2
    assert metering.hourly_aggregates(cur).first()["samples_count"] == 1


def _spike_case(spark, last):
    start = dt.datetime(2026, 4, 1, 12, 0, tzinfo=UTC)
    values = [9.0 if i % 2 == 0 else 11.0 for i in range(30)] + [last]
    readings = [reading((start + dt.timedelta(minutes=i)).isoformat().replace("+00:00", "Z"), v) for i, v in enumerate(values)]
    return quality.rule_spike(curated_from(spark, [batch("B1", readings)], DEVICE))


def test_spike_details_and_threshold(spark):
    assert [r["details"] for r in _spike_case(spark, 16.0).collect()] == ["6.00"]
    assert _spike_case(spark, 14.9).count() == 0
    assert [r["details"] for r in _spike_case(spark, 4.0).collect()] == ["-6.00"]


def test_spike_needs_thirty_known_values(spark):
    start = dt.datetime(2026, 4, 1, 12, 0, tzinfo=UTC)

    def run(values):
        readings = [
            reading((start + dt.timedelta(minutes=i)).isoformat().replace("+00:00", "Z"), v) for i, v in enumerate(values)
        ]
        return quality.rule_spike(curated_from(spark, [batch("B1", readings)], DEVICE)).count()

    alternating = [9.0 if i % 2 == 0 else 11.0 for i in range(30)]
    assert run(alternating[:29] + [100.0]) == 0
    assert run([10.0] * 30 + [100.0]) == 0
    assert run(alternating[:10] + [None] + alternating[11:] + [100.0]) == 0


def test_whole_seconds_before_subtracting(spark):
    rows = [batch("B1", [reading("2026-04-01T12:00:05.900Z", rate=1.0), reading("2026-04-01T12:01:05.100Z", rate=1.0)])]
    h = metering.hourly_aggregates(curated_from(spark, rows, DEVICE)).first()
    assert h["delivered_units"] == 60.0 and h["active_seconds"] == 60


def test_segments_never_cross_an_hour(spark):
    rows = [batch("B1", [reading("2026-04-01T12:59:50Z"), reading("2026-04-01T13:00:10Z")])]
    h = metering.hourly_aggregates(curated_from(spark, rows, DEVICE))
    assert _rows(h, "delivered_units", "active_seconds") == [(0.0, 0), (0.0, 0)]


def test_active_seconds_follow_the_earlier_state(spark):
    rows = [
        batch(
            "B1",
            [
                reading("2026-04-01T12:00:00Z", state="ACTIVE"),
                reading("2026-04-01T12:00:10Z", state="IDLE"),
                reading("2026-04-01T12:00:30Z", state="ACTIVE"),
            ],
        )
    ]
    assert metering.hourly_aggregates(curated_from(spark, rows, DEVICE)).first()["active_seconds"] == 10


def test_site_of_the_hour_is_the_first_readings(spark):
    rows = [
        batch("B2", [reading("2026-04-01T12:30:00Z")], site="site-2", line=0),
        batch("B1", [reading("2026-04-01T12:10:00Z")], site="site-1", line=1),
    ]
    h = metering.hourly_aggregates(curated_from(spark, rows, DEVICE))
    assert _rows(h, "site_id", "samples_count") == [("site-1", 2)]


def test_null_rate_voids_the_hour_and_bills_zero(spark):
    rows = [
        batch(
            "B1",
            [reading("2026-04-01T12:00:00Z"), reading("2026-04-01T12:01:00Z", rate=None), reading("2026-04-01T12:02:00Z")],
        )
    ]
    hourly = metering.hourly_aggregates(curated_from(spark, rows, DEVICE))
    assert hourly.first()["delivered_units"] is None
    bill = metering.hourly_billing(hourly, rate_card_df(spark, RATES)).first()
    assert bill["total_delivered_units"] == 0.0 and bill["amount"] == 0.0


def test_unpriced_type_is_not_billed_and_repeated_rate_doubles(spark):
    rows = [
        batch("B1", [reading("2026-04-01T12:00:00Z"), reading("2026-04-01T12:00:10Z")], dtype="type_f"),
        batch("B2", [reading("2026-04-01T12:00:00Z"), reading("2026-04-01T12:00:10Z")], device="dev-2", dtype="type_d", line=1),
    ]
    devices = DEVICE + [("dev-2", "site-1", "type_d", 300, t("2026-04-01T00:00:00Z"))]
    hourly = metering.hourly_aggregates(curated_from(spark, rows, devices))
    assert hourly.count() == 2
    rates = RATES + [("type_d", 0.9, "EUR"), ("type_d", 0.9, "EUR")]
    bills = metering.hourly_billing(hourly, rate_card_df(spark, rates)).collect()
    assert [b["device_type"] for b in bills] == ["type_d"]
    assert bills[0]["total_delivered_units"] == 20.0
    assert math.isclose(bills[0]["amount"], 18.0)


def test_silent_hours_between_commissioning_and_last_reading(spark):
    def run(interval, readings):
        devices = [("dev-1", "site-reg", "type_a", interval, t("2026-04-01T00:30:00Z"))]
        rows = [batch("B1", readings, site="site-batch")] if readings else [batch("B1", [], device="dev-x")]
        cur = curated_from(spark, rows, devices)
        return quality.rule_silence(cur, devices_df(spark, devices))

    both = [reading("2026-04-01T00:45:00Z"), reading("2026-04-01T03:10:00Z")]
    r4 = run(300, both)
    assert _rows(r4, "ts", "site_id", "details") == [
        (dt.datetime(2026, 4, 1, 1, 0), "site-reg", "2026-04-01T01:00:00.000Z"),
        (dt.datetime(2026, 4, 1, 2, 0), "site-reg", "2026-04-01T02:00:00.000Z"),
    ]
    assert run(301, both).count() == 0
    assert run(300, []).count() == 0
    assert run(300, [reading("2026-04-01T00:45:00Z")]).count() == 0


def test_a_null_winner_is_not_empty(spark):
    rows = [batch("twice", None, line=3), batch("twice", [reading("2026-04-02T06:00:00Z")], line=4)]
    got = reports.retry_report(batches_df(spark, rows)).first()
    assert got["winner_empty"] is False and got["payload_differs"] is True


def test_silent_hours_take_the_site_whose_registration_has_started(spark):
    devices = [
        ("dev-1", "site-b", "type_a", 60, t("2026-04-02T00:00:00Z")),
        ("dev-1", "site-a", "type_a", 60, t("2026-04-02T04:00:00Z")),
    ]
    curated = curated_from(spark, [batch("one", [reading("2026-04-02T05:30:00Z")])], devices)
    silent = quality.rule_silence(curated, devices_df(spark, devices))
    assert [site for _, site in _rows(silent, "ts", "site_id")] == ["site-b"] * 4 + ["site-a"]


def test_registry_rows_that_differ_by_a_microsecond_conflict(spark):
    start = t("2026-04-02T00:00:00Z")
    devices = [("dev-1", "site-1", "type_a", 60, start + dt.timedelta(microseconds=i)) for i in range(2)]
    found = reports.registry_validation(devices_df(spark, devices))
    assert _rows(found, "issue", "rows") == [("conflicting_rows", 2), ("repeated_device", 2)]


def test_incomplete_times_are_unknown(spark):
    texts = ["12:30", "T12", "2026", "2026-04-02", "2026-04-02T06:00:00+02:00"]
    rows = [batch("times", [reading(text) for text in texts])]
    got = _rows(curation.explode_readings(batches_df(spark, rows)).where("ts is not null"), "reading_pos")
    assert got == [(4,)]


def test_a_device_that_returns_to_a_site_starts_a_new_period(spark):
    moves = ["site-1", "site-1", "site-2", "site-1"]
    rows = [batch(f"b{i}", [reading(f"2026-04-02T0{i}:00:00Z")], site=s, line=9 - i) for i, s in enumerate(moves)]
    periods = reports.device_site_timeline(curated_from(spark, rows, DEVICE))
    assert _rows(periods, "period", "site_id", "readings") == [(1, "site-1", 2), (2, "site-2", 1), (3, "site-1", 1)]


def test_periods_begin_and_end_within_an_hour(spark):
    moves = [("08:00", "site-1"), ("08:10", "site-2"), ("08:20", "site-1"), ("08:30", "site-1"), ("09:00", "site-1")]
    rows = [batch(f"b{i}", [reading(f"2026-04-02T{at}:00Z")], site=s, line=i) for i, (at, s) in enumerate(moves)]
    periods = reports.device_site_timeline(curated_from(spark, rows, DEVICE))
    assert _rows(periods, "period", "site_id", "readings") == [(1, "site-1", 1), (2, "site-2", 1), (3, "site-1", 3)]
