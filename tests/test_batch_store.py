"""Merging further deliveries into stored batches, and the bills that this touches; all batches are made up."""

import json

import support
from builders import batch, batches_df, devices_df, rate_card_df, reading
from gridmeter.operators import curation, metering
from gridmeter.operators.curation import with_keys
from gridmeter.plans import core, reports
from gridmeter.sources import read_table
from gridmeter.sources.landing import classify_lines, require_ids


def _copy(batch_id, file, value=50.0, hour=12, **more):
    return batch(batch_id, [reading(f"2026-04-01T{hour}:00:00Z", value), reading(f"2026-04-01T{hour}:00:10Z", value)], source_file=file, **more)


def test_a_restatement_lists_every_bill_that_is_touched(spark):
    devices = devices_df(spark, [("dev-1", "site-1", "type_a", 60, None)])
    rates = rate_card_df(spark, [("type_a", 0.5, "EUR"), ("type_a", 2.0, "USD")])
    old = [_copy("A", "f5"), _copy("B", "f5", hour=14), _copy("D", "f5", hour=15)]
    # A moves to another site, B stays as it was but for its file, C is new, D is no part of the change.
    new = [_copy("A", "f4", site="site-2"), _copy("B", "f4", hour=14), _copy("C", "f4", hour=16), old[2]]
    before, after = (curation.curate_readings(batches_df(spark, rows), devices) for rows in (old, new))
    touched = spark.createDataFrame([("A",), ("B",), ("C",)], "batch_id string")
    found = metering.bill_restatement(before, after, touched, rates).where("currency = 'EUR'").orderBy("hour_utc", "site_id")
    assert [(r["site_id"], r["hour_utc"].hour, r["old_amount"], r["new_amount"]) for r in found.collect()] == [
        ("site-1", 12, 5.0, None),
        ("site-2", 12, None, 5.0),
        ("site-1", 14, 5.0, 5.0),
        ("site-1", 16, None, 5.0),
    ]


def test_replayed_lines_restate_the_bills_of_all_batches_together(spark):
    folder = support.data_dir("sf0.01")
    found = {tuple(r)[:5]: tuple(r)[5:] for r in reports.replay_restatement(spark, folder).collect()}
    tables = core.load(spark, folder)
    lines = require_ids(classify_lines(read_table(spark, folder, "replay_lines"))).where("reason is null")
    both = tables.reading_batches.unionByName(lines.select(*tables.reading_batches.columns))
    bills = []
    for batches in (tables.reading_batches, both):
        hourly = metering.hourly_aggregates(curation.curate_readings(curation.dedup_batches(batches), tables.devices))
        rows = metering.bills_by_price(hourly, tables.rate_card).collect()
        bills.append({tuple(r[k] for k in metering.BILL_KEYS): (r["total_delivered_units"], r["amount"]) for r in rows})

    def close(a, b):
        return a == b or None not in (a, b) and abs(a - b) < 1e-6

    none = (None, None)
    for key, figures in found.items():
        assert all(map(close, figures, bills[0].get(key, none) + bills[1].get(key, none)))
    changed = {k for k in bills[0].keys() | bills[1].keys() if not all(map(close, bills[0].get(k, none), bills[1].get(k, none)))}
    assert changed and changed <= found.keys()


def test_quarantine_and_counts_lie_beside_the_parsed_lines(spark, tmp_path):
    texts = [json.dumps({"batch_id": "A", "device_id": "d", "site_id": "s", "device_type": "t", "readings": []}), "{", "", '{"batch_id": "B"}']
    lines = spark.createDataFrame([("f1", i, text) for i, text in enumerate(texts)], "source_file string, line_number long, line string")
    written = reports.write_lines(require_ids(classify_lines(lines)), str(tmp_path))
    assert [r["batch_id"] for r in written.read("batches").collect()] == ["A"]
    bad = written.read("quarantine").orderBy("line_number").collect()
    assert [(r["line_number"], r["line"], r["reason"]) for r in bad] == [
        (1, "{", "malformed_json"), (2, "", "blank"), (3, texts[3], "missing_id"),
    ]
    assert tuple(written.read("line_counts").first()) == ("f1", 4, 1, 3)


def test_rows_are_found_by_keys_with_nulls(spark):
    rows = spark.createDataFrame([("a", 1), (None, 2), ("c", 3), ("a", 4)], "batch_id string, n int")
    wanted = spark.createDataFrame([("a",), (None,), ("a",)], "batch_id string")
    found = with_keys(rows, wanted)
    assert sorted(r["n"] for r in found.collect()) == [1, 2, 4]
    assert "BroadcastHashJoin [_bin" in found._jdf.queryExecution().executedPlan().toString()
