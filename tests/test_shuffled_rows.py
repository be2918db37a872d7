"""Which rows the jobs move between tasks; only these grow the shuffles of large tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import support
from builders import batch, batches_df, reading
from gridmeter.operators import curation, metering, models, quality, reports
from gridmeter.operators.changes import count_changes
from gridmeter.plans import core
from gridmeter.sources.landing import classify_lines, number_lines, read_placed_lines
from gridmeter.streaming import TelemetryStream


def _executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_batches_without_copies_stay_in_their_tasks(spark):
    rows = [batch(f"b{n}", [reading("2026-04-02T08:00:00Z")], line=n) for n in range(20)]
    again = [batch("b3", None, line=30), batch(None, None, line=31), batch(None, None, line=32)]
    winners = curation.dedup_batches(batches_df(spark, rows + again))
    assert "LeftAnti, BuildRight" in _executed(winners)
    assert sorted(r["line_number"] for r in winners.collect()) == [*range(20), 31]


def test_fault_model_keeps_device_hours_and_not_readings(spark):
    cur = core.curated(spark, support.data_dir("sf0.001"))
    scored = models.fault_risk_model(cur, metering.hourly_aggregates(cur))
    plan = scored._jdf.queryExecution().withCachedData().toString()
    assert "InMemoryRelation" in plan and "reading_pos" not in plan.split("InMemoryRelation")[1].split("]")[0]


def test_changes_move_whole_rows_only_where_hashes_differ(spark):
    schema = "k string, n int, x double, note string"
    old = spark.createDataFrame([("a", 1, 1.0, "p"), ("b", 1, 2.0, "p"), (None, 1, 3.0, "p"), ("d", 1, 4.0, "p")], schema)
    new = spark.createDataFrame(
        [("a", 1, 1.0, "p"), ("b", 1, 2.0 + 1e-9, "p"), (None, 1, 3.5, "p"), ("e", 1, 4.0, "p")], schema
    )
    counts = count_changes(old, new, ["k", "n"])
    assert tuple(counts.first()) == (1, 1, 1, 2)
    assert "xxhash64" in counts._jdf.queryExecution().optimizedPlan().toString()


def test_lines_are_numbered_where_they_are_read(spark, tmp_path):
    (tmp_path / "one.ndjson").write_text("{}\n{}\n")
    assert "SortMergeJoin" not in _executed(number_lines(read_placed_lines(spark, str(tmp_path))))


def test_readings_of_devices_that_stay_are_not_put_in_order(spark, tmp_path):
    core.curated(spark, support.data_dir("sf0.001")).withColumn("site_id", F.lit("site-1")).write.parquet(f"{tmp_path}/t")
    final = _executed(reports.device_site_timeline(spark.read.parquet(f"{tmp_path}/t"))).split("Initial Plan")[0]
    assert not [step for step in final.splitlines() if "Sort [" in step and "reading_pos" in step]


def test_lines_are_checked_and_parsed_once_each(spark, tmp_path):
    (tmp_path / "one.ndjson").write_text('{"batch_id": "b1"}\n')
    plan = _executed(classify_lines(read_placed_lines(spark, str(tmp_path))))
    assert plan.count("from_json(") == 2


def test_readings_of_touched_hours_are_divided_once(spark):
    cur = core.curated(spark, support.data_dir("sf0.001")).localCheckpoint()
    touched = quality.observed_hours(cur).localCheckpoint().hint("merge")
    final = _executed(metering.hourly_aggregates(TelemetryStream.of_hours(cur, touched))).split("Initial Plan")[0]
    assert final.count("Exchange hashpartitioning") == 2


def test_new_readings_are_stored_and_metered_after_one_shuffle(spark):
    cur = TelemetryStream.by_hour(core.curated(spark, support.data_dir("sf0.001"))).persist()
    cur.count()
    hourly = metering.hourly_aggregates(cur)
    final = _executed(hourly).split("Initial Plan")[0].split("InMemoryRelation")[0]
    assert "Window" in final and "Exchange" not in final
    exact = ["device_id", "hour_utc", "samples_count", "active_seconds"]
    expected = core.hourly_aggregates(spark, support.data_dir("sf0.001")).select(*exact)
    assert hourly.select(*exact).exceptAll(expected).count() == 0 == expected.exceptAll(hourly.select(*exact)).count()
    cur.unpersist()


def test_batches_with_new_ids_are_not_moved_to_look_them_up(spark):
    rows = [batch(f"b{n}", [reading("2026-04-02T08:00:00Z")], line=n) for n in range(20)] + [batch(None, None, line=20)]
    known = spark.createDataFrame([("b3",), ("b4",), ("a1",), (None,)], "batch_id string").hint("merge")
    fresh = curation.dedup_batches(batches_df(spark, rows), known=known)
    assert sorted(r["line_number"] for r in fresh.collect()) == [0, 1, 2, *range(5, 21)]
    # Of the two parts, the one with ids that never came before has only the broadcast bins to meet.
    first = fresh._jdf.queryExecution().optimizedPlan().children().head().toString()
    assert "Join LeftAnti" in first and "rightHint=(strategy=broadcast)" in first and "Window" not in first
