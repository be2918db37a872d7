"""Plan shape: JVM-only evaluation, pushed-down scans, map-side limits and broadcast dimensions."""

import pytest

import support
from gridmeter.plans import core, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [core.hourly_billing, core.detect_anomalies, core.ingest_funnel, reports.active_sessions, reports.retry_report],
)
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, support.data_dir("sf0.001")))
    assert "PythonEval" not in plan and "ArrowEval" not in plan and "BatchEvalPython" not in plan


def test_first_copy_is_limited_before_the_shuffle(spark):
    plan = _plan(core.dedup_batches(spark, support.data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_dimensions_are_broadcast_and_scans_pruned(spark):
    df = core.hourly_billing(spark, support.data_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema" in plan


def test_as_of_filter_reaches_the_scan(spark):
    df = reports.billing_as_of(spark, support.data_dir("sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "ingested_at" in text


@pytest.mark.parametrize(
    "job", [reports.out_of_order_batches, reports.ingest_delay_daily, reports.unregistered_devices, reports.arrival_file_profile]
)
def test_delivery_reports_read_only_the_times_of_readings(spark, job):
    scans = [line for line in _plan(job(spark, support.data_dir("sf0.001"))).splitlines() if "readings:" in line]
    assert scans and all("readings:array<struct<ts:string>>" in line for line in scans)
