"""Published versions of the refreshed tables; batches and figures are made up."""

import pytest

import support
from builders import batch, batches_df, devices_df, rate_card_df, reading, t
from gridmeter.operators.changes import count_changes
from gridmeter.plans import reports
from gridmeter.sources import TelemetryTables

DEVICES = [("dev-1", "site-1", "type_a", 60, t("2026-04-01T00:00:00Z"))]


def _tables(spark, value):
    rows = [batch("B1", [reading("2026-04-01T12:00:00Z", value)])]
    return TelemetryTables(batches_df(spark, rows), devices_df(spark, DEVICES), rate_card_df(spark, [("type_a", 0.5, "EUR")]), None)


def test_changes_between_two_tables(spark):
    schema = "k string, n int, x double, y string"
    old = [("same", 1, 1.0, "a"), ("near", 1, 1e6, "a"), ("far", 1, 1.0, "a"), ("gone", 1, 1.0, "a"), (None, None, None, None)]
    new = [("same", 1, 1.0, "a"), ("near", 1, 1e6 + 1e-4, "a"), ("far", 1, 1.00001, "a"), ("new", 1, 1.0, "a"), (None, None, None, None)]
    # A key with several rows, in another order and with one of them twice; and one that loses a row.
    old += [("many", 1, 1.0, "a"), ("many", 1, 2.0, "b"), ("fewer", 1, 1.0, "a"), ("fewer", 1, 2.0, "b"), ("null", 1, None, "a")]
    new += [("many", 1, 2.0, "b"), ("many", 1, 1.0, "a"), ("many", 1, 1.0, "a"), ("fewer", 1, 1.0, "a"), ("null", 1, 0.0, "a")]
    found = count_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["k", "n"]).first()
    assert found.asDict() == {"added": 1, "removed": 1, "changed": 3, "unchanged": 4}


def test_a_malformed_moment_is_an_error(spark):
    with pytest.raises(ValueError, match="Invalid isoformat"):
        reports.billing_as_of(spark, support.data_dir("sf0.001"), "last week")
