"""The billing ledger and extra device fields on small cases with known answers."""

import datetime as dt

from builders import batch, batches_df, devices_df, rate_card_df, reading, t
from gridmeter.operators import curation
from gridmeter.operators.ledger import billing_ledger
from gridmeter.sources import parse_batch_lines
from pyspark.sql import types as T

DEVICE = [("dev-1", "site-1", "type_a", 60, t("2026-05-01T00:00:00Z"))]
RATES = [("type_a", 2.0, "EUR")]


def _pair(rate):
    """Two readings ten seconds apart: ten times ``rate`` units."""
    return [reading("2026-05-02T07:00:00Z", 5.0, rate), reading("2026-05-02T07:00:10Z", 5.0, rate)]


def test_a_replaced_batch_posts_the_difference_on_its_own_day(spark):
    rows = [
        batch("B1", _pair(3.0), ingested="2026-05-02T08:00:00Z", source_file="f5"),
        # Arrives later but comes first in file order, so it replaces the copy above.
        batch("B1", _pair(1.0), ingested="2026-05-04T08:00:00Z", source_file="f1"),
        batch("B2", [], ingested="2026-05-03T08:00:00Z", source_file="f6"),
        # An empty first copy leaves no bill standing.
        batch("B1", [], ingested="2026-05-06T08:00:00Z", source_file="f0"),
        batch("B3", _pair(9.0), ingested="no time", source_file="f7"),
    ]
    ledger = billing_ledger(batches_df(spark, rows), devices_df(spark, DEVICE), rate_card_df(spark, RATES))
    got = [(r["book_date"], r["balance_units"], r["balance_amount"], r["posted_amount"]) for r in ledger.orderBy("book_date").collect()]
    assert got == [
        (dt.date(2026, 5, 2), 30.0, 60.0, 60.0),
        (dt.date(2026, 5, 3), 30.0, 60.0, 0.0),
        (dt.date(2026, 5, 4), 10.0, 20.0, -40.0),
        (dt.date(2026, 5, 6), 0.0, 0.0, -20.0),
    ]


def test_extra_fields_come_from_the_kept_copy(spark):
    readings = '"readings":[{"ts":"2026-05-02T07:00:00Z","value":1,"volts":230}]'
    texts = [
        f'{{"batch_id":"B1","device_id":"dev-1","fw":" 1.2 ","meta":{{"rssi":-70}},{readings}}}',
        f'{{"batch_id":"B1","device_id":"dev-1","fw":"9",{readings}}}',
        f'{{"batch_id":"B2","device_id":"dev-1","FW":"7","meta":"text",{readings}}}',
    ]
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate(texts)], "source_file string, line_number long, line string")
    of_batch = T.StructType.fromDDL("fw STRING, meta STRUCT<rssi: BIGINT>")
    of_reading = T.StructType.fromDDL("volts BIGINT")
    parsed, _ = parse_batch_lines(lines, of_batch, of_reading)
    rows = curation.curate_readings(
        curation.dedup_batches(parsed), devices_df(spark, DEVICE), of_batch.names, of_reading.names
    ).orderBy("batch_id").collect()
    assert [(r["fw"], r["meta"] and r["meta"]["rssi"], r["volts"], r["value"]) for r in rows] == [
        (" 1.2 ", -70, 230, 1.0),
        (None, None, 230, 1.0),
    ]
