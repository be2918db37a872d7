"""Reading a landing directory of NDJSON batch files and CSV dimensions, end to end."""

import json

import pytest

from gridmeter.operators.line_fields import field_report
from gridmeter.sources import TelemetryTables
from gridmeter.sources.landing import classify_lines, count_files, parse_batch_lines, read_ndjson_lines

# Batches, devices and prices below are made up for the test.


def _batch(batch_id, readings, ingested="2026-04-01T00:10:00.000Z"):
    return json.dumps(
        {
            "batch_id": batch_id,
            "device_id": "pump-7",
            "site_id": "yard-3",
            "device_type": "type_a",
            "ingested_at": ingested,
            "readings": readings,
        }
    )


def _reading(ts, value, rate=1.0, state="ACTIVE", temperature=None):
    r = {"ts": ts, "value": value, "rate": rate, "state": state}
    if temperature is not None:
        r["temperature"] = temperature
    return r


def _landing(root, first_file_lines):
    raw = root / "raw" / "readings"
    raw.mkdir(parents=True)
    (raw / "2026-04-01T00.ndjson").write_text("\n".join(first_file_lines) + "\n")
    (raw / "2026-04-01T01.ndjson").write_text("")
    (root / "devices.csv").write_text(
        "device_id,site_id,device_type,expected_interval_s,commissioned_at\r\n"
        "pump-7,yard-3,type_a,45,2026-03-30T22:15:00.000Z\r\n"
    )
    (root / "rate_card.csv").write_text("device_type,unit_price,currency\r\ntype_a,1.35,EUR\r\n")
    return str(root)


def test_lines_keep_their_physical_numbers(spark, tmp_path):
    folder = _landing(tmp_path, [_batch("B1", []), _batch("B2", [])])
    rows = read_ndjson_lines(spark, f"{folder}/raw/readings").collect()
    assert sorted((r["source_file"], r["line_number"]) for r in rows) == [
        ("2026-04-01T00.ndjson", 0),
        ("2026-04-01T00.ndjson", 1),
    ]


@pytest.mark.parametrize("bad", ["{\"batch_id\": \"B9\", \"readings\": [", "   "])
def test_a_bad_line_fails_the_strict_load(spark, tmp_path, bad):
    folder = _landing(tmp_path, [_batch("B1", []), bad, _batch("B2", [])])
    with pytest.raises(ValueError, match="2026-04-01T00.ndjson:1"):
        TelemetryTables.from_landing(spark, folder)


def _lines(spark, texts):
    return spark.createDataFrame([("f", i, x) for i, x in enumerate(texts)], "source_file string, line_number long, line string")


def test_only_lines_of_one_json_object_are_batches(spark):
    # Deliberately corrupted lines, made up for the test.
    texts = {
        '{"batch_id":"a"}': None,
        '\t{"batch_id":"a"} ': None,
        '{"batch_id":"a","readings":7}': None,
        "{}": None,
        '{"batch_id":"a"} junk': "malformed_json",
        '{"batch_id":"a"}{"batch_id":"b"}': "malformed_json",
        '{"batch_id":"a"},{"batch_id":"b"}': "malformed_json",
        '{"batch_id":"a"},"readings":{}': "malformed_json",
        '{"batch_id":"a"}] {}': "malformed_json",
        "{'batch_id':'a'}": "malformed_json",
        '{"batch_id":"a","readings":[': "malformed_json",
        '[{"batch_id":"a"}]': "not_an_object",
        "null": "not_an_object",
        " \t": "blank",
        "": "blank",
    }
    got = classify_lines(_lines(spark, list(texts))).orderBy("line_number").collect()
    assert {r["line"]: r["reason"] for r in got} == texts
    assert all((r["batch_id"] == "a") == ('"a"' in r["line"] and r["reason"] is None) for r in got)


def test_only_numeric_text_becomes_a_number(spark):
    values = {'"12.5"': 12.5, "-3": -3.0, '"1e2"': 100.0, '" 4 "': 4.0, '"12d"': None, '"0x1p3"': None, "NaN": None, '"n/a"': None, "true": None}
    line = '{"readings":[' + ",".join(f'{{"value":{v}}}' for v in values) + "]}"
    batches, bad = parse_batch_lines(_lines(spark, [line]))
    assert [r["value"] for r in batches.first()["readings"]] == list(values.values())
    assert bad.count() == 0


def test_line_numbers_hold_when_files_are_read_in_splits(spark, tmp_path):
    name = "hour+02 a%2B.ndjson"
    (tmp_path / name).write_text("".join(f"{i}\r\n" for i in range(400)) + "400")
    (tmp_path / "empty.ndjson").write_text("")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        lines = read_ndjson_lines(spark, str(tmp_path))
        assert lines.select("line").rdd.getNumPartitions() > 1
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r["source_file"] for r in rows} == {name}
    assert sorted((r["line_number"], r["line"]) for r in rows) == [(i, str(i)) for i in range(401)]
    assert count_files(spark, str(tmp_path)) == 2


def test_field_report_names_missing_mistyped_and_unknown_fields(spark):
    texts = [
        '{"batch_id":"a","Batch_id":"b","readings":[{"value":"5","rate":NaN},{"value":1},3]}',
        '{"batch_id":4,"readings":null}',
        "not a batch",
    ]
    rows = field_report(classify_lines(_lines(spark, texts))).collect()
    got = {tuple(r[:3]): tuple(r[3:]) for r in rows}
    assert got["batch", "batch_id", "string"] == ("ok", 1, 1)
    assert got["batch", "batch_id", "number"] == ("wrong_type", 1, 1)
    assert got["batch", "Batch_id", "string"] == ("unknown", 1, 1)
    assert got["batch", "site_id", "absent"] == ("missing", 2, 2)
    assert got["batch", "readings", "null"] == ("missing", 1, 1)
    assert got["reading", "value", "string"] == ("wrong_type", 1, 1)
    assert got["reading", "rate", "number"] == ("ok", 1, 1)
    assert got["reading", "ts", "absent"] == ("missing", 2, 1)
