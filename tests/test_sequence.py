"""Bounded-block sequence windows give the same answers as one window over each device's whole history."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridmeter.operators import quality, reports
from gridmeter.operators.sequence import event_order, prior_max, with_sequence_index

BASE = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["d1", "d2", "d3"]),
        st.one_of(st.none(), st.integers(0, 60 * 60 * 30)),
        st.sampled_from(["b1", "b2", "b3"]),
        st.integers(0, 3),
        st.one_of(st.none(), st.floats(0, 100, allow_nan=False)),
        st.sampled_from(["ACTIVE", "IDLE", "FAULT", None]),
    ),
    min_size=1,
    max_size=120,
)


def _frame(spark, rows):
    data = [
        (d, None if s is None else BASE + dt.timedelta(seconds=s), b, p, v, state)
        for d, s, b, p, v, state in rows
    ]
    return spark.createDataFrame(
        data, "device_id string, ts timestamp, batch_id string, reading_pos int, value double, state string"
    ).withColumn("site_id", F.lit("s"))


@settings(max_examples=8, deadline=None)
@given(rows_strategy)
def test_sequence_index_matches_row_number(spark, rows):
    df = _frame(spark, rows)
    w = Window.partitionBy("device_id").orderBy(*event_order())
    expected = df.withColumn("seq", F.row_number().over(w) - 1)
    got = with_sequence_index(df)
    cols = ["device_id", "ts", "batch_id", "reading_pos", "seq"]
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == sorted(
        map(tuple, expected.select(cols).collect()), key=str
    )


@settings(max_examples=8, deadline=None)
@given(rows_strategy, st.integers(32, 45))
def test_trailing_stats_across_small_blocks(spark, rows, block):
    df = _frame(spark, rows)
    small = quality.trailing_stats(df, history=30, block_size=block)
    big = quality.trailing_stats(df, history=30, block_size=1 << 20)
    cols = ["device_id", "ts", "batch_id", "reading_pos", "mu", "sigma"]

    def norm(frame):
        return sorted(
            (tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in frame.select(cols).collect()), key=str
        )

    assert norm(small) == norm(big)


@settings(max_examples=8, deadline=None)
@given(rows_strategy, st.integers(2, 5))
def test_next_reading_across_small_blocks(spark, rows, block):
    df = _frame(spark, rows)
    timed = df.where(F.col("ts").isNotNull())
    w = Window.partitionBy("device_id").orderBy(*event_order())
    expected = timed.withColumn("next_ts", F.lead("ts").over(w))
    got = reports.next_readings(df, block_size=block)
    cols = ["device_id", "ts", "batch_id", "reading_pos", "next_ts"]
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == sorted(
        map(tuple, expected.select(cols).collect()), key=str
    )


@settings(max_examples=6, deadline=None)
@given(rows_strategy, st.integers(2, 5))
def test_sessions_and_episodes_match_a_single_pass(spark, rows, block):
    df = _frame(spark, rows)
    timed = sorted(
        (r for r in df.collect() if r["ts"] is not None),
        key=lambda r: (r["device_id"], r["ts"], r["batch_id"], r["reading_pos"]),
    )
    sessions, episodes = [], []
    prev = None
    for r in timed:
        same = prev is not None and prev["device_id"] == r["device_id"]
        if r["state"] == "ACTIVE":
            gap_ok = same and (r["ts"] - prev["ts"]).total_seconds() <= 900
            if same and prev["state"] == "ACTIVE" and gap_ok:
                sessions[-1][2] += 1
            else:
                sessions.append([r["device_id"], r["ts"], 1])
        if r["state"] == "FAULT":
            if same and prev["state"] == "FAULT":
                episodes[-1][2] += 1
            else:
                episodes.append([r["device_id"], r["ts"], 1])
        prev = r
    got_s = sorted((r["device_id"], r["session_start"], r["readings"]) for r in reports.active_sessions(df, block_size=block).collect())
    got_e = sorted((r["device_id"], r["start_ts"], r["readings"]) for r in reports.fault_episodes(df).collect())
    naive = lambda xs: sorted((a, b.replace(tzinfo=None) if b.tzinfo else b, c) for a, b, c in xs)
    assert naive(got_s) == naive(sessions)
    assert naive(got_e) == naive(episodes)


def test_prior_max_is_the_maximum_of_earlier_rows(spark):
    rows = [("d", "f1", 0, 5), ("d", "f1", 1, 3), ("d", "f2", 0, 9), ("d", "f2", 1, 1), ("d", "f3", 0, 2), ("e", "f1", 0, 7)]
    df = spark.createDataFrame(rows, "device_id string, source_file string, line_number int, v int")
    out = prior_max(df, "device_id", "v", "p", order=[F.col("line_number")], chunk=F.col("source_file"))
    got = sorted((r["device_id"], r["source_file"], r["line_number"], r["p"]) for r in out.collect())
    assert got == [("d", "f1", 0, None), ("d", "f1", 1, 5), ("d", "f2", 0, 5), ("d", "f2", 1, 9), ("d", "f3", 0, 9), ("e", "f1", 0, None)]
