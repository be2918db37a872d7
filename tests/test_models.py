"""Model jobs: checked against brute-force computations and held-out data."""

import datetime as dt
import math

from pyspark.sql import functions as F

import support
from gridmeter.operators import metering, models
from gridmeter.plans import core


def _hourly(spark, name="sf0.01"):
    return metering.hourly_aggregates(core.curated(spark, support.data_dir(name)))


HOURLY = (
    "device_id string, hour_utc string, samples_count long, value_avg double, value_min double, value_max double,"
    " delivered_units double, active_seconds long"
)


def _hours(spark, rows):
    """Made-up device-hours from (device, hour, units)."""
    full = [(d, h, 10, 50.0, 50.0, 50.0, u, 100) for d, h, u in rows]
    return spark.createDataFrame(full, HOURLY).withColumn("hour_utc", F.col("hour_utc").cast("timestamp"))


def test_unknown_hours_do_not_lower_a_forecast(spark):
    rows = [("d", f"2026-04-01 {h:02d}:00:00", 10.0 if h % 2 else None) for h in range(24)]
    assert models.usage_forecast_next_day(_hours(spark, rows)).first()["forecast_units"] == 240.0


def test_a_forecast_uses_all_days_by_calendar_age(spark):
    days = [1, 2, 20, 30]
    rows = [("d", f"2026-04-{d:02d} 05:00:00", float(d)) for d in days]
    got = models.usage_forecast_next_day(_hours(spark, rows)).first()
    weights = [models.FORECAST_DECAY ** (30 - d) for d in days]
    assert got["history_days"] == 4
    assert math.isclose(got["forecast_units"], 24 * sum(w * d for w, d in zip(weights, days)) / sum(weights))


def test_an_extreme_hour_scores_far_above_the_rest(spark):
    rows = [("d", f"2026-04-{d:02d} 05:00:00", 1e9 if d == 9 else 10.0 + d % 3) for d in range(1, 15)]
    scores = {r["hour_utc"].day: r["score"] for r in models.learned_anomaly_score(_hours(spark, rows)).collect()}
    assert scores[9] > 1000 * max(v for day, v in scores.items() if day != 9)


def test_the_same_shape_at_another_level_shares_a_cluster(spark):
    shapes = {"day": range(8, 18), "night": range(0, 6)}
    rows = [
        (f"{name}-{level}", f"2026-04-01 {h:02d}:00:00", level * (1.0 if h in busy else 0.0))
        for name, busy in shapes.items()
        for level in (1, 1000)
        for h in range(24)
    ]
    cluster = {r["device_id"]: r["cluster"] for r in models.device_profile_clusters(_hours(spark, rows), k=2).collect()}
    assert cluster["day-1"] == cluster["day-1000"] != cluster["night-1"] == cluster["night-1000"]


def test_anomaly_score_is_zero_for_a_device_with_constant_history(spark):
    rows = spark.createDataFrame(
        [("d", f"2026-04-0{d} 05:00:00", 10, 50.0, 50.0, 50.0, 5.0, 100) for d in range(1, 5)],
        "device_id string, hour_utc string, samples_count long, value_avg double, value_min double, value_max double,"
        " delivered_units double, active_seconds long",
    ).withColumn("hour_utc", F.col("hour_utc").cast("timestamp"))
    assert {r["score"] for r in models.learned_anomaly_score(rows).collect()} == {0.0}


def test_clusters_cover_every_device(spark):
    hourly = _hourly(spark)
    out = models.device_profile_clusters(hourly).collect()
    assert len(out) == hourly.select("device_id").distinct().count()
    assert all(0 <= r["cluster"] < 4 and r["distance_to_center"] >= 0 for r in out)


def test_fault_risk_beats_chance_on_held_out_hours(spark):
    cur = core.curated(spark, support.data_dir("sf0.1"))
    scored = models.fault_risk_model(cur, metering.hourly_aggregates(cur)).where((F.col("split") == "test") & F.col("fault_next_hour").isNotNull())
    pdf = scored.select("fault_probability", "fault_next_hour").toPandas()
    pos = pdf[pdf.fault_next_hour == 1].fault_probability.values
    neg = pdf[pdf.fault_next_hour == 0].fault_probability.values
    assert len(pos) > 0 and len(neg) > 0
    # Area under the ROC curve as the share of (positive, negative) pairs ranked correctly.
    wins = sum(float((p > neg).sum()) + 0.5 * float((p == neg).sum()) for p in pos)
    auc = wins / (len(pos) * len(neg))
    assert auc > 0.5


def test_fault_features_look_at_adjacent_hours_only(spark):
    faults = {1: 2, 2: 0, 3: 1, 6: 1}  # nothing was sent at 4 and 5
    readings = [
        ("d", dt.datetime(2026, 3, 1, hour, minute), "b", minute, "FAULT" if minute < n else "IDLE")
        for hour, n in faults.items()
        for minute in range(3)
    ]
    curated = spark.createDataFrame(readings, "device_id string, ts timestamp, batch_id string, reading_pos int, state string")
    hours = [("d", dt.datetime(2026, 3, 1, hour), 3, 1.0, 1.0, 0) for hour in faults]
    hourly = spark.createDataFrame(
        hours, "device_id string, hour_utc timestamp, samples_count long, value_avg double, value_max double, active_seconds long"
    )
    found = {r.hour_utc.hour: (r.prev_fault_readings, r.label) for r in models.fault_features(curated, hourly).collect()}
    assert found == {1: (0.0, 0.0), 2: (2.0, 1.0), 3: (0.0, None), 6: (0.0, None)}
