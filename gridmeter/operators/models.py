"""Learned views of device usage: next-day forecasts, anomaly scores, usage-profile clusters, fault risk.

Features are built with DataFrame aggregations over the hourly usage; model
fitting uses Spark ML estimators, which train on the distributed rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmeter.functions import floor_hour, utc_day

# Weight decay per day of history in the next-day forecast.
FORECAST_DECAY = 0.7


def daily_units(hourly: DataFrame) -> DataFrame:
    """Delivered units per device and day, and the hours in which they are known."""
    return hourly.groupBy("device_id", utc_day("hour_utc").alias("day")).agg(
        F.coalesce(F.sum("delivered_units"), F.lit(0.0)).alias("units"),
        F.count("delivered_units").alias("hours"),
    )


def usage_forecast_next_day(hourly: DataFrame, decay: float = FORECAST_DECAY) -> DataFrame:
    """Forecast each device's units for the day after its last reported day.

    The forecast is a mean of all the device's daily totals, each scaled from the hours
    with known units to a full day, so outages do not pull the forecast down.  A day's
    weight falls by ``decay`` with each calendar day before the last.  A device without
    any known units gets a null forecast.
    """
    per_day = daily_units(hourly)
    last = F.max("day").over(Window.partitionBy("device_id"))
    aged = per_day.withColumn("_age", F.datediff(last, "day"))
    per_hour = F.try_divide("units", "hours")
    weight = F.when(F.col("hours") > 0, F.pow(F.lit(decay), F.col("_age")))
    g = aged.groupBy("device_id").agg(
        F.max("day").alias("_last_day"),
        (F.try_divide(F.sum(weight * per_hour), F.sum(weight)) * 24).alias("forecast_units"),
        F.count(F.lit(1)).alias("history_days"),
        F.max_by("units", "day").alias("last_day_units"),
    )
    return g.select(
        "device_id",
        F.date_add("_last_day", 1).alias("forecast_day"),
        "forecast_units",
        "history_days",
        "last_day_units",
    )


SCORE_FEATURES = ("delivered_units", "value_avg", "active_seconds", "samples_count")
MIN_SPREAD = 0.01


def learned_anomaly_score(hourly: DataFrame) -> DataFrame:
    """Score each device-hour by how far its features sit from the device's own hour-of-day norm.

    Per device and hour of day the mean and standard deviation of each feature are
    learned from all other days, so an extreme hour does not widen its own norm; the
    score is the root mean square of the feature z-scores, and ``top_feature`` names the
    largest deviation.  A deviation counts in units of at least ``MIN_SPREAD`` of the mean,
    which gives a device that never varied a finite score.
    """
    slot = Window.partitionBy("device_id", F.hour("hour_utc"))
    # Both frames grow from row to row; one that shrinks would be summed again for every row.
    before, after = (
        slot.orderBy(order).rowsBetween(Window.unboundedPreceding, -1) for order in (F.asc("hour_utc"), F.desc("hour_utc"))
    )
    joined = hourly.withColumn("history_hours", F.count("*").over(before) + F.count("*").over(after))
    for c in SCORE_FEATURES:
        # Counts, means and variances of the days before and after, put together.
        n, m, v = ([f(c).over(w) for w in (before, after)] for f in (F.count, F.avg, F.var_pop))
        n, m, v = n, [F.coalesce(x, F.lit(0.0)) for x in m], [F.coalesce(x, F.lit(0.0)) for x in v]
        total = n[0] + n[1]
        mean = F.try_divide(n[0] * m[0] + n[1] * m[1], total)
        spread = F.try_divide(n[0] * v[0] + n[1] * v[1], total) + F.try_divide(
            n[0] * n[1] * (m[0] - m[1]) * (m[0] - m[1]), total * total
        )
        joined = joined.withColumns({f"_m_{c}": mean, f"_s_{c}": F.sqrt(spread)})
    zs = {}
    for c in SCORE_FEATURES:
        unit = F.greatest(F.col(f"_s_{c}"), F.abs(f"_m_{c}") * MIN_SPREAD, F.lit(MIN_SPREAD))
        zs[c] = F.abs(F.col(c).cast("double") - F.col(f"_m_{c}")) / unit
    scored = joined.select(
        "device_id",
        "hour_utc",
        "history_hours",
        *[F.coalesce(z, F.lit(0.0)).alias(f"_z_{c}") for c, z in zs.items()],
    )
    zcols = [F.col(f"_z_{c}") for c in SCORE_FEATURES]
    score = F.sqrt(sum(z * z for z in zcols) / F.lit(float(len(zcols))))
    top = F.greatest(*zcols)
    top_name = F.coalesce(*[F.when(F.col(f"_z_{c}") == top, F.lit(c)) for c in SCORE_FEATURES])
    return scored.select("device_id", "hour_utc", score.alias("score"), top_name.alias("top_feature"), "history_hours")


def device_profiles(hourly: DataFrame) -> DataFrame:
    """Per device: its shares of units and of active seconds in each UTC hour of day, as 48 columns.

    Shares make devices with the same daily shape alike whatever their level.
    """
    rows = hourly.withColumn("hod", F.hour("hour_utc"))
    hours = list(range(24))
    units = rows.groupBy("device_id").pivot("hod", hours).agg(F.avg(F.coalesce("delivered_units", F.lit(0.0))))
    units = _shares(units, "u", hours).withColumn("daily_units", F.col("_total"))
    active = rows.groupBy("device_id").pivot("hod", hours).agg(F.avg("active_seconds"))
    return units.drop("_total").join(_shares(active, "a", hours).drop("_total"), "device_id")


def _shares(profile: DataFrame, prefix: str, hours: list[int]) -> DataFrame:
    """Hourly averages divided by their absolute sum, and their sum as ``_total``."""
    values = [F.coalesce(F.col(str(h)), F.lit(0.0)) for h in hours]
    size = sum((F.abs(v) for v in values), F.lit(0.0))
    shares = [F.coalesce(F.try_divide(v, size), F.lit(0.0)).alias(f"{prefix}{h}") for h, v in zip(hours, values, strict=True)]
    return profile.select("device_id", *shares, sum(values, F.lit(0.0)).alias("_total"))


def device_profile_clusters(hourly: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster devices by their hour-of-day usage shape with k-means on their hourly shares."""
    prof = device_profiles(hourly)
    cols = [c for c in prof.columns if c not in ("device_id", "daily_units")]
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, kmeans]).fit(prof)
    out = model.transform(prof)
    centers = model.stages[-1].clusterCenters()
    spark = hourly.sparkSession
    center_df = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centers)], "cluster int, center array<double>"
    )
    with_center = out.select("device_id", "cluster", vector_to_array("features").alias("_f")).join(
        F.broadcast(center_df), "cluster"  # k rows
    )
    dist = F.sqrt(
        F.aggregate(
            F.zip_with("_f", "center", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        )
    )
    return with_center.join(prof.select("device_id", F.col("daily_units").alias("profile_daily_units")), "device_id").select(
        "device_id", F.col("cluster").cast("int").alias("cluster"), dist.alias("distance_to_center"), "profile_daily_units"
    )


FAULT_FEATURES = (
    "samples_count",
    "value_avg",
    "value_max",
    "active_seconds",
    "fault_readings",
    "last_fault",
    "prev_fault_readings",
)


def fault_features(curated: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per device-hour: usage features, FAULT counts of this and the previous hour, and the label.

    ``label`` is 1.0 when the device reports FAULT in the next hour, 0.0 when it reports
    otherwise, and null when it sends nothing in that hour.
    """
    rows = curated.where(F.col("ts").isNotNull()).withColumn("hour_utc", floor_hour("ts"))
    order = F.struct("ts", "batch_id", "reading_pos")
    faults = rows.groupBy("device_id", "hour_utc").agg(
        F.count_if(F.col("state") == "FAULT").alias("fault_readings"),
        F.max_by(F.coalesce(F.col("state") == "FAULT", F.lit(False)).cast("double"), order).alias("last_fault"),
    )
    hours = Window.partitionBy("device_id").orderBy("hour_utc")
    step = F.expr("INTERVAL 1 HOUR")
    before = F.when(F.lag("hour_utc").over(hours) + step == F.col("hour_utc"), F.lag("fault_readings").over(hours))
    after = F.when(F.lead("hour_utc").over(hours) - step == F.col("hour_utc"), F.lead("fault_readings").over(hours))
    faults = faults.select("*", before.alias("prev_fault_readings"), (after > 0).cast("double").alias("label"))
    base = hourly.select("device_id", "hour_utc", "samples_count", "value_avg", "value_max", "active_seconds")
    feats = base.join(faults, ["device_id", "hour_utc"], "left")
    return feats.select(
        "device_id",
        "hour_utc",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FAULT_FEATURES],
        "label",
    )


def fault_risk_model(curated: DataFrame, hourly: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Probability that each device reports FAULT in the next hour, from a logistic regression.

    The model trains on the earliest ``train_share`` of hours and scores every
    device-hour; ``split`` tells which rows were held out.  Hours whose next hour is
    unknown are scored but not learned from; their ``fault_next_hour`` is null.  Fitting passes over the
    features many times, so these are kept: one short row per device-hour, not the readings behind it.
    """
    feats = fault_features(curated, hourly).persist(StorageLevel.MEMORY_AND_DISK)
    cut = feats.agg(F.percentile_approx(F.unix_seconds("hour_utc"), train_share, 1000)).scalar()
    labelled = feats.withColumn(
        "split", F.when(F.unix_seconds("hour_utc") <= cut, F.lit("train")).otherwise(F.lit("test"))
    )
    assembler = VectorAssembler(inputCols=list(FAULT_FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(
        labelled.where((F.col("split") == "train") & F.col("label").isNotNull())
    )
    scored = model.transform(labelled)
    return scored.select(
        "device_id",
        "hour_utc",
        vector_to_array("probability")[1].alias("fault_probability"),
        F.col("label").cast("int").alias("fault_next_hour"),
        "split",
    )
