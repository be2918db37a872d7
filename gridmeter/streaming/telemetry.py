"""Streaming ingestion of landed batch files, keeping curated readings, usage, bills and alerts current.

Landed files are read with the file stream source in arrival order, a bounded
number per micro-batch.  Each micro-batch (``foreachBatch``):

1. keeps the first copy of each batch id in file order and drops ids that an
   earlier epoch already ingested (they are looked up among the stored ids of the same buckets);
2. curates the new batches and appends their readings;
3. restates whatever the new readings change: the device-hours they fall in
   (usage, then the bills of those hours), the spike verdicts from each
   device's earliest new reading onwards, the silent hours of the devices they
   belong to, the alerts and the device status.

Progress lives in the stream checkpoint; outputs live in an :class:`EpochStore`,
so a restart resumes after the last committed epoch and a replayed epoch
rewrites its own output.  After the whole input the tables equal the batch
results.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmeter import schemas
from gridmeter.functions import floor_hour, python_float_text
from gridmeter.operators import curation, funnel, metering, quality
from gridmeter.sources.landing import classify_lines, count_lines
from gridmeter.streaming.ids import SeenIds
from gridmeter.streaming.store import EpochStore

LANDED_SCHEMA = T.StructType(
    schemas.BATCH.fields
    + [T.StructField("source_file", T.StringType()), T.StructField("line_number", T.LongType())]
)
LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
CLASSIFIED_SCHEMA = T.StructType(
    LANDED_SCHEMA.fields + [T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())]
)

SINKS = ("curated", "hourly", "billing", "alerts", "spikes", "silence", "funnel", "status")
_NEEDS = {"billing": {"hourly"}}

CURATED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("ingested_at", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("reading_pos", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("state", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
    ]
)
# Stored readings are kept in folders by event day, counted modulo this number: about three
# years of days stay apart, and devices with broken clocks cannot add folders without end.
DAY_FOLDERS = 1_024
STORED_SCHEMA = T.StructType(CURATED_SCHEMA.fields + [T.StructField("day_folder", T.IntegerType())])
# The last readings of each device and event day, from which spike verdicts take their history.
TAILS_SCHEMA = T.StructType(CURATED_SCHEMA.fields + [T.StructField("day", T.IntegerType())])
DAYS_SCHEMA = T.StructType([T.StructField("day", T.IntegerType())])
DEVICE_HOURS_SCHEMA = T.StructType([T.StructField("device_id", T.StringType()), T.StructField("ts", T.TimestampType())])
ANOMALY_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampType() if c == "ts" else T.StringType()) for c in schemas.ANOMALY_COLUMNS]
)
ALERT_SCHEMA = T.StructType(ANOMALY_SCHEMA.fields + [T.StructField("reading_pos", T.IntegerType())])
DEVICES_SCHEMA = T.StructType([T.StructField("device_id", T.StringType())])
MARKS_SCHEMA = T.StructType([T.StructField("device_id", T.StringType()), T.StructField("_from", T.TimestampType())])
HOURS_SCHEMA = T.StructType([T.StructField("hour_utc", T.TimestampType())])
HOUR_KEYS_SCHEMA = T.StructType([T.StructField("device_id", T.StringType()), *HOURS_SCHEMA.fields])
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("hour_utc", T.TimestampType()),
        T.StructField("samples_count", T.LongType()),
        T.StructField("value_avg", T.DoubleType()),
        T.StructField("value_min", T.DoubleType()),
        T.StructField("value_max", T.DoubleType()),
        T.StructField("delivered_units", T.DoubleType()),
        T.StructField("active_seconds", T.LongType()),
    ]
)
BILLING_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.StringType()),
        T.StructField("hour_utc", T.TimestampType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("total_delivered_units", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
    ]
)
FUNNEL_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in schemas.FUNNEL_COLUMNS])
STATUS_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("last_ts", T.TimestampType()),
        T.StructField("site_id", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("reading_pos", T.IntegerType()),
    ]
)


def _day():
    """Number of a reading's event day; null for readings without a time."""
    return F.unix_date(F.to_date("ts")).alias("day")


def _folder_of(day):
    """Folder number of an event day; -1 for readings without a time."""
    return F.coalesce(F.pmod(day, F.lit(DAY_FOLDERS)), F.lit(-1))


def _last_readings(rows: DataFrame, *by: str) -> DataFrame:
    """The last ``SPIKE_HISTORY`` readings of each group in event order."""
    w = Window.partitionBy(*by).orderBy(
        F.col("ts").desc(), F.col("batch_id").desc_nulls_first(), F.col("reading_pos").desc()
    )
    return rows.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= quality.SPIKE_HISTORY).drop("_k")


class TelemetryStream:
    """A restartable stream from a landing folder of batch files to the stored tables in ``state_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        state_dir: str,
        devices: DataFrame,
        rate_card: DataFrame | None = None,
        sinks: Iterable[str] = SINKS,
        files_per_trigger: int = 64,
    ):
        self.spark = spark
        self.landing_dir = landing_dir
        self.store = EpochStore(spark, state_dir)
        self.ids = SeenIds(self.store)
        self.devices = devices
        self.rate_card = rate_card
        wanted = set(sinks)
        for s in list(wanted):
            wanted |= _NEEDS.get(s, set())
        self.sinks = wanted
        self.files_per_trigger = files_per_trigger

    # ------------------------------------------------------------ running

    def source(self) -> DataFrame:
        return (
            self.spark.readStream.schema(LANDED_SCHEMA)
            .option("maxFilesPerTrigger", self.files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(self.landing_dir)
        )

    def run_available(self) -> None:
        """Process every file landed so far, then stop; progress is kept for the next run."""
        query = (
            self.source()
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.store.path("_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    # ------------------------------------------------------------ one micro-batch

    def process(self, landed: DataFrame, epoch: int) -> None:
        store = self.store
        landed = landed.persist(StorageLevel.MEMORY_AND_DISK)
        seen = self.ids.like(landed, epoch)
        fresh = curation.dedup_batches(landed, known=seen).persist(StorageLevel.MEMORY_AND_DISK)
        self.ids.add(fresh, epoch)
        curated = curation.curate_readings(fresh, self.devices)
        metered = "hourly" in self.sinks
        if metered:
            curated = self.by_hour(curated).persist(StorageLevel.MEMORY_AND_DISK)
        folders = curated.select(*CURATED_SCHEMA.names, _folder_of(_day()).alias("day_folder"))
        store.write("curated", epoch, folders, by="day_folder", divided=metered)
        stored = store.read_or_empty("curated", STORED_SCHEMA)
        new_rows = stored.where(F.col("epoch") == epoch).drop("epoch", "day_folder")

        if "funnel" in self.sinks:
            store.write("funnel", epoch, funnel.ingest_funnel(landed, fresh, self.devices))
        if "alerts" in self.sinks:
            store.write("alerts", epoch, self._alert_rows(new_rows))
        if "status" in self.sinks:
            store.write("status", epoch, self._status_rows(new_rows))
        if metered:
            self._restate_hours(curated, epoch)
            curated.unpersist()
        if "spikes" in self.sinks:
            self._rejudge_spikes(new_rows, epoch)
        if "silence" in self.sinks:
            # Silence depends only on the hours in which a device reported.
            hours = quality.observed_hours(new_rows).withColumnRenamed("hour_utc", "ts")
            store.write("device_hours", epoch, hours)
            touched = new_rows.select("device_id").distinct()
            stored_hours = store.read_or_empty("device_hours", DEVICE_HOURS_SCHEMA).where(F.col("epoch") <= epoch)
            history = stored_hours.join(touched, "device_id", "left_semi")
            store.write("silence_devices", epoch, touched)
            store.write("silence", epoch, quality.rule_silence(history, self.devices))
        fresh.unpersist()
        landed.unpersist()

    def days_from(self, new_rows: DataFrame, epoch: int) -> list[int]:
        """Folders of all days with readings from the earliest new reading on, and of readings without a time."""
        self.store.write("event_days", epoch, new_rows.where(F.col("ts").isNotNull()).select(_day()).distinct())
        known = self.store.read_or_empty("event_days", DAYS_SCHEMA).where(F.col("epoch") <= epoch)
        first = known.where(F.col("epoch") == epoch).agg(F.min("day").alias("_first"))
        later = known.join(first, F.col("day") >= F.col("_first")).select(_folder_of(F.col("day")).alias("folder"))
        return [-1, *(row["folder"] for row in later.distinct().collect())]  # at most DAY_FOLDERS + 1 numbers

    def _rejudge_spikes(self, new_rows: DataFrame, epoch: int) -> None:
        """Re-judge R3 from each touched device's earliest new reading onwards.

        Readings before that point keep their verdicts: their preceding 30
        readings did not change.  The re-judged readings lie on the days from the earliest new reading on, and only
        these days are read.  The 30 readings before them come from there and from the last readings kept for
        every earlier day.
        """
        store, columns = self.store, CURATED_SCHEMA.names
        starts = new_rows.groupBy("device_id").agg(F.min("ts").alias("_from"))
        folders = self.days_from(new_rows, epoch)
        stored = store.read_or_empty("curated", STORED_SCHEMA)
        recent = stored.where((F.col("epoch") <= epoch) & F.col("day_folder").isin(folders)).select(*columns)
        rows = recent.join(F.broadcast(starts), "device_id", "inner")  # one row per device
        affected = F.col("ts").isNull() | (F.col("_from").isNotNull() & (F.col("ts") >= F.col("_from")))
        tails = store.latest("tails", ["device_id", "day"], TAILS_SCHEMA, only=starts.select("device_id"))
        before = tails.where(~_folder_of(F.col("day")).isin(folders)).select(*columns)
        context = _last_readings(rows.where(~affected).select(*columns).unionByName(before), "device_id")
        judged = quality.rule_spike(rows.where(affected).select(*columns).unionByName(context))
        hits = judged.join(starts, "device_id").where(affected).drop("_from")
        store.write("spike_marks", epoch, starts)
        store.write("spikes", epoch, hits)

        touched = new_rows.where(F.col("ts").isNotNull()).select("device_id", _day()).distinct()
        of_days = recent.withColumn("day", _day()).join(touched, ["device_id", "day"], "left_semi")
        store.write("tails", epoch, _last_readings(of_days, "device_id", "day"))

    def _alert_rows(self, rows: DataFrame) -> DataFrame:
        r1 = rows.where((F.col("value") < quality.VALUE_MIN) | (F.col("value") > quality.VALUE_MAX))
        r2 = rows.where(F.col("state") == "FAULT")
        def tag(hits: DataFrame, rule: str, details) -> DataFrame:
            return hits.select(
                F.lit(rule).alias("rule_id"),
                "device_id",
                "site_id",
                "ts",
                F.lit(quality.SEVERITY[rule]).alias("severity"),
                "batch_id",
                details.alias("details"),
                "reading_pos",
            )

        return tag(r1, "R1", python_float_text("value")).unionByName(tag(r2, "R2", F.lit("FAULT")))

    def _status_rows(self, rows: DataFrame) -> DataFrame:
        timed = rows.where(F.col("ts").isNotNull())
        order = F.struct("ts", "batch_id", "reading_pos")
        return timed.groupBy("device_id").agg(
            F.max_by(F.struct("ts", "site_id", "state", "value", "batch_id", "reading_pos"), order).alias("s")
        ).select(
            "device_id",
            F.col("s.ts").alias("last_ts"),
            F.col("s.site_id").alias("site_id"),
            F.col("s.state").alias("state"),
            F.col("s.value").alias("value"),
            F.col("s.batch_id").alias("batch_id"),
            F.col("s.reading_pos").alias("reading_pos"),
        )

    def same_days(self, epoch: int) -> DataFrame:
        """Readings stored up to ``epoch`` on the days for which it brought any; other folders are not read."""
        stored = self.store.read_or_empty("curated", STORED_SCHEMA)
        brought = stored.where(F.col("epoch") == epoch).select("day_folder").distinct()
        folders = [r["day_folder"] for r in brought.collect()]  # at most DAY_FOLDERS + 1 numbers
        return stored.where((F.col("epoch") <= epoch) & F.col("day_folder").isin(folders)).drop("day_folder")

    @staticmethod
    def by_hour(rows: DataFrame) -> DataFrame:
        """Readings with their ``hour_utc``, divided by hour and device.

        Each device-hour lies in one task and each day in few, so the readings are stored and metered without
        being moved again.
        """
        return rows.withColumn("hour_utc", floor_hour("ts")).repartitionByRange("hour_utc", "device_id")

    @staticmethod
    def of_hours(rows: DataFrame, touched: DataFrame) -> DataFrame:
        """Readings of the ``touched`` device-hours, with their ``hour_utc``."""
        return rows.withColumn("hour_utc", floor_hour("ts")).join(touched, ["device_id", "hour_utc"], "left_semi")

    def _restate_hours(self, new_rows: DataFrame, epoch: int) -> None:
        """Meter the device-hours of ``new_rows``, which :meth:`by_hour` has divided.

        Most device-hours have new readings only and are metered where these lie.  Reopened ones also have readings of
        earlier epochs, and only their readings are moved.
        """
        store, keys = self.store, HOUR_KEYS_SCHEMA.names
        timed = new_rows.dropna(subset=keys)
        earlier = self.same_days(epoch).where(F.col("epoch") < epoch).drop("epoch").withColumn("hour_utc", floor_hour("ts"))
        known = earlier.select(*keys).distinct()
        store.write("reopened_hours", epoch, known.join(timed.select(*keys).distinct(), keys, "left_semi"))
        stored = store.read_or_empty("reopened_hours", HOUR_KEYS_SCHEMA)
        reopened = stored.where(F.col("epoch") == epoch).select(*keys)
        late, alone = curation.split_by_bins(timed, reopened)
        before, _ = curation.split_by_bins(earlier, reopened)
        both = late.unionByName(self.of_hours(before, reopened))
        usage = metering.hourly_aggregates(alone).unionByName(metering.hourly_aggregates(both))
        store.write("hourly", epoch, usage)
        if "billing" in self.sinks and self.rate_card is not None:
            hours = new_rows.where(F.col("hour_utc").isNotNull()).select("hour_utc").distinct()
            store.write("billing_hours", epoch, hours)
            current = store.latest("hourly", ["device_id", "hour_utc"], HOURLY_SCHEMA, only=hours)
            store.write("billing", epoch, metering.hourly_billing(current, self.rate_card))

    # ------------------------------------------------------------ current tables

    def curated(self) -> DataFrame:
        return self.store.read_or_empty("curated", STORED_SCHEMA).drop("epoch", "day_folder")

    def hourly(self) -> DataFrame:
        return self.store.latest("hourly", ["device_id", "hour_utc"], HOURLY_SCHEMA).select(*schemas.HOURLY_COLUMNS)

    def billing(self) -> DataFrame:
        hours = self.store.read_or_empty("billing_hours", HOURS_SCHEMA)
        last = hours.groupBy("hour_utc").agg(F.max("epoch").alias("epoch"))
        rows = self.store.read_or_empty("billing", BILLING_SCHEMA)
        return rows.join(last, ["hour_utc", "epoch"], "left_semi").select(*schemas.BILLING_COLUMNS)

    def alerts(self) -> DataFrame:
        rows = self.store.read_or_empty("alerts", ALERT_SCHEMA).drop("epoch")
        w_cols = ["rule_id", "device_id", "ts"]
        w = Window.partitionBy(*w_cols).orderBy(F.col("batch_id").asc_nulls_last(), F.col("reading_pos").asc_nulls_last())
        return rows.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1).select(*schemas.ANOMALY_COLUMNS)

    def _by_device(self, table: str, devices_table: str) -> DataFrame:
        marks = self.store.read_or_empty(devices_table, DEVICES_SCHEMA)
        last = marks.groupBy("device_id").agg(F.max("epoch").alias("epoch"))
        rows = self.store.read_or_empty(table, ANOMALY_SCHEMA)
        return rows.join(last, ["device_id", "epoch"], "left_semi").select(*schemas.ANOMALY_COLUMNS)

    def spikes(self) -> DataFrame:
        """Verdicts that no later epoch re-judged."""
        hits = self.store.read_or_empty("spikes", ANOMALY_SCHEMA).alias("h")
        marks = self.store.read_or_empty("spike_marks", MARKS_SCHEMA).alias("m")
        covered = (
            (F.col("h.device_id") == F.col("m.device_id"))
            & (F.col("m.epoch") > F.col("h.epoch"))
            & (F.col("h.ts").isNull() | (F.col("m._from").isNotNull() & (F.col("h.ts") >= F.col("m._from"))))
        )
        return hits.join(marks, covered, "left_anti").select(*schemas.ANOMALY_COLUMNS)

    def silence(self) -> DataFrame:
        return self._by_device("silence", "silence_devices")

    def funnel(self) -> DataFrame:
        rows = self.store.read_or_empty("funnel", FUNNEL_SCHEMA)
        return rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in schemas.FUNNEL_COLUMNS])

    def status(self) -> DataFrame:
        rows = self.store.read_or_empty("status", STATUS_SCHEMA)
        order = F.struct("last_ts", "batch_id", "reading_pos")
        g = rows.groupBy("device_id").agg(F.max_by(F.struct("last_ts", "site_id", "state", "value", "batch_id"), order).alias("s"))
        return g.select("device_id", "s.last_ts", "s.site_id", "s.state", "s.value", "s.batch_id")


class LineStream:
    """A restartable stream from landed raw line files to parsed batches and a quarantine."""

    def __init__(self, spark: SparkSession, landing_dir: str, state_dir: str, files_per_trigger: int = 64):
        self.spark = spark
        self.landing_dir = landing_dir
        self.store = EpochStore(spark, state_dir)
        self.files_per_trigger = files_per_trigger

    def run_available(self) -> None:
        source = (
            self.spark.readStream.schema(LINE_SCHEMA)
            .option("maxFilesPerTrigger", self.files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(self.landing_dir)
        )
        query = (
            source.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.store.path("_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def process(self, lines: DataFrame, epoch: int) -> None:
        # Each line is parsed once; the three results are read off the stored lines.
        self.store.write("lines", epoch, classify_lines(lines))

    def _lines(self) -> DataFrame:
        return self.store.read_or_empty("lines", CLASSIFIED_SCHEMA)

    def parsed(self) -> DataFrame:
        return self._lines().where(F.col("reason").isNull()).select(*schemas.BATCH_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self._lines().where(F.col("reason").isNotNull()).select(*LINE_SCHEMA.names, "reason")

    def line_counts(self) -> DataFrame:
        """Lines read, parsed and quarantined per landed file."""
        return count_lines(self._lines())
