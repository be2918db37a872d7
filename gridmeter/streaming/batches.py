"""A store of delivered batches, keyed by batch id, into which further deliveries are merged.

Each merge adds only the copies that are new or come earlier in file order than the stored one.  The
first copy in file order always counts, so reading the store needs no history of merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmeter import schemas
from gridmeter.operators.curation import FILE_ORDER, dedup_batches
from gridmeter.streaming.ids import batch_bucket
from gridmeter.streaming.store import EpochStore

STORED_BATCHES = T.StructType(
    schemas.BATCH.fields
    + [T.StructField("source_file", T.StringType()), T.StructField("line_number", T.LongType())]
    + [T.StructField("bucket", T.IntegerType())]
)


class BatchStore:
    def __init__(self, store: EpochStore):
        self.store = store

    def _rows(self, before: int | None = None) -> DataFrame:
        return self.store.read_or_empty("batches", STORED_BATCHES, before=before)

    def merge(self, arrivals: DataFrame, number: int) -> DataFrame:
        """Merge ``arrivals`` as merge ``number``, and return the batches that they added or replaced.

        Numbers ascend.  A merge that is repeated under its number replaces what it wrote before.  Rows without a
        ``batch_id`` are left out.
        """
        first = dedup_batches(arrivals.select(*schemas.BATCH_COLUMNS).where(F.col("batch_id").isNotNull()))
        first = first.withColumn("bucket", batch_bucket())
        if self.store.read("batches") is None:
            self.store.write("batches", number, first, by="bucket")
            return self._added(number)
        stored = self._rows(before=number)
        if number:
            touched = [row["bucket"] for row in first.select("bucket").distinct().collect()]  # at most BUCKETS numbers
            stored = stored.where(F.col("bucket").isin(touched))
        place = F.struct(*FILE_ORDER)
        known = stored.groupBy("batch_id").agg(F.min(place).alias("_stored"))
        better = F.col("_stored").isNull() | (place < F.col("_stored"))
        self.store.write("batches", number, first.join(known, "batch_id", "left").where(better).drop("_stored"), by="bucket")
        return self._added(number)

    def _added(self, number: int) -> DataFrame:
        return self._rows().where(F.col("epoch") == number).select(*schemas.BATCH_COLUMNS)

    def read(self, before: int | None = None) -> DataFrame:
        """One row per batch: the first copy in file order among all merges, or those before number ``before``."""
        return dedup_batches(self._rows(before).select(*schemas.BATCH_COLUMNS))
