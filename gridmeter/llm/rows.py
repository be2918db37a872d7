"""Choosing one row of each class of documents, also where ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmeter.session import checkpoint_root


def keep_one_row(docs: DataFrame, found: DataFrame, key: Column) -> DataFrame:
    """``docs`` with one row of each class, all its columns unchanged.

    ``found`` has a row for each row of ``docs``: its ``doc_id``, the ``keep_id`` of the row that stays, its
    ``class``, and as ``key`` what the column ``key`` gives for the row.  An id that names a single row
    decides about that row.  Rows without an id or with a shared one are told apart by their
    key; if several rows of a class could stay, one does.
    """
    checkpoint_root(docs.sparkSession)
    found = found.checkpoint()
    named = found.where(F.col("doc_id").isNotNull()).groupBy("doc_id")
    ids = named.agg(F.count("*").alias("n"), F.bool_or(F.col("doc_id") == F.col("keep_id")).alias("stays"))
    shared = F.col("n") > 1
    gone = ids.where(shared | ~F.coalesce("stays", F.lit(False))).select("doc_id")
    clear = docs.where(F.col("doc_id").isNotNull()).join(gone, "doc_id", "left_anti").select(*docs.columns)

    unclear = docs.where(F.col("doc_id").isNull())
    repeated = ids.where(shared).select("doc_id")
    if not repeated.isEmpty():  # else there is no need to shuffle the texts again
        unclear = unclear.union(docs.join(repeated, "doc_id", "left_semi").select(*docs.columns))
    rest = (
        unclear.select(F.struct("*").alias("row"), key.alias("key"))
        .join(found.select("key", "class", "keep_id").distinct(), "key")
        .where(F.col("row.doc_id").eqNullSafe(F.col("keep_id")))
        .dropDuplicates(["class"])
    )
    return clear.union(rest.select("row.*"))
