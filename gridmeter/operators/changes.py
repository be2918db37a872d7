"""How a table differs from an earlier version of itself."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmeter.operators.curation import with_keys

# Doubles that are closer than this, or than this share of the larger one, are the same figure:
# sums depend on the order of their terms.
TOLERANCE = 1e-6
RELATIVE_TOLERANCE = 1e-9


def _same(a: Column, b: Column, kind: T.DataType) -> Column:
    if not isinstance(kind, T.DoubleType):
        return a.eqNullSafe(b)
    limit = F.greatest(F.lit(TOLERANCE), F.lit(RELATIVE_TOLERANCE) * F.greatest(F.abs(a), F.abs(b)))
    return a.eqNullSafe(b) | F.coalesce(F.abs(a - b) <= limit, F.lit(False))


KINDS = ("added", "removed", "changed", "unchanged")


def count_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], near: str | None = None) -> DataFrame:
    """One row with the number of keys that were ``added``, ``removed``, ``changed`` and left ``unchanged``.

    Nulls are equal.  Where a key has several rows, their distinct rows are compared.  Doubles may differ
    within the tolerances.  Rows are first compared by their hashes, so that only rows which differ are moved whole.
    ``near`` may name a key column with many values whose rows lie side by side in both tables.
    """
    hashed = F.xxhash64(*new.columns)
    both = old.select(*keys, F.lit(True).alias("_old"), hashed.alias("_row")).unionByName(
        new.select(*keys, F.lit(False).alias("_old"), hashed.alias("_row"))
    )
    found = (both.repartition(near) if near else both).groupBy(*keys).agg(
        F.array_sort(F.collect_set(F.when(F.col("_old"), F.col("_row")))).alias("_before"),
        F.array_sort(F.collect_set(F.when(~F.col("_old"), F.col("_row")))).alias("_after"),
    )
    before, after = F.size("_before"), F.size("_after")
    differs = (before > 0) & (after > 0) & (F.col("_before") != F.col("_after"))
    by_hash = found.agg(
        F.count_if(before == 0).alias("added"),
        F.count_if(after == 0).alias("removed"),
        F.lit(0).cast("long").alias("changed"),
        F.count_if(F.col("_before") == F.col("_after")).alias("unchanged"),
    )
    differing = found.where(differs).select(*keys)
    by_value = _count_by_value(with_keys(old, differing), with_keys(new, differing), keys)
    return by_hash.unionByName(by_value).agg(*[F.sum(kind).alias(kind) for kind in KINDS])


def _count_by_value(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The counts of :func:`count_changes`, from one grouping of all rows by key."""
    # Exact columns first, so that rows which differ only in a double's last digits stand in the same order.
    rest = sorted((f for f in new.schema if f.name not in keys), key=lambda f: isinstance(f.dataType, T.DoubleType))
    row = F.struct(*[F.col(f.name) for f in rest])
    both = old.select(*keys, F.lit(True).alias("_old"), row.alias("_row")).unionByName(
        new.select(*keys, F.lit(False).alias("_old"), row.alias("_row"))
    )
    found = both.groupBy(*keys).agg(
        F.array_sort(F.collect_set(F.when(F.col("_old"), F.col("_row")))).alias("_before"),
        F.array_sort(F.collect_set(F.when(~F.col("_old"), F.col("_row")))).alias("_after"),
    )

    def same_row(a: Column, b: Column) -> Column:
        equal = F.lit(True)
        for f in rest:
            equal &= _same(a[f.name], b[f.name], f.dataType)
        return equal

    before, after = F.size("_before"), F.size("_after")
    # Where one list is longer, the other is filled up with nulls, which equal no row.
    pairs = F.zip_with("_before", "_after", lambda a, b: a.isNotNull() & b.isNotNull() & same_row(a, b))
    same = (before == after) & F.forall(pairs, lambda equal: equal)
    kinds = {
        "added": before == 0,
        "removed": after == 0,
        "changed": (before > 0) & (after > 0) & ~same,
        "unchanged": (before > 0) & same,
    }
    return found.agg(*[F.count_if(kind).alias(name) for name, kind in kinds.items()])
