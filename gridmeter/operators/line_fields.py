"""Which fields raw batch lines hold, and of which JSON types."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmeter import schemas

_TYPES = {str: "string", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}
# Short names of infinity, which the line parser takes and Python's does not.
_SHORT_INFINITY = re.compile(r"[+-]?INF\b|\+Infinity")


def _declared(schema: T.StructType) -> dict[str, str]:
    names = {T.StringType: "string", T.DoubleType: "number", T.ArrayType: "array"}
    return {f.name: names[type(f.dataType)] for f in schema.fields}


DECLARED = {"batch": _declared(schemas.BATCH), "reading": _declared(schemas.READING)}


def _decode(line: str) -> dict:
    try:
        return json.loads(line, parse_int=float)
    except ValueError:
        return json.loads(_SHORT_INFINITY.sub("NaN", line), parse_int=float)


def _fields(level: str, item: dict) -> Iterator[tuple[str, str, str]]:
    for name, value in item.items():
        yield level, name, _TYPES[type(value)]
    for name in DECLARED[level].keys() - item.keys():
        yield level, name, "absent"


def _count_fields(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Objects and lines per (level, field, type), summed over each group of lines."""
    for frame in frames:
        objects, lines = Counter(), Counter()
        for line in frame["line"]:
            batch = _decode(line)
            found = Counter(_fields("batch", batch))
            readings = batch.get("readings")
            for reading in readings if isinstance(readings, list) else ():
                if isinstance(reading, dict):
                    found.update(_fields("reading", reading))
            objects.update(found)
            lines.update(found.keys())
        yield pd.DataFrame(
            [(*key, n, lines[key]) for key, n in objects.items()],
            columns=["level", "field", "json_type", "objects", "lines"],
        )


def field_report(classified: DataFrame) -> DataFrame:
    """Objects and lines per level, field and JSON type found in valid lines, with a verdict.

    ``classified`` comes from :func:`gridmeter.sources.landing.classify_lines`.
    The verdict is ``ok``, ``missing`` (null or absent) or ``wrong_type`` for
    declared fields, and ``unknown`` for all others.
    """
    counts = classified.where(F.col("reason").isNull()).select("line").mapInPandas(
        _count_fields, "level string, field string, json_type string, objects long, lines long"
    )
    expected = F.create_map(
        *[F.lit(x) for level, fields in DECLARED.items() for name, kind in fields.items() for x in (f"{level}.{name}", kind)]
    )
    declared = F.try_element_at(expected, F.concat_ws(".", "level", "field"))
    verdict = (
        F.when(declared.isNull(), F.lit("unknown"))
        .when(F.col("json_type").isin("null", "absent"), F.lit("missing"))
        .when(F.col("json_type") == declared, F.lit("ok"))
        .otherwise(F.lit("wrong_type"))
    )
    return (
        counts.groupBy("level", "field", "json_type")
        .agg(F.sum("objects").alias("objects"), F.sum("lines").alias("lines"))
        .select("level", "field", "json_type", verdict.alias("verdict"), "objects", "lines")
    )
