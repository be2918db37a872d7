"""Raw NDJSON batch lines: scanning landing files and parsing lines against the batch schema.

Parsing happens in the JVM with ``from_json``.  Numbers may arrive as JSON
numbers, as numeric text or as ``NaN`` literals, so reading fields are first
decoded as text and then converted; a line that is not one JSON object is set
aside in a quarantine with its provenance and raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmeter import schemas

NO_FIELDS = T.StructType([])

_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
# Plain and scientific notation; a cast alone would also take "12d" and hexadecimal text.
_NUMERIC_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def read_placed_lines(spark: SparkSession, folder: str, glob: str = "*.ndjson") -> DataFrame:
    """One row per physical line of the landing files: ``source_file, line_number, line``.

    ``source_file`` is the file's name.  Large files are read in several splits, and a split can't tell how many lines
    come before it.  ``line_number`` is therefore the line's place: where its split begins and a number that
    increases within it.  :func:`number_lines` turns places into numbers.
    """
    # Names come with percent escapes, in which a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return spark.read.text(folder, lineSep="\n", pathGlobFilter=glob).select(
        name.alias("source_file"),
        F.struct(
            F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place")
        ).alias("line_number"),
        # Most lines don't end in a carriage return, and are not searched for one.
        F.when(F.contains(F.right("value", F.lit(2)), F.lit("\r")), F.regexp_replace("value", "\r$", ""))
        .otherwise(F.col("value"))
        .alias("line"),
    )


def number_lines(placed: DataFrame) -> DataFrame:
    """Rows of :func:`read_placed_lines`, or derived from them, with 0-based physical line numbers.

    A line's number is its position in the split plus the lines of the file's earlier splits, taken from a
    table with one row per split.  ``placed`` is read twice, but only for its places the first time.
    """
    split, place = F.col("line_number.split"), F.col("line_number.place")
    earlier = Window.partitionBy("source_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        placed.groupBy("source_file", split.alias("_split"))
        .agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_lines"))
        .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
        .drop("_lines")
    )
    # One short row per split goes to every task, so the lines themselves stay where they are read.
    numbered = placed.withColumn("_split", split).join(F.broadcast(splits), ["source_file", "_split"])
    return numbered.withColumn("line_number", place - F.col("_first") + F.col("_before")).select(*placed.columns)


def read_ndjson_lines(spark: SparkSession, folder: str, glob: str = "*.ndjson") -> DataFrame:
    """One row per physical line of the landing files, with its file's name and 0-based number."""
    return number_lines(read_placed_lines(spark, folder, glob))


def count_files(spark: SparkSession, folder: str, glob: str = "*.ndjson") -> int:
    """Number of landing files, those without any line included."""
    return len(spark.read.text(folder, pathGlobFilter=glob).inputFiles())


def _to_double(c: Column) -> Column:
    """JSON number or numeric text as a double; NaN and other text become null."""
    return F.when(c.rlike(_NUMERIC_TEXT), c.try_cast("double"))


def _elements(line: Column) -> Column:
    """The text as the first of two elements of an array, of which :func:`_is_one_object` judges the number and form."""
    return F.from_json(
        F.concat(F.lit("["), line, F.lit(',{"end of line":true}]')),
        "array<struct<`end of line`: boolean>>",
        _JSON_OPTIONS,
    )


def _is_one_object(elements: Column) -> Column:
    """Whether the text behind :func:`_elements` is exactly one JSON object.

    Anything after the object breaks the array, or changes the number of its elements.
    """
    return F.coalesce(
        (F.size(elements) == 2) & F.get(elements, F.lit(0)).isNotNull() & F.get(elements, F.lit(1))["end of line"],
        F.lit(False),
    )


def _as_text(fields: list[T.StructField]) -> list[T.StructField]:
    return [T.StructField(f.name, T.StringType()) for f in fields]


def classify_lines(
    lines: DataFrame, extra_batch: T.StructType = NO_FIELDS, extra_reading: T.StructType = NO_FIELDS
) -> DataFrame:
    """Every line with its batch columns, its provenance, its raw text and a ``reason``.

    ``reason`` is null for a line that is one JSON object; other lines have null
    batch columns and the reason ``blank``, ``not_an_object`` or
    ``malformed_json``.  The extra fields are kept with the types asked for; a
    value of another type gives null.
    """
    reading = T.StructType(_as_text(schemas.READING.fields) + extra_reading.fields)
    plain = [f for f in schemas.BATCH.fields if f.name != "readings"]
    batch = T.StructType(
        _as_text(plain) + [T.StructField("readings", T.ArrayType(reading))] + extra_batch.fields
    )
    line = F.col("line")
    reason = (
        F.when(_is_one_object(F.col("_elements")), F.lit(None).cast("string"))
        .when(line.isNull() | line.rlike(r"^\s*$"), F.lit("blank"))
        .when(~line.rlike(r"^\s*\{"), F.lit("not_an_object"))
        .otherwise(F.lit("malformed_json"))
    )
    # A column of its own, so that the elements are parsed once and not for each of their uses.
    split = lines.select("source_file", "line_number", "line", _elements(line).alias("_elements"))
    judged = split.select("source_file", "line_number", "line", reason.alias("reason"))
    parsed = judged.withColumn("_j", F.from_json(F.when(F.col("reason").isNull(), line), batch, _JSON_OPTIONS))

    def typed(r: Column) -> Column:
        declared = [
            (_to_double(r[f.name]) if isinstance(f.dataType, T.DoubleType) else r[f.name]).alias(f.name)
            for f in schemas.READING.fields
        ]
        return F.struct(*declared, *[r[f.name].alias(f.name) for f in extra_reading.fields])

    return parsed.select(
        *[F.col("_j")[f.name].alias(f.name) for f in plain],
        F.transform(F.col("_j")["readings"], typed).alias("readings"),
        "source_file",
        "line_number",
        *[F.col("_j")[f.name].alias(f.name) for f in extra_batch.fields],
        "line",
        "reason",
    )


def require_ids(classified: DataFrame) -> DataFrame:
    """Classified lines in which a batch without a batch, device or site id or a device type has reason ``missing_id``."""
    unidentified = F.greatest(*[F.col(c).isNull() for c in ("batch_id", "device_id", "site_id", "device_type")])
    reason = F.when(F.col("reason").isNull() & unidentified, F.lit("missing_id")).otherwise(F.col("reason"))
    return classified.withColumn("reason", reason)


def parse_batch_lines(
    lines: DataFrame, extra_batch: T.StructType = NO_FIELDS, extra_reading: T.StructType = NO_FIELDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``source_file, line_number, line`` rows into parsed batches and a quarantine.

    Returns ``(batches, quarantine)``.  ``batches`` has the batch columns with
    typed reading fields, then the extra batch fields; ``quarantine`` keeps
    ``source_file, line_number, line, reason`` for every other line.
    """
    classified = classify_lines(lines, extra_batch, extra_reading)
    batches = classified.where(F.col("reason").isNull()).drop("line", "reason")
    quarantine = classified.where(F.col("reason").isNotNull())
    return batches, quarantine.select("source_file", "line_number", "line", "reason")


def count_lines(classified: DataFrame) -> DataFrame:
    """Lines read, parsed and quarantined per file, from :func:`classify_lines`."""
    return classified.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("reason").isNull()).alias("lines_parsed"),
        F.count_if(F.col("reason").isNotNull()).alias("lines_quarantined"),
    )
