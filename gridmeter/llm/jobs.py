"""Jobs over the ``documents`` and ``embeddings`` tables: each takes (spark, folder) and returns a DataFrame.

They run the operators of this package with production settings over whole tables and whole
texts, and reduce long outputs such as token ids to counts and digests.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmeter.llm import (
    bpe,
    decontamination,
    exact_dedup,
    language_id,
    license_scan,
    repetition,
    sharding,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
    vector_codes,
)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, never used for learning: ``crc32`` of the id's text is divisible by 5."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def license_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named or quoted in each document, with the places of license-naming phrases."""
    found = license_scan.scan_licenses(documents(spark, folder))
    base = F.array_sort(F.array_distinct("phrases.label"))
    every = F.array_sort(F.array_distinct(F.concat("phrases.label", "spans.label")))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.covered"), F.lit(0.0))).alias("score"),
        "spans",
    )


def language_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by profiles learned from the documents that are not held out."""
    docs = documents(spark, folder)
    profiles = language_id.learn_profiles(docs.where(~held_out()))
    found = language_id.identify_languages(docs, profiles)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def exact_dedup_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose texts are equal apart from white space, and which row of each stays."""
    found = exact_dedup.exact_duplicates(documents(spark, folder))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of what they decode to."""
    found = bpe.encode_texts(documents(spark, folder))
    return found.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return decontamination.contaminated(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document and of each of its lines."""
    return token_counts.section_token_counts(documents(spark, folder))


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes, equal texts kept together."""
    found = sharding.shard_by_bytes(documents(spark, folder))
    return found.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the component of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(documents(spark, folder))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and the digest of what remains."""
    found = substring_dedup.remove_repeats(documents(spark, folder))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["first"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256"
    )


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A model learned from the labelled documents that are not held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    labelled = documents(spark, folder).select("doc_id", "text").join(labels, "doc_id")
    return toxicity.learn_toxicity(labelled.where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic."""
    found = toxicity.score_toxicity(documents(spark, folder), toxicity_model(spark, folder))
    return found.select(
        "doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of repetition in each document, and whether the document passes the quality rules."""
    return repetition.repetition_rules(documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "worst_rule",
        "breach",
    )


def vector_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    """The short code of each vector, its error, and the error of all vectors with the same label."""
    found, codebooks = vector_codes.compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    found = found.checkpoint()
    by_label = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    return found.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
