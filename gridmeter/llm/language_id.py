"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams in order of frequency.  A document gets the
language whose profile disagrees least with its own, measured by how far each n-gram is
out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# N-grams in a profile; one that a language lacks counts as this far out of place.
PROFILE_SIZE = 300

# Documents per language from which profiles are learned, chosen by a hash of their id.
TRAINING_DOCS = 1000

# Parts of a language whose first documents are picked on their own, so that no task sorts a whole language.
SALTS = 64

UNDETERMINED = "und"

_not_letters = regex.compile(r"\P{L}+").sub


def ngram_codes(text: str | None) -> np.ndarray:
    """Codes of all n-grams of one to three characters; runs of other characters than letters are one space."""
    letters = _not_letters(" ", f" {text or ''} ".lower())
    if letters == " ":
        return np.empty(0, np.int64)
    one = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    two = one[:-1] | one[1:] << 21
    three = two[:-1] | one[2:] << 42
    return np.concatenate([one[one != 32], two, three])


def top_ngrams(codes: np.ndarray) -> np.ndarray:
    """The most frequent codes, most frequent first; equal counts in order of code."""
    values, counts = np.unique(codes, return_counts=True)
    if len(values) > PROFILE_SIZE:
        least = np.partition(counts, -PROFILE_SIZE)[-PROFILE_SIZE]
        values, counts = values[counts >= least], counts[counts >= least]
    return values[np.argsort(-counts, kind="stable")][:PROFILE_SIZE]


@dataclass
class Profiles:
    """The ranks of all profiled n-grams in each language."""

    langs: list[str]
    codes: np.ndarray  # sorted
    ranks: np.ndarray  # one row per code, one column per language

    @classmethod
    def of(cls, tops: dict[str, np.ndarray]) -> Profiles:
        langs = sorted(tops)
        codes = np.unique(np.concatenate([np.empty(0, np.int64), *tops.values()]))
        ranks = np.full((len(codes), len(langs)), PROFILE_SIZE, np.int32)
        for column, lang in enumerate(langs):
            ranks[np.searchsorted(codes, tops[lang]), column] = np.arange(len(tops[lang]))
        return cls(langs, codes, ranks)

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language with the least out-of-place distance, and how clearly it leads (0 to 1)."""
        top = top_ngrams(ngram_codes(text))
        if not len(top) or not self.langs:
            return UNDETERMINED, 0.0
        own = np.arange(len(top), dtype=np.int32)
        at = np.minimum(np.searchsorted(self.codes, top), len(self.codes) - 1)
        known = self.codes[at] == top
        distance = np.abs(self.ranks[at[known]] - own[known, None]).sum(axis=0) + PROFILE_SIZE * int((~known).sum())
        best = int(distance.argmin())
        rest = np.delete(distance, best)
        lead = 1.0 - distance[best] / rest.min() if len(rest) and rest.min() else 1.0
        return self.langs[best], 0.5 + 0.5 * float(lead)


def learn_profiles(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS) -> Profiles:
    """Profiles from ``doc_id``, ``text`` and ``lang``; rows without a language are not used.

    At most ``docs_per_language`` documents of each language are read, chosen by a hash of
    ``doc_id``, so that the effort is bounded however many labels there are.
    """
    known = labelled.where(F.col("lang").isNotNull())
    chosen = known.select("lang", "doc_id", F.xxhash64("doc_id").alias("_hash"))
    for keys in (["lang", F.pmod("_hash", F.lit(SALTS))], ["lang"]):
        order = Window.partitionBy(*keys).orderBy("_hash", "doc_id")
        chosen = chosen.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= docs_per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = batch.column("text").to_pylist()
            for lang in set(langs):
                codes = np.concatenate([ngram_codes(texts[i]) for i in np.flatnonzero(langs == lang)])
                values, counts = np.unique(codes, return_counts=True)
                yield pa.record_batch(
                    {"lang": pa.array([lang] * len(values), pa.string()), "code": values, "n": counts.astype(np.int64)}
                )

    counts = (
        known.select("doc_id", "lang", "text")
        # At most docs_per_language ids of each language, so the texts need no shuffle.
        .join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
        .select("lang", "text")
        .mapInArrow(count, "lang string, code long, n long")
        .groupBy("lang", "code")
        .agg(F.sum("n").alias("n"))
    )
    rank = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = counts.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= PROFILE_SIZE)
    tops: dict[str, list[tuple[int, int]]] = {}
    for row in top.select("lang", "rank", "code").collect():
        tops.setdefault(row["lang"], []).append((row["rank"], row["code"]))
    return Profiles.of({lang: np.array([c for _, c in sorted(ranked)], np.int64) for lang, ranked in tops.items()})


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """The language of every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and repeated rows are
    judged each for itself.  A text that is null or has no letters gives ``und`` with score 0.

    Returns ``doc_id``, ``lang_pred`` and ``score``, 0.5 for a tie with the next language and 1 for a
    perfect match.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.nearest(text) for text in batch.column("text").to_pylist()]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "lang_pred": pa.array([lang for lang, _ in found], pa.string()),
                    "score": pa.array([score for _, score in found], pa.float64()),
                }
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(identify, "doc_id long, lang_pred string, score double")
