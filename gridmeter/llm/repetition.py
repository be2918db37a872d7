"""Quality rules on repetition: how much of a text lies in repeated lines and word sequences.

Boilerplate, spam and faulty extraction repeat themselves.  Word sequences of several lengths are
compared by rolling hashes, and the characters that repeated ones cover are measured
against limits that tighten with the length of the sequence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The greatest share of characters in sequences that occur more than once, by their length.
SEQUENCE_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

# The greatest share of characters in lines that repeat an earlier line.
LINE_LIMIT = 0.20

# The plain rule: least number of words, sequence length, and greatest percentage of words in repeated sequences.
LEAST_WORDS, WINDOW, WINDOW_PERCENT = 10, 5, 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SPACE, _SYMBOL = np.zeros(256, bool), np.zeros(256, bool)
_SPACE[list(b" \t\n\x0b\x0c\r")] = True
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated(codes: np.ndarray, hashes: np.ndarray, length: int) -> np.ndarray:
    """Places where a sequence starts that occurs more than once."""
    _, first, ids = np.unique(hashes, return_index=True, return_inverse=True)
    at, twin = np.arange(len(ids)), first[ids]
    if any((codes[at + k] != codes[twin + k]).any() for k in range(length)):
        # Different sequences share a hash, so they are compared themselves.
        windows = np.lib.stride_tricks.sliding_window_view(codes, length)
        ids = np.unique(windows, axis=0, return_inverse=True)[1]
    return np.flatnonzero(np.bincount(ids)[ids] > 1)


def _covered(places: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a sequence of ``length`` words that starts at one of ``places``."""
    steps = np.zeros(n + 1, np.int64)
    steps[places] += 1
    steps[places + length] -= 1
    return np.cumsum(steps[:-1]) > 0


def measure(text: bytes | None) -> dict:
    """Counts and the greatest breach of a limit for one text in UTF-8."""
    text = text or b""
    data = np.frombuffer(text, np.uint8)
    space = _SPACE[data]
    # Characters of words up to each byte; bytes that continue a character don't count.
    before = np.concatenate([[0], np.cumsum(~space & ((data & 0xC0) != 0x80))])
    borders = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
    chars = before[borders[1::2]] - before[borders[::2]]
    n, total = len(chars), int(before[-1])
    breaches = {}

    seen, repeated = set(), []
    for number, line in enumerate(text.split(b"\n")):
        if line in seen:
            repeated.append(number)
        seen.add(line)
    breaks = np.concatenate([[-1], np.flatnonzero(data == 10), [len(data)]])
    in_line = before[breaks[1:]] - before[breaks[:-1] + 1]
    again = in_line[repeated]
    if again.any():
        breaches["lines"] = int(again.sum()) / total / LINE_LIMIT

    codes = np.fromiter(map(defaultdict(count().__next__).__getitem__, text.split()), np.uint64, n)
    hashes, n_repeat_words = codes, 0
    for length in range(2, min(n, max(SEQUENCE_LIMITS) + 1)):
        hashes = hashes[:-1] * _MULTIPLIER + codes[length - 1 :]
        if length not in SEQUENCE_LIMITS:
            continue
        ordered = np.sort(hashes)
        if not (ordered[1:] == ordered[:-1]).any():
            break  # then longer sequences don't repeat either
        repeats = _covered(_repeated(codes, hashes, length), length, n)
        if length == WINDOW:
            n_repeat_words = int(repeats.sum())
        breaches[f"{length} words"] = int(chars[repeats].sum()) / total / SEQUENCE_LIMITS[length]

    rule = max(breaches, key=breaches.get, default=None)
    return {
        "n_words": n,
        "word_chars": total,
        "n_symbols": int(_SYMBOL[data].sum()),
        "n_dup_lines": int((again > 0).sum()),
        "n_repeat_words": n_repeat_words,
        "base_failed": n < LEAST_WORDS or 100 * n_repeat_words > WINDOW_PERCENT * n,
        "worst_rule": rule,
        "breach": breaches.get(rule, 0.0),
    }


_RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, worst_rule string, breach double"
)


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Counts of repetition in every text, and whether the text passes the rules.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and repeated rows are judged each for
    itself.  Words are runs of characters other than ASCII white space.  A null text has no words,
    and texts of fewer than ten words fail.  An empty table gives no rows.

    Returns ``doc_id``; ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (of ``#*$%&|<>``); ``n_dup_lines`` (lines with a
    word that equal an earlier line); ``n_repeat_words`` (words in five-word sequences that occur more than once);
    ``base_failed`` (too few words, or over a fifth of them in such sequences); ``worst_rule`` and ``breach`` (the repetition limit that is
    most nearly reached or most exceeded, and the measure as a multiple of it); and ``kept``.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                found.append({"doc_id": doc_id} | measure(text.as_py()))
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "double": pa.float64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, _RESULT.split(", "))])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(judge, _RESULT).withColumn("kept", ~F.col("base_failed") & (F.col("breach") <= 1))
