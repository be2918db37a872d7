"""Token counts per section, from one encoding of each whole document.

Encoding sections one by one gives other tokens than the document has.  Here a document
is encoded once, every token is mapped to the characters it covers, and these spans are
joined to the sections' spans.  A token that crosses a section's border goes to exactly
one section, by a stated rule, so that the counts add up to the document's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmeter.llm.bpe import rank_file, text_encoder

Sections = Callable[[str], "np.ndarray"]

# Which section gets a token that crosses borders: the one where it starts, the one where
# it ends, or the one with most of its characters (the first of several).
RULES = ("start", "end", "most")


def line_starts(text: str) -> np.ndarray:
    """Sections that are the lines of a text, each with its line break."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.concatenate([[0], np.flatnonzero(points == 10) + 1])
    return starts[starts < len(points)]


@cache
def _sizes(path: str) -> np.ndarray:
    """The number of bytes of each token."""
    ranks = text_encoder(path).rules.ranks
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = list(map(len, ranks))
    return sizes


def token_spans(text: str, path: str) -> tuple[np.ndarray, np.ndarray]:
    """First and last character of every token; tokens within one character share it."""
    ids = np.array(text_encoder(path).encode(text).split(), np.int64)
    ends = np.cumsum(_sizes(path)[ids])
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    if text.isascii():
        return starts, ends - 1
    character = np.cumsum((np.frombuffer(text.encode("utf-8"), np.uint8) & 0xC0) != 0x80) - 1
    return character[starts], character[ends - 1]


def tokens_per_section(first: np.ndarray, last: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section; ``starts`` are the sections' first characters, in order, from 0."""
    from_section = np.searchsorted(starts, first, "right") - 1
    to_section = np.searchsorted(starts, last, "right") - 1
    owner = (to_section if rule == "end" else from_section).copy()
    if rule == "most":
        for token in np.flatnonzero(from_section != to_section):
            a, b = from_section[token], to_section[token]
            borders = np.concatenate([[first[token]], starts[a + 1 : b + 1], [last[token] + 1]])
            owner[token] = a + np.diff(borders).argmax()
    return np.bincount(owner, minlength=len(starts))


_RESULT = "doc_id long, n_tokens long, sections array<struct<first_char long, n_tokens long>>"


def section_token_counts(
    docs: DataFrame, path: str | None = None, sections: Sections = line_starts, rule: str = "most"
) -> DataFrame:
    """Tokens of every document and of each of its sections.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and repeated rows are
    counted each for itself.  ``path`` names a rank file that every executor can open, by
    default the one in TOKENIZER_DIR.  ``sections`` gives the first character of each section
    of a text, in order, beginning with 0; by default sections are lines.  ``rule`` is one of
    ``RULES``.  A null or empty text has no tokens and no sections.

    Returns ``doc_id``, ``n_tokens`` and ``sections``, whose ``n_tokens`` add up to the document's.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    path = path or rank_file()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, offsets, firsts, counts = [], [0], [], []
            for text in batch.column("text").to_pylist():
                if text:
                    first, last = token_spans(text, path)
                    starts = sections(text)
                    firsts.append(starts)
                    counts.append(tokens_per_section(first, last, starts, rule))
                    totals.append(len(first))
                    offsets.append(offsets[-1] + len(starts))
                else:
                    totals.append(0)
                    offsets.append(offsets[-1])
            none = [np.empty(0, np.int64)]
            inner = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(none + firsts), pa.int64()), pa.array(np.concatenate(none + counts), pa.int64())],
                ["first_char", "n_tokens"],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_tokens": pa.array(totals, pa.int64()),
                    "sections": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), inner),
                }
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, _RESULT)
