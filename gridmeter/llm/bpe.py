"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a byte string exactly one token can come last in its encoding.
Storing that token per prefix is enough to read off the encoding of any prefix by
walking backwards, to append bytes without touching what is stored, and to re-encode
only near an edit.  A token may follow another one exactly if byte-pair merging, applied
to their joint bytes, never merges across their border.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_50k.tiktoken"

# How texts are split before merging; part of the vocabulary's definition.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Entries that a memo table holds before it is emptied; a memory bound only.
MEMO_ENTRIES = 400_000


class PrefixBpe:
    """The encoding rules of one rank table."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.contents = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # The two tokens whose merge forms a token; a single byte has none.
        self.parts = {rank: self._last_merge(token, rank) for token, rank in ranks.items() if len(token) > 1}
        self.merges = {pair: rank for rank, pair in self.parts.items()}
        self.memo: dict[tuple[int, int], bool] = {}

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int]:
        """Merge the bytes of a token by all lower ranks; two parts remain."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            at = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], rank))
            if self.ranks.get(parts[at] + parts[at + 1], rank) >= rank:
                raise ValueError(f"token {rank} can't be reached by merging")
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joint bytes of two tokens gives these two tokens again.

        Undo their merges, latest first.  At each moment two tokens touch at the border;
        if those would have merged before the next of them was merged away from it, the
        border does not hold.
        """
        known = self.memo.get((left, right))
        if known is not None:
            return known
        pair, parts = (left, right), self.parts
        left_until = right_until = len(self.ranks)
        holds = True
        while holds:
            merged = self.merges.get((left, right))
            if merged is not None and merged < left_until and merged <= right_until:
                holds = False
            elif left not in parts and right not in parts:
                break
            elif right not in parts or (left in parts and left > right):
                left_until, left = left, parts[left][1]
            else:
                right_until, right = right, parts[right][0]
        if len(self.memo) >= MEMO_ENTRIES:
            self.memo.clear()
        self.memo[pair] = holds
        return holds


class PrefixEncoding:
    """The encoding of one piece of bytes, kept as the last token of each of its prefixes."""

    def __init__(self, rules: PrefixBpe, content: bytes = b"") -> None:
        self.rules = rules
        self.content = b""
        self.last: list[int] = []
        self.append(content)

    def _last_token(self, end: int) -> int:
        """The one token that ends the encoding of the first ``end`` bytes."""
        ranks, content, last = self.rules.ranks, self.content, self.last
        for start in range(max(0, end - self.rules.longest), end):
            token = ranks.get(content[start:end])
            if token is not None and (start == 0 or self.rules.may_follow(last[start - 1], token)):
                return token
        raise ValueError("the rank table lacks a single byte")

    def append(self, more: bytes) -> None:
        """Add bytes at the end; nothing stored changes."""
        start = len(self.content)
        self.content += more
        for end in range(start + 1, len(self.content) + 1):
            self.last.append(self._last_token(end))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of bytes ``start`` to ``end``; returns how many prefixes were recomputed.

        Behind the edit, a prefix's last token depends only on as many earlier prefixes
        as the longest token has bytes.  Once that many agree with what was stored, the
        rest is kept.
        """
        kept = self.last[end:]
        tail = self.content[end:]
        del self.last[start:]
        self.content = self.content[:start]
        self.append(new)
        self.content += tail
        edited = len(self.last)
        agreed = 0
        for i, old in enumerate(kept):
            token = self._last_token(edited + i + 1)
            self.last.append(token)
            # A token that reaches into the edit can agree by chance; it does not count.
            agreed = agreed + 1 if token == old and len(self.rules.contents[token]) <= i + 1 else 0
            if agreed >= self.rules.longest:
                self.last.extend(kept[i + 1 :])
                return len(new) + i + 1
        return len(new) + len(kept)

    def tokens(self) -> list[int]:
        """Token ids, read off backwards from the whole content."""
        out, end = [], len(self.content)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.rules.contents[out[-1]])
        return out[::-1]


class _Memo(dict):
    """Computes missing entries; emptied when full, which only costs time."""

    def __init__(self, compute) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        self[key] = value
        return value


class TextEncoder:
    """Encodes and decodes texts; ids are decimal text joined by spaces.

    Last tokens are memoised by prefix, so that words which begin alike share them.
    """

    # Longer pieces keep their prefixes in an array of their own.
    SHORT = 100

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.rules = PrefixBpe(ranks)
        self.split = regex.compile(pattern).findall
        self.bytes_of = {str(rank): token for token, rank in ranks.items()}.__getitem__
        self.last = _Memo(self._last_token)
        self.piece_ids = _Memo(self._piece_ids).__getitem__

    def _last_token(self, prefix: bytes) -> int:
        token_of, may_follow = self.rules.ranks.get, self.rules.may_follow
        token = token_of(prefix)
        if token is not None:
            return token
        for start in range(1, len(prefix)):
            token = token_of(prefix[start:])
            if token is not None and may_follow(self.last[prefix[:start]], token):
                return token
        raise ValueError("the rank table lacks a single byte")

    def _piece_ids(self, piece: str) -> str:
        content = piece.encode("utf-8")
        if len(content) > self.SHORT:
            return " ".join(map(str, PrefixEncoding(self.rules, content).tokens()))
        out = []
        while content:
            token = self.last[content]
            out.append(str(token))
            content = content[: -len(self.rules.contents[token])]
        return " ".join(reversed(out))

    def encode(self, text: str) -> str:
        return " ".join(map(self.piece_ids, self.split(text)))

    def decode(self, ids: str) -> bytes:
        return b"".join(map(self.bytes_of, ids.split()))


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The rank table of a file with one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder per rank file and process."""
    with open(path, "rb") as file:
        return TextEncoder(read_ranks(file.read()))


def rank_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token ids of every text, and the digest of what they decode to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``path`` names a rank
    file that every executor can open, by default the one in TOKENIZER_DIR.  A null or
    empty text has no tokens.  Repeated rows are encoded each for itself.

    Returns ``doc_id``, ``ids`` (array of int), ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by one space) and ``decoded_sha256`` (of the decoded bytes), both lowercase hex.
    """
    path = path or rank_file()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        for batch in batches:
            ids = [encoder.encode(text or "") for text in batch.column("text").to_pylist()]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "joined": pa.array(ids, pa.string()),
                    "ids_sha256": pa.array([hashlib.sha256(i.encode()).hexdigest() for i in ids], pa.string()),
                    "decoded_sha256": pa.array(
                        [hashlib.sha256(encoder.decode(i)).hexdigest() for i in ids], pa.string()
                    ),
                    "n_tokens": pa.array([i.count(" ") + (i != "") for i in ids], pa.int64()),
                }
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    encoded = rows.mapInArrow(
        encode, "doc_id long, joined string, ids_sha256 string, decoded_sha256 string, n_tokens long"
    )
    # Only callers that read the ids pay for turning them into an array.
    ids = F.when(F.col("joined") == "", F.array().cast("array<int>")).otherwise(
        F.split("joined", " ").cast("array<int>")
    )
    return encoded.select("doc_id", ids.alias("ids"), "n_tokens", "ids_sha256", "decoded_sha256")
