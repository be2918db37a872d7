"""Repetition rules against a plain count; all texts are made up."""

import random
import re

import numpy as np

from gridmeter.llm import repetition


def _texts():
    rng = random.Random(6)
    texts = [None, "", " \n\n", "a", "wort " * 9, "wort " * 10, "é漢 ß # a|b <c>\n" * 4, "a b\n\na b\n a b\n"]
    for _ in range(60):
        # Few words, so that sequences repeat by chance too.
        lines = [" ".join(rng.choices(["ka", "lo", "mité", "$5", "ra"], k=rng.randint(0, 12))) for _ in range(9)]
        texts.append("\n".join(rng.choices(lines, k=rng.randint(1, 12))))
        texts.append(" ".join(f"w{rng.randint(0, 400)}" for _ in range(80)) + "\n" + lines[0] + "\r\t" + lines[0])
    return texts + ["x" * 300_000, "lang genug " * 40_000]


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    total = sum(map(len, words))

    def repeated(length):
        windows = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        times = {}
        for window in windows:
            times[window] = times.get(window, 0) + 1
        return {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(length)}

    lines = text.split("\n")
    again = [line for i, line in enumerate(lines) if line.split() and line in set(lines[:i])] if len(lines) < 99 else []
    n_repeat = len(repeated(5))
    failed = len(words) < 10 or 100 * n_repeat > 20 * len(words)
    shares = [(sum(len("".join(re.findall(r"[^\x20\x09-\x0D]+", line))) for line in again), 0.2)]
    shares += [(sum(len(words[i]) for i in repeated(n)), limit) for n, limit in repetition.SEQUENCE_LIMITS.items()]
    kept = not failed and all(chars / total <= limit for chars, limit in shares)
    return len(words), total, sum(text.count(c) for c in "#*$%&|<>"), len(again), n_repeat, failed, kept


def test_measures_equal_a_plain_count(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 5, True) for i, t in enumerate(texts)], "doc_id long, text string, n_words int, kept boolean")
    found = {r.doc_id: r for r in repetition.repetition_rules(docs.union(docs.limit(0))).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        expected = _plain(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed, r.kept) == expected, text
    assert len({(r.base_failed, r.kept) for r in found.values()}) == 3
    assert repetition.repetition_rules(docs.limit(0)).count() == 0


def test_different_sequences_with_one_hash_are_told_apart():
    codes = np.array([1, 2, 3, 4, 1, 2, 5], np.uint64)
    same = np.zeros(6, np.uint64)
    assert repetition._repeated(codes, same, 2).tolist() == [0, 4]
