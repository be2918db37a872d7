"""Sorting blocks of passages with a difference cover, against a plain search."""

import random

import numpy as np

from gridmeter.llm import substring_dedup
from gridmeter.llm.substring_dedup import COVER, LENGTH, PERIOD


def test_any_two_positions_reach_the_cover_together():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeats_among_passages_equal_a_plain_search(monkeypatch):
    rng = random.Random(1)
    for trial in range(150):
        monkeypatch.setattr(substring_dedup, "_BLOCK", rng.choice([7, 1 << 19]))
        letters = rng.choice([b"a", b"ab", b"\0a", bytes(range(256))])
        source = bytes(rng.choice(letters) for _ in range(400))
        passages = []
        for doc_id in range(rng.randint(0, 8)):
            n, at = rng.randint(1, 90), rng.randint(0, 200)
            content = bytearray(source[at : at + n + LENGTH - 1])
            if rng.random() < 0.5:
                content[rng.randrange(len(content))] = rng.choice(letters)
            passages.append((doc_id, rng.randint(0, 50), n, bytes(content)))
        expected, seen = set(), set()
        for doc_id, first, n, content in passages:
            for i in range(n):
                string = content[i : i + LENGTH]
                if string in seen:
                    expected.add((doc_id, first + i))
                seen.add(string)
        found = [(d, first + i) for d, first, n in substring_dedup.repeats_among(passages) for i in range(n)]
        assert len(found) == len(expected) and set(found) == expected, trial


def test_strings_shorter_than_the_block_end_are_compared_whole():
    text = np.frombuffer(b"x" * LENGTH + b"x" * (LENGTH - 1) + b"y", np.uint8)
    assert substring_dedup.repeated_starts(text, np.array([0, LENGTH])).tolist() == []
    assert substring_dedup.repeated_starts(text, np.array([0, 1, LENGTH])).tolist() == [1]
