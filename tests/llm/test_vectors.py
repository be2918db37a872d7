"""Vector operators against brute-force versions, on small rows made up for these tests."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from gridmeter.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, score string, anchor int, codes string"


def _rows():
    rng = random.Random(8)
    rows = [(i, [rng.choice([-0.5, -0.1, 0.0, 0.2, 0.25, 0.7]) for _ in range(16)], i % 3) for i in range(120)]
    rows += [(i, [rng.gauss(0, 0.3) for _ in range(16)], i % 3 or None) for i in range(120, 200)]
    # Odd rows: no vector, a missing component, components that are no numbers, equal vectors, a repeated row.
    rows += [(200, None, 1), (201, [None] + [0.1] * 15, 1), (202, [math.nan] * 16, 2), (203, [math.inf] * 16, 2)]
    rows += [(204, [0.25] * 16, 1), (205, [0.25] * 16, 1), (206, [0.25] * 16, 2), (206, [0.25] * 16, 2)]
    rng.shuffle(rows)
    return rows


ROWS = _rows()


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame([(*r, "x", 1, None) for r in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _kept(scale):
    for i, vector, label in ROWS:
        if vector and all(x is not None and math.isfinite(x) for x in vector):
            yield i, [math.floor(scale * float(np.float32(x))) for x in vector], label


def _nearest(part, codebook):
    return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), k) for k, entry in enumerate(codebook))


def test_codes_equal_a_plain_computation(vectors):
    rows = sorted(_kept(4096), key=lambda r: r[0])
    codebooks = [[r[1][4 * p : 4 * p + 4] for r in rows[:5]] for p in range(4)]
    for _ in range(3):
        for p, codebook in enumerate(codebooks):
            members = defaultdict(list)
            for _, vector, _ in rows:
                part = vector[4 * p : 4 * p + 4]
                members[_nearest(part, codebook)[1]].append(part)
            codebooks[p] = [
                [sum(column) // len(members[k]) for column in zip(*members[k], strict=True)] if members[k] else entry
                for k, entry in enumerate(codebook)
            ]
    expected = []
    for i, vector, label in rows:
        found = [_nearest(vector[4 * p : 4 * p + 4], codebooks[p]) for p in range(4)]
        expected.append((i, None if label is None else str(label), [k for _, k in found], sum(e for e, _ in found)))
    coded, learned = vector_codes.compress_vectors(vectors, parts=4, entries=5, rounds=3)
    assert learned.tolist() == codebooks
    assert sorted(map(tuple, coded.collect()), key=str) == sorted(expected, key=str)


def test_codes_of_few_or_no_vectors(spark, none):
    coded, codebooks = vector_codes.compress_vectors(none)
    assert coded.count() == 0 and codebooks.size == 0
    two = spark.createDataFrame([(1, [0.5] * 8, None), (None, [0.1] * 8, 3)], "vec_id long, embedding array<double>, label int")
    coded, codebooks = vector_codes.compress_vectors(two)
    assert codebooks.shape == (8, 2, 1) and {tuple(r.codes) for r in coded.collect()} == {(0,) * 8, (1,) * 8}
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(two, parts=3)


@pytest.mark.parametrize("per_pass", [5, 1000])
def test_hard_negatives_equal_all_scores(vectors, none, monkeypatch, per_pass):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_PASS", per_pass)
    rows = [r for r in _kept(256) if r[2] is not None]
    expected = []
    for anchor in {r[0]: r for r in rows if r[0] % 4 == 0 or r[0] > 203}.values():
        scored = sorted((-sum(a * b for a, b in zip(anchor[1], r[1], strict=True)), r[0], r[2]) for r in rows)
        near = [r for r in scored if r[2] == anchor[2] and r[1] != anchor[0]][:4]
        for positive, name, _ in near:
            window = [r for r in scored if r[2] != anchor[2] and 50 * -positive <= 100 * -r[0] <= 95 * -positive]
            expected += [(anchor[0], name, k + 1, r[1], -positive, -r[0]) for k, r in enumerate(window[:2])]
    is_anchor = (vectors["vec_id"] % 4 == 0) | (vectors["vec_id"] > 203)
    found = hard_negatives.mine_hard_negatives(vectors, is_anchor, positives=4, negatives=2)
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 100
    assert hard_negatives.mine_hard_negatives(none, none["vec_id"] > 0).count() == 0


def test_the_scan_strikes_off_what_cannot_reach_the_range():
    rng = np.random.default_rng(4)
    columns = rng.integers(-90, 90, (12, 500)).astype(float)
    anchor = rng.integers(-90, 90, 12).astype(float)
    order = np.argsort(-np.abs(anchor))
    scores = anchor @ columns
    rows, found = hard_negatives._scan(
        columns, columns.min(axis=1), columns.max(axis=1), anchor, order, [6, 9, 12], np.arange(500), 5000, 20000, 0
    )
    inside = np.flatnonzero((scores >= 5000) & (scores <= 20000))
    assert rows.tolist() == inside.tolist() and (found == scores[inside]).all()
