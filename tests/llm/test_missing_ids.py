"""Deduplication and decontamination of rows whose ids are missing or repeated; all texts are made up."""

from collections import Counter

import pytest

from gridmeter.llm import decontamination, exact_dedup, simhash, substring_dedup

LONG = " ".join(f"wort{i}" for i in range(60))
ROWS = [
    (None, "a b c"),
    (1, "a b c"),
    (1, "a b c"),
    (2, LONG),
    (2, "other words here"),
    (None, LONG),
    (None, "only without an id"),
    (None, "only without an id"),
    (3, None),
    (None, None),
    (4, LONG),
    (4, LONG),
]
ONE_EACH = sorted([(1, "a b c"), (2, LONG), (2, "other words here"), (None, "only without an id"), (3, None)], key=str)


@pytest.fixture(scope="module")
def docs(spark):
    # The further columns have names that the operators use themselves.
    rows = [(i, t, "x", 1, None) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, class int, keep_id string").repartition(3)


@pytest.mark.parametrize("keep_one", [exact_dedup.drop_exact_duplicates, simhash.keep_one_per_component])
def test_one_row_of_each_class_stays(docs, keep_one):
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == ONE_EACH


def test_every_row_has_a_class(docs):
    found = Counter((r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(docs).collect())
    assert found == {
        (None, 1, 3): 1,
        (1, 1, 3): 2,
        (2, 2, 4): 1,
        (None, 2, 4): 1,
        (4, 2, 4): 2,
        (2, 2, 1): 1,
        (None, None, 2): 2,
        (3, 3, 2): 1,
        (None, 3, 2): 1,
    }
    assert simhash.near_duplicates(docs).count() == len(ROWS)


def test_rows_with_a_benchmark_item_go_whatever_their_id(spark, docs):
    benchmark = spark.createDataFrame([(7, LONG), (None, "a b c"), (8, None)], "item_id long, text string")
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted((r.text or "" for r in clean.collect())) == sorted(t or "" for _, t in ROWS if t not in (LONG, "a b c"))


def test_benchmark_items_with_a_shared_or_missing_id_are_found(spark):
    first, second, third = (" ".join(f"{w}{i}" for i in range(40)) for w in ("eins", "zwei", "drei"))
    items = [(0, first), (0, second), (0, second), (5, second), (None, third)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(1, f"so {first} on"), (2, f"so {second} on"), (3, f"so {third} on"), (4, LONG)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter(tuple(r) for r in decontamination.contaminated(docs, benchmark).collect())
    assert found == Counter([(1, 0, 1.0), (2, 0, 1.0), (2, 5, 1.0), (3, None, 1.0)])
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()] == [4]


def test_a_repeated_row_does_not_remove_itself(spark):
    docs = spark.createDataFrame([(4, LONG), (4, LONG), (5, LONG), (None, LONG)], "doc_id long, text string").repartition(4)
    kept = Counter((r.doc_id, bytes(r.kept).decode()) for r in substring_dedup.remove_repeats(docs).collect())
    assert kept == Counter([(4, LONG), (4, LONG), (5, ""), (None, "")])


def test_passages_of_texts_with_a_shared_or_missing_id(spark):
    other = " ".join(f"other{i}" for i in range(60))
    rows = [(7, LONG), (7, other), (9, f"{other}!"), (None, LONG), (None, "new"), (None, None), (1, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = Counter((r.doc_id, bytes(r.kept).decode()) for r in substring_dedup.remove_repeats(docs).collect())
    # The last string of 100 bytes of the ninth text is new, but all its bytes except the mark are covered by others.
    assert kept == Counter([(7, LONG), (7, other), (9, "!"), (None, ""), (None, "new"), (None, ""), (1, "short")])
