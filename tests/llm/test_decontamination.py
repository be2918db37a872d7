"""Benchmark decontamination with many items; all texts are made up."""

import random

import pytest

from gridmeter.llm import decontamination

N_ITEMS = 400


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)

    def words(n):
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))

    items = [(i, "which of the following is true " + words(rng.choice([6, 30, 90]))) for i in range(N_ITEMS)]
    docs = [(i, f"{words(60)} {items[i * 7][1]} {words(300)}", i, "x") for i in range(40)]
    docs += [(100 + i, f"{words(200)} which of the following is true {words(50)}", i, "y") for i in range(40)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, leak int, item string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )


@pytest.mark.parametrize("places_log2", [decontamination.MOST_PLACES_LOG2, 15])
def test_a_full_table_of_bits_changes_no_result(tables, monkeypatch, places_log2):
    monkeypatch.setattr(decontamination, "MOST_PLACES_LOG2", places_log2)
    found = {tuple(r) for r in decontamination.contaminated(*tables).collect()}
    assert found == {(i, i * 7, 1.0) for i in range(40)}


@pytest.mark.parametrize("broadcast", [decontamination.BROADCAST_LEAKS, 0])
def test_clean_documents_stay_unchanged(tables, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "BROADCAST_LEAKS", broadcast)
    docs, benchmark = tables
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(clean.collect()) == sorted(docs.where("doc_id >= 100").collect())
