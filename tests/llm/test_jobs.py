"""Jobs over a small folder of documents, against plain computations; all texts are made up."""

import random
import re
import zlib

import pytest

import corpus_pipeline
from gridmeter.llm import jobs, language_id, license_scan

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
GERMAN = "der hund und die katze gehen nicht ohne ihren ball in den alten garten hinter dem haus".split()
ENGLISH = "the dog and the cat never go without their ball to the old garden behind this house".split()
LEAK = "how many silver spoons did the second sailor carry over the frozen lake before noon"
INSULT = "zorgblat"  # made up, stands for an insult


def _documents():
    rng = random.Random(4)
    rows = []
    for i in range(160):
        words = rng.choices(GERMAN if i % 2 else ENGLISH, k=40)
        if i % 4 == 1:
            words.insert(rng.randrange(40), INSULT)
        rows.append((i, " ".join(words), "de" if i % 2 else "en"))
    rows += [(200, None, "de"), (201, "", None), (202, "½ ² 17", "en"), (203, rows[0][1] + " \n", "en")]
    rows += [(204, f"so {LEAK} they asked", "en"), (205, " ".join(rng.choices(" ".join(PHRASES).split(), k=3000)), "en")]
    return rows


ROWS = _documents()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(ROWS, "doc_id long, text string, lang string").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(INSULT in (text or ""))) for i, text, _ in ROWS]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_license_places_equal_a_plain_search(spark, folder):
    found = {r.doc_id: r for r in jobs.license_scans(spark, folder).collect()}
    assert len(found) == len(ROWS)
    for doc_id, text, _ in ROWS:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [
            (at, label)
            for phrase, label in PHRASES.items()
            for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        row = found[doc_id]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
    assert found[205].n_base > 0 and set(license_scan.PHRASES.values()) >= set(PHRASES.values())


def test_languages_of_held_out_documents(spark, folder):
    found = {r.doc_id: r for r in jobs.language_ids(spark, folder).collect()}
    assert {i for i, r in found.items() if r.held_out} == {i for i, _, _ in ROWS if zlib.crc32(str(i).encode()) % 5 == 0}
    assert {i for i, r in found.items() if r.lang_pred == language_id.UNDETERMINED} == {200, 201, 202}
    assert all(found[i].lang_pred == lang for i, _, lang in ROWS[:160])


def test_the_pipeline_keeps_clean_documents_and_drops_the_rest(spark, folder):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}
    toxic = {i for i, text, _ in ROWS if INSULT in (text or "")}
    assert not kept & toxic and 204 not in kept
    assert len(kept & {0, 203}) == 1 and len(kept & {200, 201}) == 1
    assert kept >= {i for i, _, _ in ROWS[1:160]} - toxic
