"""Corpus operators against brute-force versions, on small rows made up for these tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import tiktoken
import xxhash

from gridmeter.llm import (
    bpe,
    decontamination,
    exact_dedup,
    language_id,
    license_scan,
    sharding,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
)

SYLLABLES = "ka lo mi ten ra su vo ble ing é ß 漢 na".split()

# Extra columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, score string, content int, shard string"


def _text(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def _rows():
    rng = random.Random(5)
    shared = _text(rng, 60)
    texts = [None, "", " \n\t", "a", "a ", "  a", None, "x" * 5000, "ab " * 2000, _text(rng, 8000)]
    texts += [_text(rng, rng.randint(1, 90)) for _ in range(30)]
    texts += [f"{_text(rng, 20)} {shared} {_text(rng, 15)}" for _ in range(5)] + [shared] * 4
    rng.shuffle(texts)
    return list(enumerate(texts))


ROWS = _rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in ROWS], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, none):
    groups = defaultdict(list)
    for i, text in ROWS:
        plain = "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")
        groups[plain].append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g), hashlib.sha256(p.encode()).digest()) for p, g in groups.items() for _, i in g}
    found = exact_dedup.exact_duplicates(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, bytes(r.digest)) for r in found} == expected
    assert len(found) == len(ROWS) and all(r.kept == (r.doc_id == r.keep_id) for r in found)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_a_full_table_is_sent_on_without_splitting_a_class(docs, monkeypatch):
    monkeypatch.setattr(exact_dedup, "TABLE_BYTES", 300)
    batches = [b for b in docs.select("doc_id", "text").toArrow().to_batches(max_chunksize=5)]
    partial = list(exact_dedup._fold_copies(iter(batches)))
    assert len(partial) > 3
    rows = sorted((r for b in partial for r in b.to_pylist()), key=lambda r: r["digest"])
    ordered = [exact_dedup.pa.RecordBatch.from_pylist(rows, schema=partial[0].schema)]
    classes = [r for b in exact_dedup._resolve_buckets(iter(ordered)) for r in b.to_pylist()]
    assert len({c["digest"] for c in classes}) == len(classes) and sum(c["copies"] for c in classes) == len(ROWS)


def test_repeated_passages_are_removed(docs, none):
    seen, expected = set(), {}
    for i, text in ROWS:
        content = (text or "").encode()
        covered = bytearray(len(content))
        for at in range(len(content) - 99):
            string = content[at : at + 100]
            if string in seen:
                covered[at : at + 100] = b"\1" * 100
            seen.add(string)
        expected[i] = bytes(c for c, gone in zip(content, covered, strict=True) if not gone)
    found = substring_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected
    assert any(r.spans for r in found)
    assert substring_dedup.remove_repeats(none).count() == 0


def test_a_log_is_not_one_large_bucket(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "WIDE", 100)
    log = "".join(f"{i:06d} GET /index.html?from=start&lang=de HTTP/1.1 200 OK served by node-3 in the usual time\n" for i in range(1000))
    batch = substring_dedup.pa.RecordBatch.from_pylist([{"doc_id": 1, "text": log}])
    (samples,) = substring_dedup._samples(iter([batch]))
    n = substring_dedup.np.unique(samples.column("code"), return_counts=True)[1]
    assert n.max() > substring_dedup.WIDE
    docs = spark.createDataFrame([(1, log), (2, log[50_000:])], "doc_id long, text string")
    found = {r.doc_id: r.kept for r in substring_dedup.remove_repeats(docs).collect()}
    assert bytes(found[2]) == b"" and len(found[1]) == len(log)


def test_passages_around_frequent_samples(docs, monkeypatch):
    monkeypatch.setattr(substring_dedup, "WIDE", 2)
    usual = {r.doc_id: r.kept_sha256 for r in substring_dedup.remove_repeats(docs).collect()}
    monkeypatch.setattr(substring_dedup, "WIDE", 10**9)
    assert {r.doc_id: r.kept_sha256 for r in substring_dedup.remove_repeats(docs).collect()} == usual


def test_near_duplicates_equal_all_pairs(docs, none):
    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = {i: plain(text) for i, text in ROWS}
    component = {i: i for i in codes}
    for _ in codes:
        for i in codes:
            component[i] = min(component[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 2)
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {
        i: (codes[i], component[i]) for i in codes
    }
    assert simhash.keep_one_per_component(docs).count() == len(set(component.values()))
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_the_tree_links_what_all_pairs_link(max_bits):
    np = simhash.np
    rng = np.random.default_rng(max_bits)
    centres = rng.integers(0, 2**63, 300, np.uint64)
    close = centres[0] ^ (np.uint64(1) << rng.integers(0, 64, 600).astype(np.uint64))
    near = centres[:200] ^ (np.uint64(1) << rng.integers(0, 64, 200).astype(np.uint64))
    codes = np.unique(np.concatenate([centres, close, near]))
    left, right = np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= max_bits)
    expected = simhash.local_components(len(codes), left, right)
    assert (simhash.local_components(len(codes), *simhash.near_links(codes, max_bits)) == expected).all()


def test_encoding_equals_the_library_and_decodes(docs, none):
    path = bpe.rank_file()
    with open(path, "rb") as file:
        ranks = bpe.read_ranks(file.read())
    library = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = {i: library.encode_ordinary(t or "") for i, t in ROWS}
    found = bpe.encode_texts(docs).collect()
    assert {r.doc_id: r.ids for r in found} == expected
    texts = dict(ROWS)
    assert all(r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in found)
    assert all(r.n_tokens == len(r.ids) for r in found) and bpe.encode_texts(none).count() == 0


def test_appends_and_edits_equal_a_new_encoding():
    rules = bpe.text_encoder(bpe.rank_file()).rules
    rng = random.Random(3)
    for _ in range(60):
        content = bytes(rng.choices(b"abcdethn  ", k=rng.randint(0, 500)))
        start = rng.randint(0, len(content))
        end, new = rng.randint(start, len(content)), bytes(rng.choices(b"aeth ", k=3))
        edited = bpe.PrefixEncoding(rules, content)
        recomputed = edited.replace(start, end, new)
        edited.append(b"the end")
        fresh = bpe.PrefixEncoding(rules, content[:start] + new + content[end:] + b"the end")
        assert edited.last == fresh.last and recomputed <= len(new) + len(content) - end


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_counts_add_up(docs, none, rule):
    encoder = bpe.text_encoder(bpe.rank_file())
    for row in token_counts.section_token_counts(docs, rule=rule).collect():
        text = dict(ROWS)[row.doc_id] or ""
        assert row.n_tokens == len(encoder.encode(text).split()) == sum(s.n_tokens for s in row.sections)
        assert len(row.sections) == len(text.splitlines())
    assert token_counts.section_token_counts(none).count() == 0


@pytest.mark.parametrize("text", [" " * 800_000 + "a", "-" * 50_000 + "ab" * 20_000])
def test_long_runs_have_the_tokens_of_their_encoding(text):
    first, last = token_counts.token_spans(text, bpe.rank_file())
    assert len(first) == len(bpe.text_encoder(bpe.rank_file()).encode(text).split()) and last[-1] == len(text) - 1


def test_a_crossing_token_goes_to_one_section_by_the_rule():
    np = token_counts.np
    first, last, starts = np.array([0, 2]), np.array([1, 6]), np.array([0, 3, 6])
    counts = {rule: token_counts.tokens_per_section(first, last, starts, rule).tolist() for rule in token_counts.RULES}
    assert counts == {"start": [2, 0, 0], "end": [1, 0, 1], "most": [1, 1, 0]}


def test_shards(docs, none):
    found = sharding.shard_by_bytes(docs, 3).collect()
    texts = dict(ROWS)
    assert {r.doc_id: r["size"] for r in found} == {i: len((t or "").encode()) + 1 for i, t in ROWS}
    for shard in range(3):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    groups = defaultdict(set)
    for r in found:
        groups[texts[r.doc_id] or ""].add(r.shard)
    assert all(len(shards) == 1 for shards in groups.values())
    assert sharding.shard_by_bytes(none).count() == 0


def test_differencing_is_tighter_than_largest_first():
    rng = random.Random(1)
    sizes = {i: rng.randint(1, 10**6) for i in range(2000)}
    sums, greedy = Counter(), [0] * 8
    for item, shard in sharding.difference(sizes, 8).items():
        sums[shard] += sizes[item]
    for size in sorted(sizes.values(), reverse=True):
        greedy[greedy.index(min(greedy))] += size
    assert sum(sums.values()) == sum(sizes.values())
    assert max(sums.values()) - min(sums.values()) <= max(greedy) - min(greedy)


def test_contained_items_are_found(spark, docs, none):
    rng = random.Random(9)
    items = [(i, _text(rng, n)) for i, n in enumerate([3, 5, 7, 12, 20, 40, 90, 200])] + [(50, None), (51, "")]
    texts = [f"so {items[0][1]} it is", items[0][1], " und ".join(items[0][1].split())]
    for _, item in items[1:8]:
        words = item.split()
        texts.append(" ".join([_text(rng, 700), *words, _text(rng, 300)]))
        texts.append(" ".join([_text(rng, 50), *words[: len(words) // 2], _text(rng, 30)]))
    rows = [(i, t) for i, t in enumerate(texts)] + [(99, None)]
    benchmark = spark.createDataFrame(items + items[:3], "item_id long, text string")

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    expected = {
        (i, k)
        for i, t in rows
        for k, item in items
        if shingles(item) and len(shingles(item) & shingles(t)) >= 0.8 * len(shingles(item))
        or 0 < len((item or "").split()) < 5 and f" {item} " in f" {t} "
    }
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and len(expected) >= 9
    assert decontamination.contaminated(none, benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark).columns == docs.columns


def test_license_phrases_and_templates(spark, none):
    quote = license_scan.TEMPLATES["bsd"].upper().replace(",", " -")
    rows = [
        (0, "Under the MIT license, under the mit license"),
        (1, f"one two {quote} end"),
        (2, "the apache license, version 2.0 and cc-by-nc"),
        (3, None),
        (4, "under the mit"),
        (5, "under the mit under the mit license"),
    ]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    by_id = {r.doc_id: r for r in found}
    places = {i: [(p.label, p.first_word) for p in r.phrases] for i, r in by_id.items()}
    assert places == {0: [("mit", 0), ("mit", 4)], 1: [], 2: [("apache-2", 1), ("cc-by-nc", 7)], 3: [], 4: [], 5: [("mit", 3)]}
    assert [(s.label, s.first_word, s.covered) for s in by_id[1].spans] == [("bsd", 2, 1.0)]
    assert by_id[3].n_words == 0 and license_scan.scan_licenses(none).count() == 0


def test_labels_of_one_line_notices_and_of_any_paragraph(spark):
    warranty = (
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
        "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
        "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY"
    )
    expected = {
        "This work is licensed under the GNU General Public License, version 3.": {"gpl"},
        "SPDX-License-Identifier: GPL-2.0-or-later": {"gpl"},
        "Apache License 2.0": {"apache-2"},
        "Published under the 3-clause BSD license": {"bsd"},
        "This is under the ISC License.": {"isc"},
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": {"cc-by-nc"},
        "This work is licensed under a Creative Commons Attribution 4.0 International License": set(),
        "The general public has no license to enter.": set(),
        warranty: {"mit"},
        "You should have received a copy of the license along with this program": {"gpl"},
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {r.doc_id: {s.label for s in r.spans} for r in license_scan.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


def test_words_that_templates_share_count_for_each(spark):
    shared, ends = " ".join(f"w{i}" for i in range(20)), [" ".join(f"{k}{i}" for i in range(10)) for k in "abc"]
    templates = {k: f"{shared} {end}" for k, end in zip("abc", ends, strict=True)}
    # A word between them ends the run within the shared words.
    docs = spark.createDataFrame([(i, f"so {shared} and {end}") for i, end in enumerate(ends)], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in license_scan.scan_licenses(docs, templates).collect()}
    assert [{s.label for s in found[i] if s.covered == 1} for i in range(3)] == [{"a"}, {"b"}, {"c"}]


def test_languages_of_unseen_texts(spark, none):
    rng = random.Random(2)
    sounds = {"aa": "ba be bi bo", "bb": "ru ro ra sha", "cc": "ba ru zik zok"}
    rows = []
    for i in range(120):
        lang = sorted(sounds)[i % 3]
        rows.append((i, " ".join("".join(rng.choices(sounds[lang].split(), k=3)) for _ in range(30)), lang))
    learned = spark.createDataFrame(rows[:90] + [(500, None, "aa"), (501, "ba", None)], "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(learned, docs_per_language=20)
    asked = [(i, t) for i, t, _ in rows[90:]] + [(600, None), (601, "12 -- 3 ½ ² ① Ⅷ _")]
    found = language_id.identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), profiles).collect()
    answers = {r.doc_id: r.lang_pred for r in found}
    assert sum(answers[i] == lang for i, _, lang in rows[90:]) >= 29
    assert answers[600] == answers[601] == "und" and all(0 <= r.score <= 1 for r in found)
    assert language_id.identify_languages(none, language_id.learn_profiles(learned.limit(0))).count() == 0


def test_toxic_texts_are_told_apart(spark, none):
    rng = random.Random(4)
    # Invented words stand in for insults.
    insults = ["grumblik", "snorvak", "plodwit"]
    texts, labels = [], []
    for i in range(400):
        words = _text(rng, rng.randint(10, 60)).split()
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        texts.append(" ".join(words))
        labels.append(i % 4 == 0)
    model = toxicity.train(texts[:300], labels[:300])
    right = sum((model.score(t) >= 0.5) == label for t, label in zip(texts[300:], labels[300:], strict=True))
    assert right >= 96
    clean = model.score("ka lo mi ten ra su")
    assert model.score("ka lo g r u m b l i k mi") > 0.5 > clean
    assert model.score("ka lo snor-vak mi") > clean and model.score(None) < 0.5
    assert toxicity.score_toxicity(none, model).count() == 0
    assert 0 <= toxicity.train([], []).score("a") <= 1 and toxicity.train(["a"], [True]).score("a") > 0.5


def test_the_tokenizer_folder_is_named():
    assert os.path.exists(bpe.rank_file())
