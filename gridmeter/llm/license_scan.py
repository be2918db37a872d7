"""License scans with a generalised suffix automaton of license words.

The automaton holds every run of words that occurs in a license template.  Streaming a
file's words through it gives, at each word, the longest run ending there that some
template contains (the matching statistics), and all places of its last words in the
templates.  Long runs are then chained, in template order, into spans of the file that
cover a template.

A license has many templates: short notices that name it, and each paragraph of its text.
A notice must be there whole, since one word more or less can name another license.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a license outright, and the label each one gives.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening or characteristic passages of common license notices.
TEMPLATES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "apache-2": "you may not use this file except in compliance with the License. You may obtain a copy of the "
    "License at http://www.apache.org/licenses/LICENSE-2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
}

_GNU = ("GPL", "LGPL", "AGPL")

# Short forms that name a license.  "gpl" also stands for the Lesser and Affero forms, which share most of its text.
NOTICES = {
    "mit": ["MIT License", "SPDX-License-Identifier: MIT", "opensource.org/licenses/MIT"],
    "apache-2": [
        "Apache License 2.0",
        "Apache License, Version 2.0",
        "Apache 2.0 License",
        "Apache-2.0",
        "apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": ["BSD License", "BSD 2-Clause", "BSD 3-Clause", "2-Clause BSD", "3-Clause BSD", "SPDX-License-Identifier: BSD"],
    "gpl": [
        "GNU General Public License",
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU Affero General Public License",
        *(f"{start} {name}" for name in _GNU for start in ("GNU", "under the", "SPDX-License-Identifier:")),
        *(f"{name}{version}" for name in _GNU for version in ("v2", "v3", "-2.0", "-2.1", "-3.0")),
    ],
    "isc": ["ISC License", "SPDX-License-Identifier: ISC", "opensource.org/licenses/ISC"],
    "cc-by-nc": [
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution Non-Commercial",
        "Creative Commons BY-NC",
        "creativecommons.org/licenses/by-nc",
    ],
    "unlicense": ["SPDX-License-Identifier: Unlicense", "released under the Unlicense", "unlicense.org"],
}

# Templates of fewer words are notices, and no span of a longer template may cover fewer.
NOTICE_WORDS = 10

# Words a run must have to count as part of a template.
MIN_RUN = 4
# Words that may lie between two chained runs, in the file and in the template.
MAX_GAP = 6
# Share of a template that a span must cover to give its label.
MIN_COVER = 0.5

# Words of lower-cased UTF-8 text: digits, letters a to z and everything beyond ASCII.
_words = re.compile(rb"[0-9a-z\x80-\xff]+").findall


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, with A to Z in lower case."""
    return _words((text or "").encode("utf-8", "surrogatepass").lower())


def license_templates() -> dict[str, list[str]]:
    """Opening passages, notices, and the paragraphs of the texts in ``licenses``, whose file names start with a label."""
    found = {label: [TEMPLATES[label]] if label in TEMPLATES else [] for label in NOTICES}
    for label, notices in NOTICES.items():
        found[label] += notices
    for path in sorted((Path(__file__).parent / "licenses").glob("*.txt")):
        paragraphs = re.split(r"\n\s*\n", path.read_text(encoding="utf-8"))
        # Headings such as "Preamble" and copyright lines name no license.
        found[path.name.split(".")[0]] += [
            p for p in paragraphs if len(words_of(p)) >= NOTICE_WORDS and not p.lstrip().startswith("Copyright (C)")
        ]
    return found


class LicenseAutomaton:
    """Suffix automaton of all templates and phrases, each closed by a word of its own."""

    def __init__(self, templates: Mapping[str, str | Iterable[str]], phrases: dict[str, str]) -> None:
        texts = [(k, t) for k, ts in templates.items() for t in ([ts] if isinstance(ts, str) else ts)]
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        self.labels = [label for label, _ in texts]
        self.sizes = []
        last, places = 0, []
        for number, text in enumerate([*(text for _, text in texts), *phrases]):
            words = words_of(text)
            self.sizes.append(len(words))
            for at, word in enumerate([*words, number]):
                last = self._extend(last, word)
                if at < len(words) and number < len(texts) and len(words) >= NOTICE_WORDS:
                    places.append((last, (number, at)))
        self.phrases = self._ends(phrases.items())
        self.notices = self._ends((text, label) for label, text in texts if len(words_of(text)) < NOTICE_WORDS)
        self.places = self._run_places(places)

    def _extend(self, last: int, word: object) -> int:
        new = self._state({}, self.length[last] + 1)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            self.link[new] = 0
            return new
        target = self.next[at][word]
        if self.length[target] > self.length[at] + 1:
            # Shorter runs of the target now end in more places than its longer ones.
            copy = self._state(dict(self.next[target]), self.length[at] + 1)
            self.link[copy], self.link[target] = self.link[target], copy
            while at >= 0 and self.next[at].get(word) == target:
                self.next[at][word] = copy
                at = self.link[at]
            target = copy
        self.link[new] = target
        return new

    def _state(self, edges: dict, length: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(0)
        return len(self.next) - 1

    def _run_places(self, places: list[tuple[int, tuple[int, int]]]) -> list[list[tuple[int, int]]]:
        """For each state, all places (template, word index) where the last ``MIN_RUN`` words of its runs end."""
        shared: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            if self.length[self.link[state]] >= MIN_RUN:
                shared[state] = shared[self.link[state]]
        for state, place in places:
            shared[state].append(place)
        return shared

    def _ends(self, phrases: Iterable[tuple[str, str]]) -> list[list[tuple[str, int]]]:
        """For each state, the phrases that its runs end with."""
        own = defaultdict(list)
        for phrase, label in phrases:
            state = 0
            for word in words_of(phrase):
                state = self.next[state][word]
            own[state].append((label, len(words_of(phrase))))
        ends: list[list[tuple[str, int]]] = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            ends[state] = own[state] + ends[self.link[state]]
        return ends

    def scan(self, words: list[bytes]) -> tuple[list[tuple[str, int]], list[tuple[str, int, int, float]]]:
        """Phrase places (label, first word), and spans (label, first word, last word, share of a template covered)."""
        edges, link, length, phrases, notices = self.next, self.link, self.length, self.phrases, self.notices
        root = edges[0]
        places, whole, runs = [], [], []
        running: dict[tuple[int, int], int] = {}  # words of each run that ends here, by its place in a template
        state = matched = 0
        for at, word in enumerate(words):
            if word in edges[state]:
                state = edges[state][word]
                matched += 1
            elif word not in root:
                state = matched = 0
            else:
                while word not in edges[state]:
                    state = link[state]
                matched = length[state] + 1
                state = edges[state][word]
            for label, size in phrases[state]:
                if matched >= size:
                    places.append((label, at - size + 1))
            for label, size in notices[state]:
                if matched >= size:
                    whole.append((size, label, at - size + 1, at, 1.0))
            if matched >= MIN_RUN or running:
                ending, running = running, {}
                for template, inside in self.places[state] if matched >= MIN_RUN else ():
                    running[template, inside] = ending.pop((template, inside - 1), MIN_RUN - 1) + 1
                runs += [(t, inside + 1 - size, at - size, size) for (t, inside), size in ending.items()]
        runs += [(t, inside + 1 - size, len(words) - size, size) for (t, inside), size in running.items()]
        return places, self._spans(whole + self._chains(runs), len(words)) if whole or runs else []

    def _chains(self, runs: list[tuple[int, int, int, int]]) -> list[tuple[int, str, int, int, float]]:
        """Chains of runs (template, its word, file's word, words) that follow each other in file and template.

        Each run continues the chain that covers most with it.  Gives words covered, label, first word, last word and
        share covered, for chains that cover enough of their template.
        """
        found = []
        latest: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        for template, inside, at, size in sorted(runs, key=lambda run: run[2]):
            # Each chain: words covered, first word, next word in the file, next word in the template.
            near = [chain for chain in latest[template] if at - chain[2] <= MAX_GAP]
            best = (size, at, at + size, inside + size)
            for covered, first, file_next, template_next in near:
                overlap = max(0, file_next - at, template_next - inside)
                if overlap < size and inside - template_next <= MAX_GAP and covered + size - overlap > best[0]:
                    best = (covered + size - overlap, first, at + size, inside + size)
            latest[template] = [*near, best]
            words = self.sizes[template]
            if best[0] >= max(NOTICE_WORDS, MIN_COVER * words):
                found.append((best[0], self.labels[template], best[1], best[2] - 1, min(1.0, best[0] / words)))
        return found

    @staticmethod
    def _spans(found: list[tuple[int, str, int, int, float]], n_words: int) -> list[tuple[str, int, int, float]]:
        """The spans of each label that cover most, none overlapping another, in the file's order.

        Licenses share paragraphs.  A span of which other labels' better spans hold half is theirs; notices always count.
        """
        taken: dict[str, bytearray] = defaultdict(lambda: bytearray(n_words))
        spans = []

        def is_theirs(span: tuple[int, str, int, int, float]) -> bool:
            covered, label, first, last, _ = span
            held = (words.count(1, first, last + 1) for other, words in taken.items() if other != label)
            return covered >= NOTICE_WORDS and 2 * max(held, default=0) > last - first

        ranked = sorted(found, key=lambda span: (-span[0], -span[4], span[2]))
        for _, equals in groupby(ranked, key=lambda span: (span[0], span[4])):
            for _, label, first, last, share in [span for span in equals if not is_theirs(span)]:
                if 1 not in taken[label][first : last + 1]:
                    taken[label][first : last + 1] = b"\1" * (last + 1 - first)
                    spans.append((label, first, last, share))
        return sorted(spans, key=lambda span: span[1:3])


_RESULT = (
    "doc_id long, n_words long, phrases array<struct<label string, first_word long>>, "
    "spans array<struct<label string, first_word long, last_word long, covered double>>"
)


def scan_licenses(
    docs: DataFrame, templates: Mapping[str, str | Iterable[str]] | None = None, phrases: dict[str, str] | None = None
) -> DataFrame:
    """Where each text names or quotes a license.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and repeated rows are
    scanned each for itself.  A null text counts as empty and has no places.

    Returns ``doc_id``, ``n_words``, ``phrases`` (every place of a license-naming phrase, with its
    first word, counted from 0) and ``spans`` (passages that cover at least half of a template, or all
    of it if it has fewer than ten words).  ``templates`` has one or more texts for each label.
    """
    automaton = LicenseAutomaton(templates or license_templates(), phrases or PHRASES)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places, spans = [], [], []
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                found, quoted = automaton.scan(words)
                counts.append(len(words))
                places.append([{"label": label, "first_word": at} for label, at in found])
                spans.append(
                    [
                        {"label": label, "first_word": first, "last_word": last, "covered": share}
                        for label, first, last, share in quoted
                    ]
                )
            place = pa.struct([("label", pa.string()), ("first_word", pa.int64())])
            span = pa.struct([*place, ("last_word", pa.int64()), ("covered", pa.float64())])
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_words": pa.array(counts, pa.int64()),
                    "phrases": pa.array(places, pa.list_(place)),
                    "spans": pa.array(spans, pa.list_(span)),
                }
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, _RESULT)
