"""Labels of whole license texts, some of which share paragraphs."""

from pathlib import Path

import pytest

from gridmeter.llm import license_scan

TEXTS = sorted((Path(license_scan.__file__).parent / "licenses").glob("*.txt"))


@pytest.fixture(scope="module")
def automaton():
    return license_scan.LicenseAutomaton(license_scan.license_templates(), license_scan.PHRASES)


@pytest.mark.parametrize("path", [p for p in TEXTS if p.name in ("mit.txt", "unlicense.txt", "isc.txt", "bsd.txt")], ids=lambda p: p.name)
def test_a_license_gets_no_label_of_another(automaton, path):
    words = license_scan.words_of(f"About this file. {path.read_text(encoding='utf-8')} The end.")
    assert {label for label, *_ in automaton.scan(words)[1]} == {path.name.split(".")[0]}


def test_two_licenses_in_one_file_keep_both_labels(automaton):
    both = " ".join(p.read_text(encoding="utf-8") for p in TEXTS if p.name in ("mit.txt", "unlicense.txt"))
    assert {label for label, *_ in automaton.scan(license_scan.words_of(both))[1]} == {"mit", "unlicense"}
