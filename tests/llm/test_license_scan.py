"""License wordings: automata against regular expressions, phrases against a direct search."""

from __future__ import annotations

import random
import re

import pytest

from tillroll.llm import jobs
from tillroll.llm.license_scan import Automaton, Scanner, scan_licenses, words_of
from tillroll.llm.license_templates import TEMPLATES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_automata_accept_what_an_equal_pattern_accepts():
    template, pattern = "a b [[c {{2}} d [[e]]]] b {{1}} [[a]] c", r"a b (?:c (?:\w ){0,2}d (?:e )?)?b (?:\w )?(?:a )?c "
    automaton, draw, accepted = Automaton.compile(template), random.Random(2), 0
    for _ in range(20_000):
        words = ["a", "b", *draw.choices("abcde", k=draw.randrange(1, 9))]
        ends = [n for n in range(1, len(words) + 1) if re.fullmatch(pattern, " ".join(words[:n]) + " ")]
        assert automaton.match([w.encode() for w in words], 0) == max(ends, default=-1)
        accepted += bool(ends)
    assert accepted > 300


def test_templates_need_an_opening_and_closed_regions():
    for wrong in ("[[a]] b", "a [[b", "{{2}}"):
        with pytest.raises(ValueError):
            Automaton.compile(wrong)


def test_every_template_finds_its_own_wording():
    scanner = Scanner(TEMPLATES, [])
    for label, template in TEMPLATES:
        for optional in (True, False):
            text = re.sub(r"\{\{\d+\}\}", "someone", template.replace("[[", "").replace("]]", "") if optional else re.sub(r"\[\[.*?\]\]", "", template, flags=re.S))
            places = scanner.places(words_of(f"First words. {text} More words.".encode()))
            assert (label, 2) in {(p[0], p[1]) for p in places}
            broken = words_of(text.encode())
            broken[len(words_of(template.split("[[")[0].split("{{")[0].encode())) - 1] = b"other"
            assert label not in {p[0] for p in scanner.places(broken)}


def test_places_counts_and_odd_texts(spark):
    texts = {
        1: "Released under the MIT License. Under the mit-license! CC BY-NC 4.0, cc by nc",
        2: None, 3: "", 4: "...", 5: "under the mit licenses", 6: "é under THE mit license",
        7: "licensed under the gnu general public license, version 3 " * 30_000,
    }
    rows = [(k, t, "x", 1) for k, t in texts.items()] + [(1, texts[1], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, result string, n_words int").repartition(2)
    found = scan_licenses(docs, docs.columns).collect()
    assert len(found) == len(rows)
    by_id = {r.row.doc_id: r.result for r in found}
    assert [tuple(p) for p in by_id[1].places] == [
        ("mit", 0, 5, False), ("mit", 1, 5, True), ("mit", 5, 9, True), ("cc-by-nc", 9, 12, True), ("cc-by-nc", 14, 17, True),
    ]
    assert by_id[1].n_words == 17 and by_id[1].share == 15 / 17
    for k in (2, 3, 4, 5):
        assert by_id[k].places == [] and by_id[k].share == 0
    assert [tuple(p) for p in by_id[6].places] == [("mit", 1, 5, True)]
    assert len(by_id[7].places) == 30_000 and by_id[7].n_words == 270_000
    assert scan_licenses(docs.limit(0), ["doc_id"]).count() == 0


def test_digest_of_phrases_equals_a_direct_search(spark, data_root):
    folder = str(data_root / "odd")
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    texts = {r.doc_id: r.text or "" for r in jobs.table(spark, folder, "documents").collect()}
    some = 0
    for r in jobs.license_labels(spark, folder).collect():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), texts.pop(r.doc_id)))
        places = [(i, label) for label, p in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        labels = r.labels.split(",") if r.labels else []
        assert labels == sorted({*labels}) and {label for _, label in places} <= {*labels} and 0 <= r.score <= 1
        some += len(labels)
    assert not texts and some > 10
