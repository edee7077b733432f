"""Find license wordings in texts with automata over words.

A template is compiled once into the steps its words allow: a mandatory word
leads on, an optional region can be skipped, a replaceable one takes any words
up to its length. The automaton starts wherever a template's opening words
stand and keeps the set of places it can be in, so one pass over the words that
follow decides whether the mandatory wording is all there.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructType

from tillroll.llm.license_templates import PHRASES, TEMPLATES
from tillroll.llm.texts import map_texts

# Bytes outside words become spaces, capital letters small ones; bytes from 0x80 on belong to words.
_PLAIN = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
_MARKUP = re.compile(r"(\[\[|\]\]|\{\{\d+\}\})")
KNOWN_STEPS = 100_000


def words_of(text: bytes) -> list[bytes]:
    """The words of a text: runs of digits, letters (in small form) and characters outside ASCII."""
    return text.translate(_PLAIN).split()


@dataclass
class Automaton:
    """A compiled template: `steps[i]` is the word that leads from place i to i + 1, None for any word.

    `skips[i]` are later places that can be reached from i without a word.
    """

    opening: list[bytes]
    steps: list[bytes | None] = field(default_factory=list)
    skips: dict[int, set[int]] = field(default_factory=dict)
    _known: dict[tuple[frozenset[int], bytes], frozenset[int]] = field(default_factory=dict)

    @staticmethod
    def compile(template: str) -> Automaton:
        made, regions = Automaton(words_of(_MARKUP.split(template)[0].encode())), []
        for part in _MARKUP.split(template):
            if part == "[[":
                regions.append(len(made.steps))
            elif part == "]]":
                made.skips.setdefault(regions.pop(), set()).add(len(made.steps))
            elif part.startswith("{{"):
                start, n = len(made.steps), int(part[2:-2])
                made.steps += [None] * n
                for i in range(start, start + n):
                    made.skips.setdefault(i, set()).add(start + n)
            else:
                made.steps += words_of(part.encode())
        if regions or not made.opening:
            raise ValueError("a template opens with mandatory words and closes every region")
        return made

    def _settle(self, places: set[int]) -> frozenset[int]:
        """All places that can be reached from some without a word."""
        waiting = list(places)
        while waiting:
            for place in self.skips.get(waiting.pop(), ()):
                if place not in places:
                    places.add(place)
                    waiting.append(place)
        return frozenset(places)

    def match(self, words: list[bytes], start: int) -> int:
        """Where the longest wording from word `start` on ends; -1 when mandatory words are missing."""
        places, end = self._settle({0}), -1
        for at in range(start, min(start + len(self.steps), len(words))):
            key = (places, words[at])
            found = self._known.get(key)
            if found is None:
                if len(self._known) > KNOWN_STEPS:
                    self._known.clear()
                found = self._settle({i + 1 for i in places if i < len(self.steps) and self.steps[i] in (None, words[at])})
                self._known[key] = found
            places = found
            if not places:
                break
            if len(self.steps) in places:
                end = at + 1
        return end


def _starts(joined: bytes, phrase: bytes) -> list[int]:
    """The numbers of the words at which a phrase stands; `joined` has one space around every word."""
    found, word, counted = [], 0, 0
    at = joined.find(phrase)
    while at >= 0:
        word += joined.count(b" ", counted, at)
        counted = at
        found.append(word)
        at = joined.find(phrase, at + 1)
    return found


def _around(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


class Scanner:
    """Compiled templates and phrases; finds (label, first word, end, is a phrase) in words."""

    def __init__(self, templates: list[tuple[str, str]], phrases: list[tuple[str, str]]) -> None:
        self.phrases = [(label, words_of(phrase.encode())) for label, phrase in phrases]
        self.automata: dict[bytes, list[tuple[str, Automaton]]] = {}
        for label, template in templates:
            made = Automaton.compile(template)
            self.automata.setdefault(_around(made.opening), []).append((label, made))

    def places(self, words: list[bytes]) -> list[tuple[str, int, int, bool]]:
        joined, found = _around(words), []
        for label, phrase in self.phrases:
            found += [(label, at, at + len(phrase), True) for at in _starts(joined, _around(phrase))]
        for opening, own in self.automata.items():
            starts = _starts(joined, opening)
            for label, automaton in own if starts else ():
                done = 0
                for start in starts:
                    end = automaton.match(words, start) if start >= done else -1
                    if end > 0:
                        found.append((label, start, end, False))
                        done = end
        return sorted(found, key=lambda p: (p[1], p[2], p[0], p[3]))


def covered(places: list[tuple[str, int, int, bool]]) -> int:
    """How many words lie in at least one place."""
    total = done = 0
    for _, start, end, _ in places:
        total += max(0, end - max(start, done))
        done = max(done, end)
    return total


PLACE = StructType().add("label", StringType()).add("start", LongType()).add("end", LongType()).add("is_phrase", BooleanType())
FOUND = StructType().add("n_words", LongType()).add("places", ArrayType(PLACE)).add("share", DoubleType())


def scan_licenses(
    docs: DataFrame,
    keep: list[str],
    text: str = "text",
    templates: list[tuple[str, str]] = TEMPLATES,
    phrases: list[tuple[str, str]] = PHRASES,
) -> DataFrame:
    """The kept columns as struct `row` and the license wordings of each whole text as struct `result`.

    `result.places` lists label, start and end (in words, the end exclusive) of
    every phrase and of every template whose mandatory words all stand there,
    in order of their start; wordings of one template do not overlap.
    `result.n_words` counts the text's words and `result.share` says how much
    of them lies in such places. Null and empty texts have no words, no places
    and a share of 0. Repeated rows are each scanned. The time for a text grows with its length.
    """

    def compute():
        scanner = Scanner(templates, phrases)

        def block(texts: list[bytes]) -> list[pa.Array]:
            counts, shares, found = [], [], []
            for data in texts:
                words = words_of(data)
                places = scanner.places(words)
                counts.append(len(words))
                shares.append(covered(places) / max(len(words), 1))
                found.append(places)
            ends = np.concatenate(([0], np.cumsum([len(p) for p in found]))).astype(np.int32)
            columns = list(zip(*(p for places in found for p in places))) or [[]] * 4
            values = pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.bool_()))], PLACE.names
            )
            return [pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), values), pa.array(shares, pa.float64())]

        return block

    return map_texts(docs, keep, text, FOUND, compute)
