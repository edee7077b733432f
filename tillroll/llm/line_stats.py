"""Counts per line and per text that the quality rules and the quality model share."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillroll.llm.texts import WordHashes, mix, window_hashes

SYMBOLS = b"#*$%&|<>"
WINDOW = 5


def _bytes_in(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SPACE = _bytes_in(b" \t\n\v\f\r")
_CONTINUED = _bytes_in(bytes(range(0x80, 0xC0)))
_SYMBOL = _bytes_in(SYMBOLS)
_UPPER = _bytes_in(bytes(range(ord("A"), ord("Z") + 1)))
_DIGIT = _bytes_in(b"0123456789")
_MARK = _bytes_in(bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in SYMBOLS))
_STOP = _bytes_in(b".!?:;")


@dataclass
class LineStats:
    """One entry per line that holds a word, and one per text, of a block of texts."""

    text_of: np.ndarray  # the text each line belongs to
    words: np.ndarray
    chars: np.ndarray  # code points in words
    symbols: np.ndarray
    uppers: np.ndarray
    digits: np.ndarray
    marks: np.ndarray
    echoes: np.ndarray  # words equal to the word before
    stops: np.ndarray  # 1 where the line ends a sentence
    copies: np.ndarray  # 1 where the line equals an earlier line of its text
    text_words: np.ndarray
    repeated_words: np.ndarray  # words in windows that occur twice or more in the text

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of a line column for each text."""
        return np.bincount(self.text_of, values, len(self.text_words)).astype(np.int64)


def _copied_lines(text: bytes) -> np.ndarray:
    lines = text.split(b"\n")
    copied = np.zeros(len(lines), np.int64)
    if len(set(lines)) < len(lines):
        seen: set[bytes] = set()
        for i, line in enumerate(lines):
            copied[i] = line in seen
            seen.add(line)
    return copied


def line_stats(texts: list[bytes], hashes: WordHashes) -> LineStats:
    """Count over whole texts; words are runs without ASCII white space, lines end at a line feed."""
    data = np.frombuffer(b"".join(t + b"\n" for t in texts), np.uint8)
    ends = np.flatnonzero(data == 10)
    in_word = ~_SPACE[data]
    begins = in_word.copy()
    begins[1:] &= ~in_word[:-1]
    line_at = np.concatenate(([0], ends + 1))

    def per_line(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
        return np.diff(total[line_at])

    split = [t.split() for t in texts]
    counts = np.array([len(w) for w in split], np.int64)
    codes = hashes.of([w for words in split for w in words])
    text_of_word = np.repeat(np.arange(len(texts)), counts)
    echo = np.zeros(len(codes), bool)
    echo[1:] = (codes[1:] == codes[:-1]) & (text_of_word[1:] == text_of_word[:-1])
    words = per_line(begins)
    word_at = np.concatenate(([0], np.cumsum(words)))
    echoes = np.diff(np.concatenate(([0], np.cumsum(echo)))[word_at])

    covered = np.zeros(len(codes) + 1, np.int64)
    windows = window_hashes(codes, WINDOW)
    inside = np.flatnonzero(text_of_word[: len(windows)] == text_of_word[len(codes) - len(windows) :])
    keys = mix(windows[inside] ^ mix(text_of_word[inside].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    np.add.at(covered, inside[twice], 1)
    np.add.at(covered, inside[twice] + WINDOW, -1)
    repeated = np.bincount(text_of_word, np.cumsum(covered)[:-1] > 0, len(texts)).astype(np.int64)

    lines_per_text = np.array([t.count(b"\n") + 1 for t in texts], np.int64)
    last = np.maximum.accumulate(np.where(in_word, np.arange(len(data)), 0))[ends]
    held = words > 0
    return LineStats(
        text_of=np.repeat(np.arange(len(texts)), lines_per_text)[held],
        words=words[held],
        chars=per_line(in_word & ~_CONTINUED[data])[held],
        symbols=per_line(_SYMBOL[data])[held],
        uppers=per_line(_UPPER[data])[held],
        digits=per_line(_DIGIT[data])[held],
        marks=per_line(_MARK[data])[held],
        echoes=echoes[held],
        stops=_STOP[data[last]][held].astype(np.int64),
        copies=np.concatenate([_copied_lines(t) for t in texts])[held] if texts else np.zeros(0, np.int64),
        text_words=counts,
        repeated_words=repeated,
    )
