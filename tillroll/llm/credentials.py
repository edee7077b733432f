"""Find credentials in texts, single ones by their form and multipart ones by linking their parts.

Some secrets are plain from their form: a named assignment, a cloud access id,
a long hexadecimal run. Others are only suspicious together: a random-looking
string means little alone, but next to a login name or a service address it is
most likely the key to it. Such weak parts are joined within a paragraph,
however long it is, and reported only with a counterpart.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from tillroll.llm.texts import map_texts

KINDS = ("assign", "access", "hex", "key", "identity", "endpoint")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Weak parts: a long string that mixes letters of both cases with digits, a login name, a service address.
_KEY = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_MIXED = [re.compile(r"[0-9]"), re.compile(r"[a-z]"), re.compile(r"[A-Z]")]
_IDENTITY = re.compile(r"""(?:user(?:name)?|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?[^\s"',;]{3,}""", re.I | re.A)
_ADDRESS = re.compile(r"://[^\s\"'<>]+")
_PORT = re.compile(r":[0-9]{2,5}(?![0-9])")
_SCHEME_LETTERS = "abcdefghijklmnopqrstuvwxyz0123456789+.-"
_HOST_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789.-"
_HOST = re.compile(r"(?<![\w.])[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# True for every text that can hold a base secret or a weak key; all others have no spans.
_WORTH = (
    r"[0-9a-f]{16}|AKIA[A-Z0-9]{14}|(?i:passw|secret|token|api_?key)"
    r"|[0-9][A-Za-z0-9+/_=-]{10}|[A-Za-z0-9+/_=-]{10}[0-9]"
)


def _intervals(pattern: re.Pattern, text: str) -> list[tuple[int, int]]:
    return [m.span() for m in pattern.finditer(text)]


def _keys(text: str) -> list[tuple[int, int]]:
    """Long strings that mix digits with letters of both cases."""
    return [m.span() for m in _KEY.finditer(text) if all(kind.search(m[0]) for kind in _MIXED)]


def _endpoints(text: str) -> list[tuple[int, int]]:
    """Addresses with a scheme, and host names with a port.

    Their telling parts, "://" and the port, come last. So these are found
    first, and what belongs to them is read backwards from there; a long run
    without them is passed once.
    """
    found, done, at = [], 0, text.find("://")
    while at >= 0:
        before = text[done:at]
        scheme = before[len(before.rstrip(_SCHEME_LETTERS)) :]
        letter, rest = _MIXED[1].search(scheme), _ADDRESS.match(text, at)
        done = at + 3
        if letter and rest:
            found.append((at - len(scheme) + letter.start(), rest.end()))
            done = rest.end()
        at = text.find("://", done)
    done = 0
    for m in _PORT.finditer(text):
        before = text[done : m.start()]
        host = m.start() - len(before) + len(before.rstrip(_HOST_LETTERS))
        # Host names hold no two dots in a row, and one character more is read to see what stands before.
        host = max(host, text.rfind("..", host, m.start()) + 1)
        done = m.start() + 1
        for start in (host, text.find("-", host, m.start()) + 1 or m.start()):
            if _HOST.fullmatch(text, start, m.start()):
                found.append((start, m.end()))
                done = m.end()
                break
    found.sort(key=lambda s: (s[0], -s[1]))
    kept: list[tuple[int, int]] = []
    for span in found:
        if not kept or span[0] >= kept[-1][1]:
            kept.append(span)
    return kept


def _joined(parts: np.ndarray, others: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Which intervals have one of `others` in the same paragraph."""
    if not len(parts) or not len(others):
        return np.zeros(len(parts), bool)
    others = others[np.argsort(others[:, 0], kind="stable")]
    furthest = np.maximum.accumulate(others[:, 1])
    scope = np.searchsorted(breaks, parts[:, 0], side="right")
    edges = np.concatenate(([-1], breaks, [np.iinfo(np.int64).max]))
    before = np.searchsorted(others[:, 0], edges[scope + 1], side="left")
    return (before > 0) & (furthest[before - 1] > edges[scope])


def find_credentials(text: str) -> list[tuple[int, int, int]]:
    """All spans of a text as (start, kind number, end), ordered; positions are code points."""
    assign = [m.span() for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    access = [s for s in _intervals(_ACCESS, text) if s[1] - s[0] >= 18]
    found = [assign, access, _intervals(_HEX, text)]
    strong = np.array([s for spans in found for s in spans], np.int64).reshape(-1, 2)
    keys = np.array(_keys(text), np.int64).reshape(-1, 2)
    if len(keys) and len(strong):  # a key inside a span that is reported anyway is no new find
        order = strong[np.argsort(strong[:, 0], kind="stable")]
        at = np.searchsorted(order[:, 0], keys[:, 1], side="left")
        keys = keys[(at == 0) | (np.maximum.accumulate(order[:, 1])[at - 1] <= keys[:, 0])]
    if len(strong) or len(keys):
        names = np.array(_intervals(_IDENTITY, text), np.int64).reshape(-1, 2)
        places = np.array(_endpoints(text), np.int64).reshape(-1, 2)
        breaks = np.array([m.start() for m in re.finditer(r"\n[ \t\r]*\n", text)], np.int64)
        ids = np.array(access, np.int64).reshape(-1, 2)
        keys = keys[_joined(keys, np.concatenate([names, places, ids]), breaks)]
        secrets = np.concatenate([strong, keys])
        for weak in (keys, names[_joined(names, secrets, breaks)], places[_joined(places, secrets, breaks)]):
            found.append([tuple(s) for s in weak.tolist()])
    return sorted((start, kind, end) for kind, spans in enumerate(found) for start, end in spans)


SPANS = StructType().add("spans", ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType())))


def scan_credentials(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The kept columns as struct `row` and `result.spans`, the credentials of each whole text.

    Spans are (kind, start, end) in order of start, then kind as in KINDS;
    positions are code points, the end exclusive. Null and empty texts have none;
    repeated rows are each scanned, and an empty table gives an empty result.
    The time for a text grows with its length.
    """
    return map_texts(docs, keep, text, SPANS, lambda: lambda texts: [_span_array(_spans_of(texts))])


def _spans_of(texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
    worth = pc.match_substring_regex(pa.array(texts, pa.large_binary()).cast(pa.large_string()), _WORTH)
    return [find_credentials(t.decode()) if w else [] for t, w in zip(texts, worth.to_pylist())]


def _span_array(found: list[list[tuple[int, int, int]]]) -> pa.Array:
    flat = [s for spans in found for s in spans]
    offsets = np.concatenate(([0], np.cumsum([len(s) for s in found]))).astype(np.int32)
    start, kind, end = np.array(flat, np.int32).reshape(-1, 3).T
    values = pa.StructArray.from_arrays(
        [pa.array(KINDS).take(pa.array(kind)), pa.array(start), pa.array(end)], ["kind", "start", "end"]
    )
    return pa.ListArray.from_arrays(pa.array(offsets), values)


REDACTED = StructType().add("text", StringType()).add("n_secrets", IntegerType())


def redact_credentials(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The kept columns as struct `row` and each text with its credentials replaced by their kind.

    `result.text` has "[kind]" in place of every span, overlapping spans taken
    together; `result.n_secrets` counts the places. A null text becomes empty.
    """

    def block(texts: list[bytes]) -> list[pa.Array]:
        clean, counts = [], []
        for data, spans in zip(texts, _spans_of(texts)):
            whole, done, pieces, places = data.decode(), 0, [], 0
            for start, kind, end in spans:
                if start >= done:
                    pieces += [whole[done:start], f"[{KINDS[kind]}]"]
                    places += 1
                done = max(done, end)
            clean.append("".join([*pieces, whole[done:]]))
            counts.append(places)
        return [pa.array(clean, pa.string()), pa.array(counts, pa.int32())]

    return map_texts(docs, keep, text, REDACTED, lambda: block)
