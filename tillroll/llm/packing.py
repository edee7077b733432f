"""Pack tokenised texts into as few fixed-length sequences as possible.

How texts fill sequences depends only on how many texts there are of each
length, and that histogram has no more bins than a sequence has tokens however
large the corpus is. So the plan is made on the histogram: two- and three-text
patterns that fill a sequence exactly get repeat counts by non-negative least
squares, and what the rounded counts leave over is packed best fit, longest
first. Spark then deals every text its place in the plan.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer
from tokenizers.models import Model

from tillroll.llm.storage import materialise_in_order, number_within
from tillroll.llm.word_shuffle import KNOWN_WORDS, Encoder, encode_by_distinct_word, packed

SEQUENCE_TOKENS = 2048
BLOCK_WORDS = 600_000  # put together at once; pieces are cut in the same tasks, which leaves less memory for them

# Signs that every Unicode version treats alike: visible ASCII and the accented letters up to U+00FF.
_LATIN_SIGNS = "".join(map(chr, (*range(0x21, 0x7F), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100))))
_LATIN = re.compile(f"[{re.escape(_LATIN_SIGNS)}]*")
# Byte-level models spell bytes that are no visible Latin-1 sign as the signs from U+0100 on.
_BYTE_SIGNS = {byte: 0x100 + k for k, byte in enumerate((*range(0x21), *range(0x7F, 0xA1), 0xAD))}

Group = tuple[list[tuple[int, int]], int]  # (length, copies) in order, and how many sequences are filled like this


class PieceIds(dict):
    """Ids of the pieces that a byte-level model merges on their own, remembered for the pieces seen lately."""

    def __init__(self, model: Model) -> None:
        self.model = model

    def __missing__(self, piece: str) -> bytes:
        spelt = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_SIGNS)
        ids = self[piece] = packed(token.id for token in self.model.tokenize(spelt))
        return ids


def split_pattern(tokenizer_json: str, tokenizer: Tokenizer) -> regex.Pattern | None:
    """The pattern whose matches a tokenizer merges on their own, or a line end between words.

    Cutting Latin words in lower case by it gives the tokenizer's ids, and equal
    pieces of different words are merged once. None for tokenizers that work otherwise.
    """
    match json.loads(tokenizer_json)["pre_tokenizer"]:
        case {"type": "Sequence", "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]} if tokenizer.normalizer and tokenizer.normalizer.normalize_str(_LATIN_SIGNS) == _LATIN_SIGNS.lower():
            return regex.compile(rf"\n|(?:{pattern})")
    return None


def tokenize_texts(docs: DataFrame, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of every whole text by a tokenizer that drops white space: columns doc_id and ids.

    `tokenizer_json` is the tokenizer's definition. No special tokens are
    added, and their names in a text are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encoder() -> Encoder:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.encode_special_tokens = True
        pattern = split_pattern(shared.value, tokenizer)
        if pattern is None:
            return lambda words: [packed(e.ids) for e in tokenizer.encode_batch([w.decode() for w in words], add_special_tokens=False)]
        known = PieceIds(tokenizer.model)

        def encode(words: list[bytes]) -> list[bytes]:
            if len(known) > KNOWN_WORDS:
                known.clear()
            texts = [w.decode() for w in words]
            latin = texts if _LATIN.fullmatch("".join(texts)) else [t for t in texts if _LATIN.fullmatch(t)]
            found = [b""]
            for piece in pattern.findall("\n".join(latin).lower()):
                if piece == "\n":
                    found.append(b"")
                else:
                    found[-1] += known[piece]
            if latin is texts:
                return found[: len(texts)]
            parts = iter(found)
            return [next(parts) if _LATIN.fullmatch(t) else packed(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]

        return encode

    return encode_by_distinct_word(docs, doc_id, text, bytes.split, encoder, BLOCK_WORDS)


def cut_pieces(tokens: DataFrame, limit: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """End each text with `end_id` and cut those longer than `limit` into pieces of `limit`.

    Takes doc_id and ids; returns doc_id, piece (from 0), start, length and
    ids_crc32, the CRC-32 of the piece's ids as little-endian 32-bit numbers.
    """
    fields = ("piece", "start", "length", "ids_crc32")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cut = [], []
            for at, ids in enumerate(batch.column(1)):
                data = np.append(ids.values.to_numpy() if ids.is_valid else np.empty(0, np.int32), end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(data), limit)):
                    part = data[start : start + limit]
                    rows.append(at)
                    cut.append((piece, start, len(part), zlib.crc32(part.tobytes())))
            columns = np.array(cut, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns)], ["doc_id", *fields])

    schema = StructType().add("doc_id", tokens.schema["doc_id"].dataType)
    for name in fields:
        schema = schema.add(name, LongType())
    return tokens.select("doc_id", "ids").mapInArrow(run, schema)


def exact_patterns(limit: int) -> np.ndarray:
    """All ways to fill `limit` with one, two or three lengths, shortest first; 0 stands for none."""
    first = [np.array([[0, 0, limit]])]
    for a in range(limit // 3 + 1):
        b = np.arange(max(a, 1), (limit - a) // 2 + 1)
        first.append(np.column_stack([np.full(len(b), a), b, limit - a - b]))
    return np.concatenate(first)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 150) -> np.ndarray:
    """Non-negative repeat counts whose patterns come closest to using up `counts`.

    Least squares by accelerated projected gradients; `counts[n]` is the number of texts of length n.
    Each length's error is scaled by the number of patterns it takes part in, so all converge alike.
    """
    size = len(counts)
    shared = np.maximum(np.bincount(patterns.ravel(), minlength=size), 1).astype(float)
    weight = 1 / shared
    weight[0] = 0
    x = np.zeros(len(patterns))
    ahead, pace = x.copy(), 1.0
    for _ in range(steps):
        used = sum(np.bincount(column, ahead, size) for column in patterns.T)
        gap = (counts - used) * weight
        new = np.maximum(ahead + gap[patterns].sum(1) / 3, 0)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, x, pace = new + (pace - 1) / faster * (new - x), new, faster
    return x


def best_fit(counts: np.ndarray, limit: int) -> list[Group]:
    """Pack a histogram of lengths longest first, each text into the fullest sequence that holds it.

    Sequences filled alike are handled together, so the work depends on the number of lengths.
    """
    open_at: dict[int, list[Group]] = {}
    full: list[Group] = []

    def put(group: Group, gap: int) -> None:
        if group[1]:
            (open_at.setdefault(gap, []) if gap else full).append(group)

    for length in range(len(counts) - 1, 0, -1):
        left = int(counts[length])
        while left:
            gap = min((g for g in open_at if g >= length), default=None)
            if gap is None:
                group, gap = ([], left), limit
            else:
                group = open_at[gap].pop()
                if not open_at[gap]:
                    del open_at[gap]
            lengths, n = group
            copies = gap // length
            filled = min(left // copies, n)
            put(([*lengths, (length, copies)], filled), gap - copies * length)
            left -= filled * copies
            if left and filled < n:
                rest = min(left, copies - 1)
                put(([*lengths, (length, rest)], 1), gap - rest * length)
                left -= rest
                filled += 1
            if lengths:
                put((lengths, n - filled), gap)
    return full + [g for groups in open_at.values() for g in groups]


def plan_sequences(counts: np.ndarray, limit: int = SEQUENCE_TOKENS) -> list[Group]:
    """How to fill sequences of `limit` tokens with `counts[n]` texts of each length n."""
    patterns = exact_patterns(limit)
    wanted = np.rint(fit_repeats(patterns, counts)).astype(np.int64)
    left = counts.astype(np.int64).copy()
    plan: list[Group] = []
    for k in np.argsort(-wanted, kind="stable")[: np.count_nonzero(wanted)]:
        lengths, copies = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
        repeats = int(min(wanted[k], (left[lengths] // copies).min()))
        if repeats:
            left[lengths] -= repeats * copies
            plan.append((list(zip(lengths.tolist(), copies.tolist())), repeats))
    return plan + best_fit(left, limit)


def pack_pieces(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a sequence_id and its offset there.

    `pieces` needs a column `length` from 1 to `limit`; its other columns are
    carried along. Pieces of a sequence follow each other without gaps, no
    sequence exceeds `limit`, and an empty table gives an empty result.
    """
    placed = materialise_in_order(pieces, "pieces")
    counts = np.zeros(limit + 1, np.int64)
    for row in placed.groupBy("length").count().collect():  # at most `limit` rows
        counts[row["length"]] = row["count"]

    # One entry per length of each group: texts numbered from `start` of that length go there.
    entries, sequence, used = [], 0, np.zeros(limit + 1, np.int64)
    for lengths, repeats in plan_sequences(counts, limit):
        offset = 0
        for length, copies in lengths:
            entries.append((length, used[length], sequence, copies, offset))
            used[length] += copies * repeats
            offset += copies * length
        sequence += repeats
    table = np.array(entries, np.int64).reshape(-1, 5)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    shared = pieces.sparkSession.sparkContext.broadcast(table)
    numbered = number_within(placed, ["length"], "_number")
    names = [c for c in numbered.columns if c != "_number"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        first = np.searchsorted(plan[:, 0], np.arange(limit + 2))
        for batch in batches:
            length, number = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "_number"))
            at = np.empty(len(length), np.int64)
            for n in np.unique(length):
                rows = length == n
                at[rows] = first[n] + np.searchsorted(plan[first[n] : first[n + 1], 1], number[rows], "right") - 1
            _, start, sequence_id, copies, offset = plan[at].T
            turn, copy = np.divmod(number - start, copies)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(c)) for c in names), pa.array(sequence_id + turn), pa.array(offset + copy * length)],
                [*names, "sequence_id", "offset"],
            )

    schema = StructType([numbered.schema[c] for c in names]).add("sequence_id", LongType()).add("offset", LongType())
    return numbered.mapInArrow(run, schema)
