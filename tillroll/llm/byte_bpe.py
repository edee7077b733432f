"""Byte-level BPE over a corpus: encode whole texts, and decode ids back to bytes."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from tillroll.llm.word_shuffle import Encoder, encode_by_distinct_word, packed

# How the rank files' texts are cut before merging: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WHITE = [chr(c) for c in (*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_WHITE_THEN_SPACE = [f"{c} ".encode() for c in _WHITE]
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The tokens of a rank file (base64 token and rank per line) in any store that Spark reads."""
    lines = spark.read.text(path).where(F.length("value") > 0).collect()
    return {base64.b64decode(token): int(rank) for token, rank in (r.value.split() for r in lines)}


def split_before_spaces(text: bytes) -> list[bytes]:
    """Cut a text before each space that follows a non-space.

    The split pattern never joins text across such a place, and it only looks
    ahead from white space, so each piece is tokenised on its own as in the
    whole text.
    """
    if not text:
        return []
    if b"\0" in text or any(pair in text for pair in _WHITE_THEN_SPACE):
        return [piece.encode() for piece in _BEFORE_SPACE.split(text.decode())]
    return text.replace(b" ", b"\0 ").removeprefix(b"\0").split(b"\0")


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, without special tokens: columns doc_id and ids.

    Null and empty texts have no ids; repeated rows are encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encoder() -> Encoder:
        encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        return lambda words: [packed(encoding.encode_ordinary(w.decode())) for w in words]

    return encode_by_distinct_word(docs, doc_id, text, split_before_spaces, encoder)


def decode_ids(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "ids", into: str = "decoded") -> DataFrame:
    """The table with the bytes that each row's ids stand for, by joining the token table on the id.

    The token table is as large as the vocabulary, so every task holds it as an
    array and joins whole batches by position. Unknown ids fail the job; null ids give no bytes.
    """
    rows, place = tokens.select(F.struct("*").alias("row")), tokens.columns.index(ids)
    table: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    shared = tokens.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.column(0).slice(at, 256)
                wanted = part.field(place)
                found = known.take(wanted.flatten())
                if found.null_count:
                    raise ValueError("an id has no token in the vocabulary")
                ends = np.frombuffer(found.buffers()[1], np.int64)[found.offset : found.offset + len(found) + 1] if len(found) else np.zeros(1, np.int64)
                data = found.buffers()[2]
                sizes = np.concatenate(([0], np.cumsum(wanted.value_lengths().fill_null(0).to_numpy())))
                cuts = ends[sizes]
                texts = [data[a:b].to_pybytes() if b > a else b"" for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
                yield pa.RecordBatch.from_arrays([part, pa.array(texts, pa.binary())], ["row", "decoded"])

    schema = StructType().add("row", rows.schema["row"].dataType).add("decoded", BinaryType())
    return rows.mapInArrow(run, schema).select("row.*", F.col("decoded").alias(into))
