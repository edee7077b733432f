"""Tokenise a corpus by encoding each distinct word once.

A tokenizer's work on a word does not depend on the words around it, and a
corpus repeats its words endlessly. So texts are cut into words with their
positions, equal words meet in one task of a shuffle and are encoded there a
single time, and a second shuffle brings the ids back to the texts, which are
put together again by position.

To keep the shuffles small, positions are kept per block of texts: a block
numbers its distinct words, its texts become sequences of those numbers, and
only one row per route and block travels instead of one per word.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructType

from tillroll.llm.texts import release_memory, releasing

Split = Callable[[bytes], list[bytes]]
Encoder = Callable[[list[bytes]], list[bytes]]

BLOCK_WORDS = 4_000_000
ROW_WORDS = 100_000
KNOWN_WORDS = 100_000


def packed(ids: Iterable[int]) -> bytes:
    """Ids as 32-bit numbers in a row; unlike lists, many of them cost the garbage collector nothing."""
    return array("I", ids).tobytes()


def _squeeze(*parts: np.ndarray | bytes) -> bytes:
    """Number arrays (as planes of their bytes, which compress better) and bytes in one compressed value."""
    blobs = [p if isinstance(p, bytes) else np.ascontiguousarray(p.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes() for p in parts]
    head = np.array([len(blobs), *map(len, blobs)], "<u4").tobytes()
    return zstandard.ZstdCompressor(level=3).compress(head + b"".join(blobs))


def _unsqueeze(value: bytes) -> list[bytes]:
    data = zstandard.ZstdDecompressor().decompress(value)
    n = int(np.frombuffer(data, "<u4", 1)[0])
    ends = np.cumsum([4 + 4 * n, *np.frombuffer(data, "<u4", n, 4)])
    return [data[a:b] for a, b in zip(ends, ends[1:])]


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _block_rows(ids: list[pa.Array], slots: list[np.ndarray], known: dict[bytes, int], routes: int) -> Iterator[tuple]:
    """Rows (block, route, words, texts, data): a block's words by route, and its texts; `words` counts the block's words."""
    words = list(known)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    route = (hashes % np.uint64(routes)).astype(np.int64)
    lengths = np.array([len(s) for s in slots])
    sequence = np.concatenate(slots)
    order = np.lexsort((-np.bincount(sequence, minlength=len(words)), route))
    cuts = np.flatnonzero(np.diff(route[order], prepend=-1, append=routes))
    # The k-th commonest word of a route gets number k * routes + route: frequent words have small numbers, which compress well.
    place = np.empty(len(words), np.int64)
    place[order] = (np.arange(len(words)) - np.repeat(cuts[:-1], np.diff(cuts))) * routes + route[order]
    # The block is named for its words in order, so a text can only meet the numbering it was written in.
    block = xxhash.xxh64_intdigest(hashes[order].tobytes()) >> 1
    for a, b in zip(cuts, cuts[1:]):
        part = [words[i] for i in order[a:b]]
        yield block, int(route[order[a]]), len(words), None, _squeeze(np.fromiter(map(len, part), np.int64, len(part)), b"".join(part))
    ids_in_order = pa.concat_arrays(ids)
    ends = np.concatenate(([0], np.cumsum(lengths)))
    edges = [0, *(np.flatnonzero(np.diff(ends[1:] // ROW_WORDS)) + 1), len(slots)]
    for k, (a, b) in enumerate(zip(edges, edges[1:])):
        yield block, (block + k) % routes, len(words), ids_in_order.slice(a, b - a).to_pylist(), _squeeze(lengths[a:b], place[sequence[ends[a] : ends[b]]])


def encode_by_distinct_word(
    docs: DataFrame, doc_id: str, text: str, split: Split, encoder: Callable[[], Encoder], block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Token ids of every whole text: columns doc_id and ids (an array; empty for a null or empty text).

    `split` cuts UTF-8 text into words that the tokenizer treats on their own;
    `encoder()` is called once per task and returns a function from words to
    their `packed` ids. A block of `block_words` words is put together in one piece, so
    smaller blocks need less memory and larger ones less shuffling. `docs` should come from files: a block that is recomputed after
    the loss of an executor must hold the same texts again, and the job fails
    rather than mix up two versions.
    """
    routes = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    id_type = source.schema["doc_id"].dataType
    schema = (
        StructType().add("block", LongType()).add("route", IntegerType()).add("words", IntegerType())
        .add("texts", ArrayType(id_type)).add("data", BinaryType())
    )

    def as_batches(rows: Iterator[tuple], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int32(), pa.int32(), pa.list_(kind), pa.binary()]
        held: list[tuple] = []
        for row in rows:
            held.append(row)
            if len(held) == 64:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], schema.names)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], schema.names)

    def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, slots, total, kind = [], [], 0, None
        known: dict[bytes, int] = defaultdict(count().__next__)
        for batch in batches:
            kind, start = batch.column(0).type, 0
            for i, value in enumerate(batch.column(1).cast(pa.large_binary())):
                words = split(value.as_py() or b"")
                slots.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                total += len(words)
                if total >= block_words:
                    yield from as_batches(_block_rows([*ids, batch.column(0).slice(start, i + 1 - start)], slots, known, routes), kind)
                    ids, slots, total, start = [], [], 0, i + 1
                    known = defaultdict(count().__next__)
            ids.append(batch.column(0).slice(start))
        if slots:
            yield from as_batches(_block_rows(ids, slots, known, routes), kind)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder()
        known: dict[bytes, bytes] = {}
        for batch in batches:
            data = []
            for texts, value in zip(batch.column(3), batch.column(4)):
                if texts.is_valid:
                    data.append(value.as_py())
                    continue
                lengths, joined = _unsqueeze(value.as_py())
                ends = np.concatenate(([0], np.cumsum(_numbers(lengths), dtype=np.int64))).tolist()
                words = [joined[a:b] for a, b in zip(ends, ends[1:])]
                if len(known) > KNOWN_WORDS:
                    known.clear()
                new = [w for w in words if w not in known]
                known.update(zip(new, encode(new)))
                found = [known[w] for w in words]
                data.append(_squeeze(np.fromiter(map(len, found), np.int64, len(found)) // 4, np.frombuffer(b"".join(found), "<u4")))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(data, pa.binary())], schema.names)

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches).combine_chunks()
        is_text = np.array(block["texts"].is_valid())
        route, data, expected = block["route"].to_numpy(), block["data"], block["words"][0].as_py()
        _, once = np.unique(np.where(is_text, -1, route), return_index=True)  # a block that occurs twice repeats its routes
        found = [(route[i], *map(_numbers, _unsqueeze(data[i].as_py()))) for i in once if not is_text[i]]
        if sum(len(n) for _, n, _ in found) != expected:
            raise RuntimeError("texts and words of a block differ; read the documents from files")
        length = np.zeros(max((len(n) for _, n, _ in found), default=0) * routes, np.int64)
        start = np.zeros_like(length)
        done = 0
        for own, n, ids in found:
            length[own : own + len(n) * routes : routes] = n
            start[own : own + len(n) * routes : routes] = done + np.cumsum(n, dtype=np.int64) - n
            done += len(ids)
        every = np.concatenate([np.empty(0, np.uint32), *(ids for _, _, ids in found)]).view(np.int32)
        # One batch per row of texts, so that a task holds the ids of a few texts and not of the whole block.
        for i in np.flatnonzero(is_text):
            words, slots = map(_numbers, _unsqueeze(data[i].as_py()))
            n = length[slots]
            ends = np.concatenate(([0], np.cumsum(n)))
            values = every[np.repeat(start[slots] - ends[:-1], n) + np.arange(ends[-1])]
            offsets = ends[np.concatenate(([0], np.cumsum(words, dtype=np.int64)))].astype(np.int32)
            yield pa.RecordBatch.from_arrays([block["texts"][i].values, pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], ["doc_id", "ids"])
        del block, every, found, length, start
        release_memory()

    return (
        source.mapInArrow(releasing(number_words), schema)
        .repartition("route")
        .mapInArrow(releasing(encode_words), schema)
        .groupBy("block")
        .applyInArrow(put_together, StructType().add("doc_id", id_type).add("ids", ArrayType(IntegerType())))
    )
