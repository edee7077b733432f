"""Helpers for Arrow-batched work on whole texts: words, hashes and per-text columns."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20
KNOWN_WORDS = 200_000


def release_memory() -> None:
    """Give what a finished task held back to the system.

    Spark keeps Python workers for later tasks; without this, each would keep
    the most that any of its tasks ever needed.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


def releasing(run: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """The same function on batches, followed by `release_memory`."""

    def run_and_release(*args) -> Iterator:
        yield from run(*args)
        release_memory()

    return run_and_release


class WordHashes(dict):
    """64-bit hashes of words, remembered for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        code = self[word] = xxhash.xxh64_intdigest(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > KNOWN_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly over all 64-bit numbers, one to one."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of `width` successive codes; none when there are fewer."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    return mix(total + np.uint64(width))


def blocks_of(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The texts as UTF-8 bytes (null: empty), in order, in blocks of about `limit` bytes."""
    block, size = [], 0
    for value in texts.cast(pa.large_binary()):
        data = value.as_py() or b""
        block.append(data)
        size += len(data)
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def map_texts(
    docs: DataFrame,
    keep: list[str],
    text: str,
    result: StructType,
    compute: Callable[[], Callable[[list[bytes]], list[pa.Array]]],
) -> DataFrame:
    """Columns `row` (a struct of the kept columns) and `result`, computed from each text.

    `compute()` runs once per task and returns a function from a block of texts
    to one Arrow array per field of `result`. The kept columns travel in a
    struct, so they cannot clash with the fields of the result.
    """
    kind = to_arrow_type(result)
    within = text in keep
    rows = docs.select(F.struct(*(F.col(c) for c in keep)).alias("row"), *([] if within else [F.col(text).alias("text")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_block = compute()
        for batch in batches:
            kept = batch.column(0)
            texts = kept.field(keep.index(text)) if within else batch.column(1)
            at = 0
            for block in blocks_of(texts):
                columns = [a.cast(f.type) for a, f in zip(of_block(block), kind)]
                made = pa.StructArray.from_arrays(columns, fields=list(kind))
                yield pa.RecordBatch.from_arrays([kept.slice(at, len(block)), made], ["row", "result"])
                at += len(block)

    schema = StructType().add("row", rows.schema["row"].dataType, False).add("result", result, False)
    return rows.mapInArrow(releasing(run), schema)
