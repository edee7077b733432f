"""Columns of vectors, and searches that bring queries to shelves of them.

A shelf holds as many vectors as a task can keep in memory, dealt by a hash of
their id: a crowd of equal vectors is spread like all others. Queries visit
every shelf, so what is shuffled is the table once and the queries once per
shelf, however the input was split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHELF_BYTES = 64 << 20
QUERIES_AT_ONCE = 512


def all_below(vector: Column, limit: float) -> Column:
    """Whether a vector holds only numbers of a size under `limit`; false for null and for null, NaN or infinite entries."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < limit), F.lit(False))), F.lit(False))


def matrices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batch's rows by length of their vector, each with its vectors as rows of doubles."""
    lengths = pc.list_value_length(batch.column(column)).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = batch if (lengths == length).all() else batch.take(pa.array(np.flatnonzero(lengths == length)))
        values = rows.column(column).flatten().to_numpy(zero_copy_only=False)
        yield rows, values.astype(float).reshape(rows.num_rows, int(length))


def packed_rows(column: pa.Array) -> np.ndarray:
    """Rows of 32-bit whole numbers from their binary values, all of one length."""
    rows = [np.frombuffer(v, "<i4") for v in column.to_pylist()]
    return np.array(rows, np.int32).reshape(len(rows), len(rows[0]) if rows else 0)


def search_shelves(
    index: DataFrame,
    queries: DataFrame,
    entries: int,
    order: list[str],
    shelve: Callable[[pa.Table], object],
    search: Callable[[object, pa.RecordBatch], Iterator[pa.RecordBatch]],
    result: str,
) -> DataFrame:
    """Run `search` with every batch of queries on every shelf of the index.

    `index` has a column id, `queries` may have more columns than it; vectors
    have `entries` numbers. One shelf is one partition: its rows come first, in
    the given order, and `shelve` makes of them what the queries after them are searched in.
    """
    spark = index.sparkSession
    shelves = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-index.count() * 8 * entries // SHELF_BYTES))
    dealt = index.select(F.pmod(F.xxhash64("id"), F.lit(shelves)).cast("int").alias("shelf"), F.lit(False).alias("asks"), *index.drop("asks").columns)
    visits = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shelves - 1))).alias("shelf"), F.lit(True).alias("asks"), *queries.drop("asks").columns)
    together = dealt.unionByName(visits, allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        shelf = None
        for batch in batches:
            first = int(np.searchsorted(batch.column("asks").to_numpy(zero_copy_only=False), True))
            if first:
                held.append(batch.slice(0, first))
            if first < batch.num_rows and held:
                shelf, held = shelve(pa.Table.from_batches(held)), []
            for at in range(first, batch.num_rows if shelf else first, QUERIES_AT_ONCE):
                yield from search(shelf, batch.slice(at, QUERIES_AT_ONCE))

    return together.repartitionById(shelves, "shelf").sortWithinPartitions("asks", *order).mapInArrow(run, result)
