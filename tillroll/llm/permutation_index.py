"""Approximate nearest neighbours by permutations of pivots.

A vector is represented by its nearest pivots in order. Vectors that lie close
together see the pivots in nearly the same order, so the footrule distance of
two such lists tells likely neighbours apart from the rest without touching
the vectors. Each shelf of the index posts its vectors in one inverted file per
pivot; a query walks the files of its own pivots only and adds up how far the
places agree, and the best share of a shelf is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tillroll.llm.storage import materialise
from tillroll.llm.vectors import all_below, matrices, packed_rows, search_shelves

PIVOTS, PLACES = 256, 32
RERANK_SHARE = 0.3


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: only finite components, not all of them zero."""
    return all_below(vector, math.inf) & F.exists(vector, lambda x: x != 0)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows * rows).sum(1))[:, None]


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> np.ndarray:
    """At most `pivots` vectors, by a hash of their id; all of the commonest length among them."""
    rows = [r.vector for r in vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).select("vector").collect()]
    sizes = [len(v) for v in rows]
    size = max(sorted(set(sizes)), key=sizes.count, default=0)
    rows = [v for v in rows if len(v) == size]
    return np.array(rows, float).reshape(len(rows), size)


def nearest_pivots(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    places = min(PLACES, len(pivots))
    return np.argsort(-(_unit(rows) @ _unit(pivots).T), axis=1, kind="stable")[:, :places].astype("<i4")


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


class Shelf:
    """Vectors with their posting lists: for each pivot, who sees it among their nearest and at which place."""

    def __init__(self, rows: pa.Table, pivots: int) -> None:
        ids = rows["id"].to_numpy()
        rows = rows.take(pa.array(np.unique(ids, return_index=True)[1]))  # rows that repeat an id count once
        self.ids = rows["id"].to_numpy()
        self.vectors = _vectors(rows["vector"].combine_chunks())
        self.norms = np.sqrt((self.vectors**2).sum(1))
        places = packed_rows(rows["places"].combine_chunks())
        self.depth = places.shape[1]
        order = np.argsort(places.ravel(), kind="stable")
        self.member, self.place = np.divmod(order, self.depth)
        self.file_at = np.searchsorted(places.ravel()[order], np.arange(pivots + 1))

    def search(self, query: int, vector: np.ndarray, own: np.ndarray, neighbours: int, share: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the nearest vectors of this shelf, without the query itself."""
        # Footrule distance is a constant less twice this sum over the shared pivots.
        agreement = np.zeros(len(self.ids), np.int64)
        for mine, pivot in enumerate(own):
            a, b = self.file_at[pivot], self.file_at[pivot + 1]
            agreement[self.member[a:b]] += self.depth - np.maximum(self.place[a:b], mine)
        rerank = min(len(self.ids), max(math.ceil(share * len(self.ids)), neighbours + 1))
        least = np.partition(agreement, len(self.ids) - rerank)[len(self.ids) - rerank]
        near = np.flatnonzero((agreement >= least) & (self.ids != query))
        cosine = (self.vectors[near] * vector).sum(1) / (self.norms[near] * np.sqrt((vector * vector).sum()))
        best = np.lexsort((self.ids[near], -cosine))[:neighbours]
        return self.ids[near][best], cosine[best]


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    neighbours: int = 5,
    share: float = RERANK_SHARE,
) -> DataFrame:
    """The nearest other vectors of every query row, by largest cosine.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision on the original vectors; ties go to the smaller id. The search is
    approximate: on every shelf, the `share` of vectors with the smallest footrule
    distance is compared exactly. Pivots come from a bounded sample, every
    usable vector is indexed. Vectors that are null, zero, hold null or
    non-finite components or differ in length from the pivots take no part,
    nor do rows without an id; rows that repeat an id count once. An empty
    table gives an empty result.
    """
    rows = vectors.where(usable(F.col(embedding)) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), F.col(embedding).alias("vector")
    )
    pivots = choose_pivots(rows)
    n_pivots = len(pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, values in matrices(batch, "vector"):
                if values.shape[1] == pivots.shape[1]:
                    places = pa.array([p.tobytes() for p in nearest_pivots(values, pivots)], pa.binary())
                    yield pa.RecordBatch.from_arrays([*own.columns, places], [*own.schema.names, "places"])

    index = materialise(rows.mapInArrow(place, StructType([*rows.schema.fields, StructField("places", BinaryType())])), "permutations")
    queries = index.where("asks").dropDuplicates(["id"])

    def search(shelf: Shelf, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]]
        for query, vector, own in zip(batch.column("id").to_pylist(), _vectors(batch.column("vector")), packed_rows(batch.column("places"))):
            ids, cosine = shelf.search(query, vector, own, neighbours, share)
            for column, values in zip(found, (np.full(len(ids), query), ids, cosine)):
                column.append(values)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found], ["query_id", "vec_id", "score"])

    met = search_shelves(index, queries, pivots.shape[1], ["id"], lambda rows: Shelf(rows, n_pivots), search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
