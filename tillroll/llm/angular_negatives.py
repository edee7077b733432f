"""Hard negatives for contrastive training: near rows of another label, found by angles.

Every row keeps its angle to the nearest of a few reference directions. By the
triangle inequality on the sphere, the angle between two vectors lies between
the difference and the sum of their angles to the same reference, which gives
an interval for their cosine and, times the norms, for their score. Rows of a
cell (one label, one reference) stand in order of their angle, so the rows
whose interval meets a wanted range of scores are one window, and only windows
are scored, in whole numbers. The bounds allow for rounding and never lose a row.

Rows stand on shelves of bounded size, and anchors visit all shelves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import materialise
from tillroll.llm.vectors import all_below, matrices, packed_rows, search_shelves

REFERENCES, SAMPLE_ROWS = 16, 1024
LARGEST_ENTRY = 2.0**12  # at a scale of 256 and up to 8,192 entries, doubles then hold every score exactly
ROWS_AT_ONCE = 4096
SLACK = 1e-6  # radians; far above the error of a computed angle
TINY = 1e-200
ORDER = ["label", "cell", "angle", "id", "numbers"]


def choose_references(rows: DataFrame, references: int = REFERENCES) -> np.ndarray:
    """Unit vectors far apart from each other, from at most SAMPLE_ROWS rows chosen by a hash of their id."""
    found = [r.vector for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").collect()]
    lengths = [len(v) for v in found]
    length = max(sorted(set(lengths)), key=lengths.count, default=0)
    found = [v for v in found if len(v) == length and any(v)]
    sample = np.array(found, float).reshape(len(found), length)
    sample /= np.sqrt((sample * sample).sum(1))[:, None]
    chosen, nearest = [], np.full(len(sample), -1.0)
    for _ in range(min(references, len(sample))):
        chosen.append(sample[int(nearest.argmin())])
        nearest = np.maximum(nearest, sample @ chosen[-1])
    return np.array(chosen).reshape(len(chosen), length)


def angles_to(numbers: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles between vectors and references; a right angle for a zero vector, whose scores are all zero."""
    norms = np.sqrt((numbers * numbers).sum(1))
    return np.arccos(np.clip(numbers @ references.T / np.maximum(norms, 1e-300)[:, None], -1, 1))


def build_index(rows: DataFrame, references: np.ndarray, scale: int) -> DataFrame:
    """Rows (id, label, asks) with their numbers floor(scale * x), nearest reference (`cell`) and angle to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, values in matrices(batch, "vector"):
                if values.shape[1] != references.shape[1]:
                    continue
                numbers = np.floor(scale * values)
                angles = angles_to(numbers, references) if len(references) else np.zeros((len(values), 1))
                data = numbers.astype("<i4")
                columns = [pa.array(angles.argmin(1).astype(np.int32)), pa.array(angles.min(1)), pa.array([v.tobytes() for v in data], pa.binary())]
                yield pa.RecordBatch.from_arrays([*own.columns[:3], *columns], ["id", "label", "asks", "cell", "angle", "numbers"])

    kept = rows.select("id", "label", "asks", "vector")
    label = kept.schema["label"].dataType.simpleString()
    return kept.mapInArrow(run, f"id long, label {label}, asks boolean, cell int, angle double, numbers binary")


class Shelf:
    """The rows of one shelf, in cells by label and reference and in order of their angle."""

    def __init__(self, rows: pa.Table) -> None:
        ids = rows["id"].to_numpy()
        once = np.sort(np.unique(ids, return_index=True)[1])  # rows that repeat an id count once
        self.ids = ids[once]
        rows = rows.take(pa.array(once))
        self.numbers = packed_rows(rows["numbers"].combine_chunks()).astype(float)
        self.norms = np.sqrt((self.numbers**2).sum(1))
        self.angles = rows["angle"].to_numpy()
        cells = rows["cell"].to_numpy()
        labels = rows["label"].combine_chunks().dictionary_encode()
        codes = labels.indices.to_numpy()
        starts = np.flatnonzero(np.concatenate(([True], (cells[1:] != cells[:-1]) | (codes[1:] != codes[:-1]))))
        names = labels.dictionary.to_pylist()
        self.cells = [
            (names[codes[a]], int(cells[a]), a, b)
            for start, end in zip(starts, [*starts[1:], len(cells)])
            for a, b in zip(range(start, end, ROWS_AT_ONCE), [*range(start + ROWS_AT_ONCE, end, ROWS_AT_ONCE), end])
        ]


def window(shelf: Shelf, a: int, b: int, angles: np.ndarray, norms: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, the rows from a to b whose score may lie between `low` and `high`, as a start and an end.

    `angles` are the anchors' angles to the reference of the cell. A row at
    angle t to it is at least |angle - t| and at most angle + t (or a full turn
    less that) from the anchor.
    """
    least, most = norms * shelf.norms[a:b].min(), norms * shelf.norms[a:b].max()
    reach = np.arccos(np.clip(low / np.maximum(np.where(low > 0, most, least), TINY), -1, 1)) + SLACK
    apart = np.arccos(np.clip(high / np.maximum(np.where(high > 0, least, most), TINY), -1, 1)) - SLACK
    # A zero vector scores 0 whatever its angle.
    reach, apart = np.where(least == 0, 4, reach), np.where(least == 0, -4, apart)
    first = np.maximum(angles - reach, apart - angles)
    last = np.minimum(angles + reach, 2 * np.pi - apart - angles)
    start = a + np.searchsorted(shelf.angles[a:b], first, "left")
    return start, np.maximum(start, a + np.searchsorted(shelf.angles[a:b], last, "right"))


def best_in_range(scores: np.ndarray, low: np.ndarray, high: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the scores from `low` to `high` that may be among the `keep` largest of their row, ties included."""
    inside = (scores >= low[:, None]) & (scores <= high[:, None])
    busy = np.flatnonzero(np.count_nonzero(inside, axis=1) > keep)
    if len(busy):
        own = np.where(inside[busy], scores[busy], low[busy, None] - 1)
        cut = np.partition(own, own.shape[1] - keep, axis=1)[:, own.shape[1] - keep]
        inside[busy] &= scores[busy] >= cut[:, None]
    return np.nonzero(inside)


class Best:
    """The `keep` largest scores of each of n searches, ties to the smaller id."""

    def __init__(self, n: int, keep: int) -> None:
        self.keep = keep
        self.search, self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.floor = np.full(n, -np.inf)  # the smallest score that can still get in

    def add(self, search: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        if not len(search):
            return
        search, ids = np.concatenate([self.search, search]), np.concatenate([self.ids, ids])
        scores = np.concatenate([self.scores, scores.astype(np.int64)])
        order = np.lexsort((ids, -scores, search))
        rank = np.arange(len(order)) - np.searchsorted(search[order], search[order], "left")
        order = order[rank < self.keep]
        self.search, self.ids, self.scores = search[order], ids[order], scores[order]
        last = rank[rank < self.keep] == self.keep - 1
        self.floor[self.search[last]] = self.scores[last]


def nearest_of_label(shelf: Shelf, labels: list, ids: np.ndarray, numbers: np.ndarray, angles: np.ndarray, keep: int) -> Best:
    """The `keep` best rows of each anchor's own label."""
    norms, best = np.sqrt((numbers**2).sum(1)), Best(len(ids), keep)
    own = {label: np.array([k for k, x in enumerate(labels) if x == label]) for label in set(labels)}
    for label, cell, a, b in shelf.cells:
        if label not in own:
            continue
        who = own[label]
        start, end = window(shelf, a, b, angles[who, cell], norms[who], best.floor[who], np.full(len(who), np.inf))
        who, start, end = who[end > start], start[end > start], end[end > start]
        if len(who):
            a, b = start.min(), end.max()
            scores = numbers[who] @ shelf.numbers[a:b].T
            row, column = best_in_range(scores, best.floor[who], np.full(len(who), np.inf), keep + 1)
            other = shelf.ids[a + column] != ids[who[row]]
            best.add(who[row[other]], shelf.ids[a + column[other]], scores[row[other], column[other]])
    return best


def nearest_in_ranges(shelf: Shelf, labels: list, numbers: np.ndarray, angles: np.ndarray, low: np.ndarray, high: np.ndarray, keep: int) -> Best:
    """For each anchor and each of its ranges of scores, the `keep` best rows of other labels; search k of anchor i is i * ranges + k."""
    norms, ranges = np.sqrt((numbers**2).sum(1)), low.shape[1]
    best = Best(low.size, keep)
    for label, cell, a, b in shelf.cells:
        floor = np.maximum(low, best.floor.reshape(low.shape))
        open_ranges = floor <= high
        who = np.flatnonzero(np.array([x != label for x in labels]) & open_ranges.any(1))
        if not len(who):
            continue
        least = np.where(open_ranges, floor, np.inf)[who].min(1)
        most = np.where(open_ranges, high, -np.inf)[who].max(1)
        start, end = window(shelf, a, b, angles[who, cell], norms[who], least, most)
        who, start, end = who[end > start], start[end > start], end[end > start]
        if not len(who):
            continue
        a, b = start.min(), end.max()
        scores = numbers[who] @ shelf.numbers[a:b].T
        for k in range(ranges):
            row, column = best_in_range(scores, floor[who, k], high[who, k], keep)
            best.add(who[row] * ranges + k, shelf.ids[a + column], scores[row, column])
    return best


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    label: Column,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that are hard but safe.

    A score is the inner product of the vectors' whole numbers floor(scale * x);
    higher comes first, ties go to the smaller id. An anchor's positives are its
    `positives` best other rows of its label. The negatives of a positive are
    the `negatives` best rows of other labels whose score is between the two
    shares (in percent) of the positive's score. Returns anchor_id, positive_id,
    rank (from 1), negative_id, positive_score and negative_score; exact.

    Rows without an id or a label, with a null vector or null, NaN or infinite
    entries take no part, nor do vectors with an entry of 4,096 or more in
    size or of a length unlike that of most references. Rows that repeat an id
    count once. An anchor without positives, or whose positives score below
    zero, has no rows, so an empty table gives an empty result.
    """
    rows = vectors.where(F.col(vec_id).isNotNull() & label.isNotNull() & all_below(F.col(embedding), LARGEST_ENTRY)).select(
        F.col(vec_id).cast("long").alias("id"), label.alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("asks"), F.col(embedding).alias("vector")
    )
    references = choose_references(rows)
    index = materialise(build_index(rows, references, scale), "angles")
    # Of rows that repeat an id, shelves keep the first in this order too.
    anchors = index.where("asks").groupBy("id").agg(F.min(F.struct("label", "cell", "angle", "numbers")).alias("own")).select("id", "own.*")
    low, high = percent

    def angles_of(numbers: np.ndarray) -> np.ndarray:
        return angles_to(numbers, references) if len(references) else np.zeros((len(numbers), 1))

    def find_positives(shelf: Shelf, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, numbers = batch.column("id").to_numpy(), packed_rows(batch.column("numbers")).astype(float)
        best = nearest_of_label(shelf, batch.column("label").to_pylist(), ids, numbers, angles_of(numbers), positives)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, (ids[best.search], best.ids, best.scores))), ["id", "positive_id", "positive_score"])

    near = search_shelves(index, anchors, references.shape[1], ORDER, Shelf, find_positives, "id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id"))
    chosen = near.withColumn("place", place).where((F.col("place") <= positives) & (F.col("positive_score") >= 0))
    listed = chosen.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives"))
    asking = materialise(anchors.join(listed, "id"), "anchors")

    def find_negatives(shelf: Shelf, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, numbers, given = batch.column("id").to_numpy(), packed_rows(batch.column("numbers")).astype(float), batch.column("positives").to_pylist()
        known = [[(p["positive_id"], p["positive_score"]) for p in own] + [(0, -1)] * (positives - len(own)) for own in given]
        wanted = np.array(known, np.int64).reshape(len(ids), positives, 2)
        score = wanted[:, :, 1]
        # The bounds are whole numbers: the least and the largest score in range. A missing positive has an empty range.
        least, most = np.where(score < 0, 1, -(-score * low // 100)), np.where(score < 0, 0, score * high // 100)
        best = nearest_in_ranges(shelf, batch.column("label").to_pylist(), numbers, angles_of(numbers), least, most, negatives)
        anchor, k = np.divmod(best.search, positives)
        columns = (ids[anchor], wanted[anchor, k, 0], best.ids, wanted[anchor, k, 1], best.scores)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    result = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = search_shelves(index, asking, references.shape[1], ORDER, Shelf, find_negatives, result)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
