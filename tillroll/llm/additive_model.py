"""A quality classifier whose every part can be read: one lookup table per feature, and per pair.

The model is a generalised additive model. Boosting goes round the features in
turn and lets each correct what the others leave over with a very small tree,
so the sum of all its trees is a table over the bins of that feature. The pairs
with the strongest remaining interaction then get two-way tables in the same
manner. Scoring a text is a lookup and an addition per table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tillroll.llm.line_stats import LineStats, line_stats
from tillroll.llm.storage import materialise
from tillroll.llm.texts import WordHashes, map_texts

SAMPLE_ROWS = 20_000
ROUNDS, PAIR_ROUNDS, RATE = 150, 80, 0.15
BINS, PAIR_BINS, PAIRS = 64, 8, 8
RIDGE = 1.0
N_FEATURES = 11


def text_features(s: LineStats) -> np.ndarray:
    """One row of numbers per text, all from its own words and lines."""
    words, chars = np.maximum(s.text_words, 1), np.maximum(s.per_text(s.chars), 1)
    lines = np.maximum(s.per_text(np.ones(len(s.words))), 1)
    return np.column_stack([
        s.per_text(s.symbols) / chars,
        s.per_text(s.uppers) / chars,
        s.per_text(s.marks) / chars,
        s.per_text(s.digits) / chars,
        s.per_text(s.echoes) / words,
        chars / words,
        s.repeated_words / words,
        s.per_text(s.copies) / lines,
        s.per_text(s.stops) / lines,
        np.log1p(s.text_words),
        words / lines,
    ])


def _cut_gain(grad: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The best place to cut a run of bins in two, and how much it gains."""
    if len(grad) < 2:
        return 0.0, 0
    g, w = np.cumsum(grad), np.cumsum(weight)
    gains = g[:-1] ** 2 / (w[:-1] + RIDGE) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + RIDGE) - g[-1] ** 2 / (w[-1] + RIDGE)
    at = int(gains.argmax())
    return float(gains[at]), at + 1


def _small_tree(grad: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The values, by bin, of a tree with at most three leaves."""
    pieces = [(0, len(grad))]
    for _ in range(2):
        options = [(*_cut_gain(grad[a:b], weight[a:b]), a, b) for a, b in pieces]
        gain, at, a, b = max(options)
        if gain <= 0:
            break
        pieces.remove((a, b))
        pieces += [(a, a + at), (a + at, b)]
    values = np.zeros(len(grad))
    for a, b in pieces:
        values[a:b] = grad[a:b].sum() / (weight[a:b].sum() + RIDGE)
    return values


def _four_leaves(grad: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts each of two features once, and its gain."""
    g, w = grad.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def corners(c: np.ndarray) -> list[np.ndarray]:
        a = c[:-1, :-1]
        return [a, c[:-1, -1:] - a, c[-1:, :-1] - a, c[-1, -1] - c[:-1, -1:] - c[-1:, :-1] + a]

    gains = sum(x**2 / (y + RIDGE) for x, y in zip(corners(g), corners(w)))
    i, j = np.unravel_index(int(gains.argmax()), gains.shape)
    values = np.empty_like(grad)
    for rows in (slice(0, i + 1), slice(i + 1, None)):
        for cols in (slice(0, j + 1), slice(j + 1, None)):
            values[rows, cols] = grad[rows, cols].sum() / (weight[rows, cols].sum() + RIDGE)
    return float(gains[i, j]), values


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


@dataclass
class AdditiveModel:
    """Bin edges and tables; a score is the logistic of the start value plus one entry per table."""

    start: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, k], "right")]
        for i, j, a, b, table in self.pairs:
            total += table[np.searchsorted(a, x[:, i], "right"), np.searchsorted(b, x[:, j], "right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_additive_model(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost one table per feature, then the tables of the strongest pairs."""
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(y) == 0 or y.min() == y.max():
        return model
    total = np.full(len(y), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    model.edges = [_edges(c, BINS) for c in x.T]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    bins = [np.searchsorted(e, c, "right") for e, c in zip(model.edges, x.T)]
    for _ in range(ROUNDS):
        for table, at in zip(model.tables, bins):
            grad, weight = slopes()
            step = RATE * _small_tree(np.bincount(at, grad, len(table)), np.bincount(at, weight, len(table)))
            table += step
            total += step[at]

    coarse = [_edges(c, PAIR_BINS) for c in x.T]
    places = [np.searchsorted(e, c, "right") for e, c in zip(coarse, x.T)]

    def sums(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        shape = (len(coarse[i]) + 1, len(coarse[j]) + 1)
        at = places[i] * shape[1] + places[j]
        return tuple(np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in slopes())

    able = [k for k, e in enumerate(coarse) if len(e)]
    ranked = sorted(((_four_leaves(*sums(i, j))[0], i, j) for i, j in combinations(able, 2)), reverse=True)[:PAIRS]
    model.pairs = [(i, j, coarse[i], coarse[j], np.zeros((len(coarse[i]) + 1, len(coarse[j]) + 1))) for _, i, j in ranked]
    for _ in range(PAIR_ROUNDS):
        for i, j, _, _, table in model.pairs:
            step = RATE * _four_leaves(*sums(i, j))[1]
            table += step
            total += step[places[i], places[j]]
    return model


FEATURES = StructType().add("features", ArrayType(DoubleType()))


def with_features(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The kept columns as struct `row` and `result.features` of each whole text."""

    def compute():
        hashes = WordHashes()

        def block(texts: list[bytes]) -> list[pa.Array]:
            x = text_features(line_stats(texts, hashes))
            return [pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))]

        return block

    return map_texts(docs, keep, text, FEATURES, compute)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one id in five, by CRC-32 of its decimal text."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


def labelled_sample(labels: DataFrame, doc_id: str = "doc_id", sample: int = SAMPLE_ROWS) -> DataFrame:
    """At most `sample` labelled ids that are not held out, chosen by a hash of the id, with their quality."""
    return (
        labels.where(F.col("quality").isin(0, 1) & F.col(doc_id).isNotNull() & ~held_out(F.col(doc_id)))
        .groupBy(doc_id).agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64(doc_id), doc_id).limit(sample)
    )


def train_on(featured: DataFrame, labels: DataFrame, doc_id: str = "doc_id", sample: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on at most `sample` labelled texts that are not held out, chosen by a hash of their id.

    `featured` has doc_id and features; `labels` the id and `quality` (1 good,
    0 bad; anything else is no label). An id that is labelled both ways counts as bad, and
    without labels of both kinds every text scores their plain share.
    """
    chosen = labelled_sample(labels, doc_id, sample).withColumnRenamed(doc_id, "doc_id")
    rows = featured.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "features").toPandas()
    rows = rows.assign(key=[tuple(f) for f in rows["features"]]).sort_values(["doc_id", "key"]).drop_duplicates("doc_id")
    x = np.array(rows["key"].tolist(), float).reshape(len(rows), N_FEATURES)
    return fit_additive_model(x, rows["quality"].to_numpy(float))


def score_features(featured: DataFrame, keep: list[str], model: AdditiveModel) -> DataFrame:
    """The kept columns and `_score`, from 0 to 1: how likely each text is a good one."""
    kept = featured.select(*keep, "features")
    at = len(keep)

    def run(batches):
        for batch in batches:
            flat = batch.column(at).flatten().to_numpy(zero_copy_only=False)
            scores = model.score(flat.reshape(batch.num_rows, -1)) if batch.num_rows else np.empty(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(scores)], [*keep, "_score"])

    schema = StructType([kept.schema[c] for c in keep]).add("_score", DoubleType())
    return kept.mapInArrow(run, schema)


def _featured(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    made = with_features(docs, [doc_id], text)
    return made.select(F.col(f"row.{doc_id}").alias("doc_id"), "result.features")


def score_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Train on the labels and score every whole text.

    Returns doc_id, held_out, score (0 to 1, higher: more likely good) and
    predicted (1 from `threshold` on). Null and empty texts get a score from
    their zero counts like any other; repeated rows are each scored, and an
    empty table gives an empty result.
    """
    featured = materialise(_featured(docs, doc_id, text), "features")
    scored = score_features(featured, ["doc_id"], train_on(featured, labels, doc_id))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("_score").alias("score"),
        (F.col("_score") >= threshold).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, labelled: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.3) -> DataFrame:
    """The rows of `docs` that score `threshold` or more, with all their columns.

    The model is trained on the texts of `labelled` that `labels` marks, so
    documents that an earlier step has dropped still teach it what bad ones
    look like.
    """
    taught = labelled.join(F.broadcast(labelled_sample(labels, doc_id)).drop("quality"), doc_id)
    model = train_on(_featured(taught, doc_id, text), labels, doc_id)
    rows = with_features(docs, docs.columns, text).select("row", "result.features")
    return score_features(rows, ["row"], model).where(F.col("_score") >= threshold).select("row.*")
