"""Quality rules for texts: fixed counts, then a line labeller that tells content from boilerplate.

The labeller is a linear-chain conditional random field. Each line is scored
by its own features and by the label of the line before; Viterbi decoding gives
the likeliest labelling of the whole text, and the share of words in content
lines decides whether the text is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, LongType, StructType

from tillroll.llm.line_stats import LineStats, line_stats
from tillroll.llm.texts import WordHashes, map_texts

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SAMPLE_TEXTS, SAMPLE_SEQUENCES = 4000, 6000
SEQUENCE_LINES = 20
KEEP_SHARE = 0.5


@dataclass(frozen=True)
class LineModel:
    """Weights of the label "content" against "boilerplate", and of label pairs."""

    weights: np.ndarray
    moves: np.ndarray  # moves[a, b]: label a, then b; 1 is content

    @staticmethod
    def blank() -> LineModel:
        """A model that calls every line content."""
        return LineModel(np.array([1.0] + [0.0] * (N_FEATURES - 1)), np.zeros((2, 2)))


N_FEATURES = 10


def line_features(s: LineStats) -> np.ndarray:
    """One row of numbers, mostly shares, for each line."""
    chars, words = np.maximum(s.chars, 1), np.maximum(s.words, 1)
    return np.column_stack([
        np.ones(len(s.words)),
        s.symbols / chars,
        s.uppers / chars,
        s.marks / chars,
        s.digits / chars,
        s.echoes / words,
        np.minimum(s.chars / words, 30) / 10,
        s.words < 4,
        s.copies,
        s.stops,
    ])


def _sequences(features: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text with lines: its number, the place of its first line and its line count."""
    texts, first, counts = np.unique(text_of, return_index=True, return_counts=True)
    return texts, first, counts


def content_lines(model: LineModel, features: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Viterbi labels of all lines, decoding many texts side by side."""
    labels = np.zeros(len(features), bool)
    if not len(features):
        return labels
    score = np.column_stack([np.zeros(len(features)), features @ model.weights])
    _, first, counts = _sequences(features, text_of)
    order = np.argsort(-counts, kind="stable")
    first, counts = first[order], counts[order]
    alive = np.searchsorted(-counts, -np.arange(1, counts[0] + 1), side="right")  # texts with at least t + 1 lines
    best = score.copy()
    came = np.zeros((len(features), 2), np.int8)
    for t in range(1, counts[0]):
        at = first[: alive[t]] + t
        ways = best[at - 1][:, :, None] + model.moves[None]
        came[at] = ways.argmax(1)
        best[at] += ways.max(1)
    label = np.zeros(len(first), np.int64)
    for t in range(counts[0] - 1, -1, -1):
        n = alive[t]
        at = first[:n] + t
        ended = counts[:n] == t + 1
        label[:n] = np.where(ended, best[at].argmax(1), label[:n])
        labels[at] = label[:n] == 1
        label[:n] = came[at, label[:n]]
    return labels


def fit_line_model(features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, steps: int = 150) -> LineModel:
    """Maximise the likelihood of line labels (1: content) with a small ridge penalty.

    `features` holds the lines of all sequences in order and `lengths` the lines of each.
    """
    if len(labels) == 0 or labels.min() == labels.max():
        return LineModel.blank()
    n, first = len(lengths), np.cumsum(lengths) - lengths
    sequence = np.repeat(np.arange(n), lengths)
    follows = np.flatnonzero(np.arange(len(sequence)) > first[sequence])  # lines with one before them
    longest_first = np.argsort(-lengths, kind="stable")
    alive = [first[longest_first[: int((lengths > t).sum())]] + t for t in range(int(lengths.max()))]  # the t-th line of each sequence that has one
    seen_w = features.T @ labels
    seen_m = np.bincount(2 * labels[follows - 1] + labels[follows], minlength=4).reshape(2, 2).astype(float)
    w, m = np.zeros(features.shape[1]), np.zeros((2, 2))
    speed = [np.zeros_like(w), np.zeros_like(m)]
    scale = [np.full_like(w, 1e-8), np.full_like(m, 1e-8)]
    for step in range(1, steps + 1):
        local = np.column_stack([np.zeros(len(features)), features @ w])
        ahead, back = local.copy(), np.zeros_like(local)
        for at in alive[1:]:
            before = ahead[at - 1]
            ahead[at] += np.logaddexp(before[:, :1] + m[0], before[:, 1:] + m[1])
        for at in alive[:0:-1]:
            after = local[at] + back[at]
            back[at - 1] = np.logaddexp(after[:, :1] + m[:, 0], after[:, 1:] + m[:, 1])
        total = np.logaddexp.reduce(ahead[first + lengths - 1], axis=1)[sequence]
        mean = np.exp(ahead[:, 1] + back[:, 1] - total)
        joint = np.exp(ahead[follows - 1][:, :, None] + m + (local + back)[follows][:, None, :] - total[follows][:, None, None])
        slope = [(seen_w - features.T @ mean) / n - 1e-3 * w, (seen_m - joint.sum(0)) / n - 1e-2 * m]
        for k, value in enumerate((w, m)):
            speed[k] = 0.9 * speed[k] + 0.1 * slope[k]
            scale[k] = 0.99 * scale[k] + 0.01 * slope[k] ** 2
            value += 0.15 * (speed[k] / (1 - 0.9**step)) / np.sqrt(scale[k] / (1 - 0.99**step))
    return LineModel(w, m)


def join_sequences(good: list[np.ndarray], bad: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines, lengths and labels of sequences that switch from good to bad lines or back, as fit_line_model takes them.

    Labels are known per text only, but pages mix both; so each good sequence is
    joined with a bad one, in turns before and after it. What is left of the
    commoner kind stays alone.
    """
    rows, lengths, labels = [], [], []
    for k in range(max(len(good), len(bad))):
        parts = [(own[k], label) for own, label in ((good, 1), (bad, 0)) if k < len(own)][:: 1 if k % 2 else -1]
        rows += [part for part, _ in parts]
        labels += [np.full(len(part), label, np.int64) for part, label in parts]
        lengths.append(sum(len(part) for part, _ in parts))
    return np.concatenate([np.empty((0, N_FEATURES)), *rows]), np.array(lengths, np.int64), np.concatenate([np.empty(0, np.int64), *labels])


def train_line_model(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", sample: int = SAMPLE_TEXTS, sequences: int = SAMPLE_SEQUENCES
) -> LineModel:
    """Fit the labeller on at most `sample` labelled texts, chosen by a hash of their id.

    `labels` has the document id and `quality` (1 good, 0 bad); the lines of a
    text share its label. Whole texts are cut into runs of SEQUENCE_LINES lines, of
    which at most `sequences` are learnt, again by a hash. Without texts of both
    kinds, or with empty tables, every line counts as content.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col(doc_id).isNotNull())
        .groupBy(doc_id).agg(F.min("quality").alias("_quality"))
        .orderBy(F.xxhash64(doc_id), doc_id).limit(sample)
    )
    found = docs.select(F.col(doc_id), F.col(text)).join(F.broadcast(chosen), doc_id)
    result = StructType().add("runs", ArrayType(BinaryType()))

    def compute():
        hashes = WordHashes()

        def block(texts: list[bytes]) -> list[pa.Array]:
            stats = line_stats(texts, hashes)
            rows = line_features(stats)
            cut = np.searchsorted(stats.text_of, np.arange(len(texts) + 1))
            runs = [[rows[i : min(i + SEQUENCE_LINES, b)].tobytes() for i in range(a, b, SEQUENCE_LINES)] for a, b in zip(cut, cut[1:])]
            return [pa.array(runs, pa.list_(pa.binary()))]

        return block

    made = map_texts(found, [doc_id, "_quality"], text, result, compute)
    runs = made.select(F.col(f"row.{doc_id}").alias("id"), F.col("row._quality").alias("quality"), F.posexplode("result.runs").alias("at", "run"))
    drawn = runs.orderBy(F.xxhash64("id", "at"), "id", "at", "run").limit(sequences).select("quality", "run").collect()
    of = lambda label: [np.frombuffer(r.run).reshape(-1, N_FEATURES) for r in drawn if r.quality == label]
    return fit_line_model(*join_sequences(of(1), of(0)))


RULES = (
    StructType()
    .add("n_words", LongType()).add("word_chars", LongType()).add("n_symbols", LongType())
    .add("n_dup_lines", LongType()).add("n_repeat_words", LongType())
    .add("base_failed", BooleanType()).add("content_share", DoubleType()).add("kept", BooleanType())
)


def apply_quality_rules(docs: DataFrame, model: LineModel, keep: list[str], text: str = "text") -> DataFrame:
    """The kept columns as struct `row` and the verdict on each whole text as struct `result`.

    A text fails the fixed rules with fewer than MIN_WORDS words or with over
    MAX_REPEATED_PERCENT percent of its words in repeated five-word windows.
    Others are kept when at least KEEP_SHARE of their words stand in content
    lines. A null or empty text has no words and fails; repeated rows are each
    judged, and an empty table gives an empty result.
    """

    def compute():
        hashes = WordHashes()

        def block(texts: list[bytes]) -> list[pa.Array]:
            s = line_stats(texts, hashes)
            failed = (s.text_words < MIN_WORDS) | (100 * s.repeated_words > MAX_REPEATED_PERCENT * s.text_words)
            content = s.per_text(s.words * content_lines(model, line_features(s), s.text_of)) / np.maximum(s.text_words, 1)
            columns = [s.text_words, s.per_text(s.chars), s.per_text(s.symbols), s.per_text(s.copies), s.repeated_words, failed, content, ~failed & (content >= KEEP_SHARE)]
            return [pa.array(c) for c in columns]

        return block

    return map_texts(docs, keep, text, RULES, compute)
