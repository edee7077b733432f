"""Mined negatives against a comparison of all rows, on small made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import jobs
from tillroll.llm.angular_negatives import mine_negatives


def brute_force(rows: dict[int, tuple[int, list[float]]], anchors: set[int]) -> set[tuple]:
    numbers = {k: [int(np.floor(256 * x)) for x in v] for k, (_, v) in rows.items()}
    found = set()
    for anchor in anchors & rows.keys():
        scores = {k: sum(a * b for a, b in zip(numbers[anchor], v)) for k, v in numbers.items() if k != anchor}
        order = sorted(scores, key=lambda k: (-scores[k], k))
        for positive in [k for k in order if rows[k][0] == rows[anchor][0]][:5]:
            p = scores[positive]
            hard = [k for k in order if rows[k][0] != rows[anchor][0] and 30 * p <= 100 * scores[k] <= 90 * p]
            found |= {(anchor, positive, i + 1, k, p, scores[k]) for i, k in enumerate(hard[:10])}
    return found


def mined(spark, rows: list[tuple]) -> list[tuple]:
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, angle string, asks int").repartition(4)
    return [tuple(r) for r in mine_negatives(table, F.col("vec_id") % 7 == 0, F.col("label")).collect()]


def test_negatives_equal_a_comparison_of_all_rows(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(4, 6))
    rows = {k: (k % 3, (centres[draw.integers(4)] * draw.uniform(0.2, 3) + draw.normal(size=6) * 0.4).tolist()) for k in range(600)}
    rows |= {k: (k % 2, rows[7][1]) for k in range(600, 700)}  # many equal vectors
    rows |= {701: (1, [0.0] * 6), 707: (0, [0.0] * 6), 714: (9, [1.0] * 6)}
    nan, inf = float("nan"), float("inf")
    odd = [(None, 1, [1.0] * 6), (770, None, [1.0] * 6), (777, 1, None), (784, 1, [nan] * 6), (791, 1, [inf] * 6), (798, 1, [None] * 6), (805, 1, [2.0])]
    odd.append((14, *rows[14]))
    found = mined(spark, [(k, label, v, "x", 1) for k, label, v in [*((k, *r) for k, r in rows.items()), *odd]])
    expected = brute_force(rows, {k for k in rows if k % 7 == 0})
    assert len(expected) > 2000
    assert len(found) == len(expected) and set(found) == expected


def test_few_rows_and_none(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(7, 1, [1.0], None, None)]) == []
    assert mined(spark, [(7, 1, [1.0], None, None), (8, 1, [1.0], None, None), (9, 2, [0.5], None, None)]) == [(7, 8, 1, 9, 65536, 32768)]


def test_sample_vectors_with_moved_labels(spark, data_root):
    folder = str(data_root / "odd")
    rows = {}
    for r in jobs.table(spark, folder, "embeddings").collect():
        if r.label is not None and r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all():
            rows[r.vec_id] = ((r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, r.embedding)
    found = [tuple(r) for r in jobs.hard_negatives(spark, folder).collect()]
    expected = brute_force(rows, {k for k in rows if k % 100 == 0})
    assert expected and len(found) == len(expected) and set(found) == expected
