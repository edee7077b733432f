"""Recall of the permutation index on more vectors than one shelf is searched for exactly."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.permutation_index import nearest_neighbours


def test_recall_on_ten_thousand_vectors_however_they_are_split(spark):
    draw = np.random.default_rng(11)
    rows = draw.normal(size=(10_000, 64)).astype(np.float32)
    rows[5000:5300] = rows[1]  # a crowd of equal vectors
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rows)], "vec_id long, embedding array<float>")
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    results = []
    for partitions in (3, 40):
        found = nearest_neighbours(table.repartition(partitions), F.col("vec_id") % 200 == 0).collect()
        results.append(sorted(tuple(r) for r in found))
        hits = 0
        for query in range(0, 10_000, 200):
            cosine = unit @ unit[query]
            cosine[query] = -2
            fifth = np.sort(cosine)[-5]
            own = [r for r in found if r.query_id == query]
            assert sorted(r.rank for r in own) == [1, 2, 3, 4, 5]
            assert all(abs(r.score - cosine[r.vec_id]) < 1e-12 for r in own)
            hits += sum(r.score > fifth - 1e-12 for r in own)
        assert hits >= 0.9 * 250
    assert results[0] == results[1]
