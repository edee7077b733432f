"""Every corpus job on empty tables, and on repeated rows with columns that clash with its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import jobs

JOBS = [
    jobs.byte_bpe_round_trip, jobs.shard_placement, jobs.near_duplicate_components, jobs.packed_sequences, jobs.quality_scores,
    jobs.credential_spans, jobs.embedding_neighbours, jobs.quality_rules, jobs.archived_pages, jobs.conversation_perspectives,
    jobs.hard_negatives, jobs.license_labels, jobs.whitened_embeddings, corpus_pipeline.run,
]
TABLES = ["documents", "labels", "pages", "embeddings", "conversations"]
CLASHING = ["id", "row", "result", "label", "text_", "size", "block", "route", "part", "node", "score", "rank", "n", "asks", "cell", "features", "_part", "_at"]


@pytest.fixture(scope="module")
def made(spark, data_root, tmp_path_factory) -> dict[str, str]:
    """Folders with the sample tables emptied, and with some rows repeated and more columns."""
    folders = {kind: str(tmp_path_factory.mktemp(kind)) for kind in ("empty", "repeated")}
    for name in TABLES:
        rows = jobs.table(spark, str(data_root / "odd"), name)
        rows.limit(0).write.parquet(f"{folders['empty']}/{name}.parquet")
        more = rows.unionAll(rows.where(F.pmod(F.xxhash64(rows.columns[0]), F.lit(9)) == 0)).repartition(5)
        extra = {c: F.lit("x") for c in CLASHING if c not in rows.columns}
        more.withColumns(extra).write.parquet(f"{folders['repeated']}/{name}.parquet")
    return folders


@pytest.mark.parametrize("job", JOBS, ids=[job.__module__ + "." + job.__name__ for job in JOBS])
def test_empty_and_repeated_rows(spark, made, job):
    empty, repeated = job(spark, made["empty"]), job(spark, made["repeated"])
    assert empty.count() == 0
    assert repeated.count() > 0 and repeated.schema.names == empty.schema.names
