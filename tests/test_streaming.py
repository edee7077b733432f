"""Streaming jobs: final state equals the batch definition, also across restarts."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.oracle import assert_matches, normalise
from tillroll import jobs
from tillroll.streaming import reference_sql as R
from tillroll.streaming import sales_streams as S

CASES = [
    ("stream_append_lines", R.STREAM_APPEND_LINES_SQL),
    ("stream_hourly_revenue", R.STREAM_HOURLY_REVENUE_SQL),
    ("stream_daily_country_revenue", R.STREAM_DAILY_COUNTRY_REVENUE_SQL),
    ("stream_sliding_revenue", R.STREAM_SLIDING_REVENUE_SQL),
    ("stream_customer_sessions", R.STREAM_CUSTOMER_SESSIONS_SQL),
    ("stream_dedup_lines", R.STREAM_DEDUP_LINES_SQL),
    ("stream_late_lines", R.STREAM_LATE_LINES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_batch_definition(spark, tables_dir, name, sql):
    df = getattr(jobs, name)(spark, tables_dir)
    assert_matches(df, tables_dir, sql)


def test_stream_ingest_export_files_matches_batch_parse(spark, tables_dir):
    streamed = jobs.stream_ingest_export_files(spark, tables_dir)
    batch = jobs.read_export_csv(spark, tables_dir)
    assert normalise(streamed.collect(), False) == normalise(batch.collect(), False)


def _split_landing(small_tables_dir: str, folder: Path, parts: int = 3) -> list[Path]:
    table = pq.read_table(Path(small_tables_dir) / "invoice_lines.parquet")
    table = table.sort_by("received_at")
    n = table.num_rows
    files = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = folder / f"part-{i}.parquet"
        pq.write_table(chunk, path)
        files.append(path)
    return files


def _duck(folder: Path, sql: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW invoice_lines AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize(
    "job,sql",
    [
        (S.stream_hourly_revenue, R.STREAM_HOURLY_REVENUE_SQL),
        (S.stream_daily_country_revenue, R.STREAM_DAILY_COUNTRY_REVENUE_SQL),
        (S.stream_customer_sessions, R.STREAM_CUSTOMER_SESSIONS_SQL),
        (S.stream_dedup_lines, R.STREAM_DEDUP_LINES_SQL),
    ],
    ids=["hourly", "daily_country", "sessions", "dedup"],
)
def test_restart_with_new_files_counts_each_line_once(spark, small_tables_dir, tmp_path, job, sql):
    staging = tmp_path / "all"
    staging.mkdir()
    files = _split_landing(small_tables_dir, staging)
    landing = tmp_path / "landing"
    landing.mkdir()
    log, checkpoint = str(tmp_path / "log"), str(tmp_path / "checkpoint")
    for f in files[:2]:
        (landing / f.name).write_bytes(f.read_bytes())
    job(spark, str(landing), log, checkpoint)
    # A second run with nothing new must not change the result.
    job(spark, str(landing), log, checkpoint)
    (landing / files[2].name).write_bytes(files[2].read_bytes())
    result = job(spark, str(landing), log, checkpoint)
    expected = _duck(landing, sql)
    assert normalise(result.collect(), False) == normalise(expected, False)


def test_output_table_of_distinct_lines_holds_a_line_repeated_later_once(spark, small_tables_dir, tmp_path):
    table = pq.read_table(Path(small_tables_dir) / "invoice_lines.parquet").slice(0, 50)
    landing, log = tmp_path / "landing", tmp_path / "log"
    landing.mkdir()
    for name in ("first", "again"):
        pq.write_table(table, landing / f"{name}.parquet")
        S.stream_dedup_lines(spark, str(landing), str(log), str(tmp_path / "checkpoint"))
    stored = spark.read.parquet(str(log))
    lines = [c for c in table.column_names if c != "received_at"]
    assert stored.count() == stored.select(*lines).distinct().count() == len(set(zip(*(table[c].to_pylist() for c in lines))))


def test_append_restart_is_exactly_once(spark, small_tables_dir, tmp_path):
    staging = tmp_path / "all"
    staging.mkdir()
    files = _split_landing(small_tables_dir, staging)
    landing = tmp_path / "landing"
    landing.mkdir()
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    (landing / files[0].name).write_bytes(files[0].read_bytes())
    S.stream_append_lines(spark, str(landing), sink, checkpoint)
    for f in files[1:]:
        (landing / f.name).write_bytes(f.read_bytes())
    S.stream_append_lines(spark, str(landing), sink, checkpoint)
    result = S.stream_append_lines(spark, str(landing), sink, checkpoint)
    expected = _duck(landing, R.STREAM_APPEND_LINES_SQL)
    assert normalise(result.collect(), False) == normalise(expected, False)


def test_streams_over_an_empty_landing_return_empty_tables(spark, small_tables_dir, tmp_path):
    table = pq.read_table(Path(small_tables_dir) / "invoice_lines.parquet").slice(0, 0)
    landing = tmp_path / "landing"
    landing.mkdir()
    pq.write_table(table, landing / "empty.parquet")
    for job in (S.stream_hourly_revenue, S.stream_customer_sessions, S.stream_dedup_lines):
        name = job.__name__
        assert job(spark, str(landing), str(tmp_path / f"{name}-log"), str(tmp_path / f"{name}-ck")).count() == 0
    assert S.stream_append_lines(spark, str(landing), str(tmp_path / "sink"), str(tmp_path / "ck")).count() == 0
