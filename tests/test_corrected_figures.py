"""Streamed figures equal a batch over the latest deliveries, whatever the order, batches and stops."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, normalise
from tillroll import jobs
from tillroll.streaming import corrected_figures
from tillroll.streaming.corrected_figures import CORRECTED_FIGURES_SQL, stream_corrected_figures


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_figures_match_sql(spark, data_root, folder):
    tables = str(data_root / folder)
    assert_matches(jobs.stream_corrected_sales_figures(spark, tables), tables, CORRECTED_FIGURES_SQL)


def _expected(landing: Path) -> list:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW invoice_lines AS SELECT * FROM read_parquet('{landing}/*.parquet')")
    return normalise(con.execute(CORRECTED_FIGURES_SQL).fetchall(), False)


def test_shuffled_lines_in_many_batches_with_a_stop_in_each_table(spark, data_root, tmp_path, monkeypatch):
    table = pq.read_table(data_root / "odd" / "invoice_lines.parquet")
    order = list(range(table.num_rows))
    random.Random(5).shuffle(order)
    landing, root, checkpoint = tmp_path / "landing", str(tmp_path / "figures"), str(tmp_path / "checkpoint")
    landing.mkdir()
    writer = corrected_figures.batch_log_writer
    for part, stopped in enumerate(["sales", "invoices", "figures", None]):
        pq.write_table(table.take(order[part::4]), landing / f"{part}.parquet")

        def stopping(path):
            def write(batch, batch_id):
                writer(path)(batch, batch_id)
                if path.endswith(f"/{stopped}"):
                    raise RuntimeError("stopped")
            return write

        monkeypatch.setattr(corrected_figures, "batch_log_writer", stopping)
        if stopped:
            with pytest.raises(Exception):
                stream_corrected_figures(spark, str(landing), root, checkpoint)
        monkeypatch.setattr(corrected_figures, "batch_log_writer", writer)
        found = stream_corrected_figures(spark, str(landing), root, checkpoint)
        assert normalise(found.collect(), False) == _expected(landing)


def test_a_correction_without_sales_takes_everything_back(spark, tmp_path):
    # Made-up deliveries: the second and third hold no valid sale, the last one does.
    landing = tmp_path / "landing"
    landing.mkdir()
    for day, quantity, units in [(1, "5", 5), (2, "-5", None), (3, "none", None), (4, "2", 2)]:
        duckdb.sql(f"""COPY (SELECT 'i1' AS invoice_no, 'p1' AS stock_code, 'thing' AS description, '{quantity}' AS quantity,
            '2023-01-01 10:00:00' AS invoice_date, '1.00' AS unit_price, 'c1' AS customer_id, NULL::VARCHAR AS country,
            'a' AS source_file, TIMESTAMP '2023-01-0{day} 00:00:00' AS received_at) TO '{landing}/{day}.parquet'""")
        found = stream_corrected_figures(spark, str(landing), str(tmp_path / "figures"), str(tmp_path / "checkpoint")).collect()
        assert {(r.dimension, r.member, r.units, r.invoices) for r in found} == (
            {("month", "2023-01", units, 1), ("country", None, units, 1), ("customer", "c1", units, 1), ("product", "p1", units, 1)} if units else set()
        )


def test_sales_are_dealt_out_once_before_they_become_a_row_per_dimension(spark):
    sales = spark.range(3).select(*[F.col("id").cast("string").cast(f.dataType).alias(f.name) for f in corrected_figures._SALES])
    plan = corrected_figures._by_member(sales)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")
