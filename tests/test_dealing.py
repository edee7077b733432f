"""The number of tasks follows the size of the table."""

from __future__ import annotations

from tillroll.operators import dealing
from tillroll.plans import customer_history
from tillroll.plans.quality import duplicate_lines_report
from tillroll.sources.landed import read_invoice_lines
from tillroll.streaming import sales_streams


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_number_of_tasks_follows_the_rows(spark, small_tables_dir, monkeypatch):
    raw = read_invoice_lines(spark, small_tables_dir)
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 100)
    tasks = -(-raw.count() // 100)
    assert tasks > 8 and dealing.deal_out(raw, "invoice_no").rdd.getNumPartitions() == tasks
    plan = _plan(duplicate_lines_report(raw))
    assert plan.count("Exchange") == 1 and f", {tasks})" in plan


def test_customers_and_their_invoices_are_dealt_over_tasks_by_the_number_of_sales(spark, small_tables_dir, monkeypatch):
    asked = []
    deal_out = dealing.deal_out
    monkeypatch.setattr(customer_history, "deal_out", lambda df, *keys, rows: asked.append((keys, rows)) or deal_out(df, *keys, rows=rows))
    customer_history.customer_feature_history(read_invoice_lines(spark, small_tables_dir))
    assert {keys for keys, _ in asked} == {("customer_id",), ("customer_id", "invoice_no"), ("customer_id", "stock_code")}
    assert all(rows > 1000 for _, rows in asked)


def test_streamed_lines_are_compared_in_tasks_that_follow_their_number(spark, small_tables_dir, tmp_path, monkeypatch):
    tasks = []
    deal_out = dealing.deal_out
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 500)

    def noting(batch, *keys):
        dealt = deal_out(batch, *keys)
        tasks.append(dealt.rdd.getNumPartitions())
        return dealt

    monkeypatch.setattr(sales_streams, "deal_out", noting)
    sales_streams.stream_dedup_lines(spark, f"{small_tables_dir}/invoice_lines.parquet", str(tmp_path / "log"), str(tmp_path / "checkpoint"))
    assert tasks == [-(-read_invoice_lines(spark, small_tables_dir).count() // 500)] and tasks[0] > 8
