"""Reports checked against each other: agreement, a changed figure, and unusable reports."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest

from tests.oracle import duckdb_rows
from tillroll import jobs
from tillroll.operators.conform import TYPED_AND_SALES_SQL
from tillroll.plans import etl, reconciliation
from tillroll.schema import RAW_SCHEMA


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_correct_reports_agree(spark, data_root, folder):
    tables = str(data_root / folder)
    rows = {r.check_name: r for r in jobs.report_reconciliation(spark, tables).collect()}
    assert len(rows) == 6 and all(r.agrees for r in rows.values())
    _, [(revenue, invoices, customers)] = duckdb_rows(tables, TYPED_AND_SALES_SQL + """
        SELECT sum(line_amount), count(DISTINCT coalesce('=' || invoice_no, '')), count(DISTINCT customer_id) FROM sales""")
    assert rows["month_revenue"].found == rows["invoice_revenue"].expected == revenue
    assert (rows["invoices"].found, rows["customers"].found) == (invoices, customers)


def test_a_changed_figure_and_unusable_reports_are_named(spark, small_tables_dir, tmp_path):
    root = str(tmp_path)
    etl.write_all_reports(spark, jobs._raw(spark, small_tables_dir), root)
    spark.createDataFrame([("revenue",), ("12.50",)], "value string").coalesce(1).write.mode("overwrite").text(f"{root}/p3_ingreso_total")
    [part] = Path(root, "p3_ingreso_total").glob("part-*.txt")
    part.rename(part.with_suffix(".csv"))
    rows = {r.check_name: r for r in reconciliation.reconcile_reports(spark, root).collect()}
    assert {name for name, r in rows.items() if not r.agrees} == {"month_revenue", "invoice_revenue", "average"}
    assert rows["month_revenue"].expected == Decimal("12.50")

    Path(root, "p1_total_facturas").rename(tmp_path / "elsewhere")
    Path(root, "p9_ventas_por_mes", "_SUCCESS").unlink()
    spark.createDataFrame([("country",)], "value string").coalesce(1).write.mode("overwrite").text(f"{root}/p6_top5_paises_fuera_uk")
    with pytest.raises(reconciliation.ReportsUnusable) as caught:
        reconciliation.reconcile_reports(spark, root)
    assert set(caught.value.problems) == {"p1_total_facturas", "p9_ventas_por_mes", "p6_top5_paises_fuera_uk"}


def test_reports_over_no_lines_agree(spark, tmp_path):
    etl.write_all_reports(spark, spark.createDataFrame([], RAW_SCHEMA), str(tmp_path))
    rows = reconciliation.reconcile_reports(spark, str(tmp_path)).collect()
    assert all(r.agrees for r in rows)
    assert {r.check_name: r.found for r in rows} == {
        "month_revenue": None, "invoice_revenue": None, "invoices": 0, "customers": 0, "average": None, "top_customers": None
    }
