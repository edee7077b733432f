"""The full load: landed lines (or zipped workbooks) to the thirteen business reports.

The landed lines are typed once and materialised with a reliable checkpoint
under the shared checkpoint folder, and so is their invoice-grain rollup: ten
of the thirteen reports re-aggregate the rollup, the product and line rankings
read the typed lines, and a lost executor never forces the text to be parsed
again. Each report is then written as a single-file CSV report in a folder
named as the business expects it. The workbook run stages the extracted rows with a commit marker
and skips every stage (staging, audit, each report) whose output is already
committed, so a run stopped at any point resumes without redoing work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import fs
from tillroll.config import checkpoint_root
from tillroll.operators.conform import clean_sales, cleaning_audit, conform_lines
from tillroll.operators.rollups import sales_rollup
from tillroll.plans import headline
from tillroll.sinks.reports import REPORT_OPTIONS, stage_table, write_report
from tillroll.sources import archives

# Folder names of the thirteen business reports, in report order.
REPORT_FOLDERS = (
    "p1_total_facturas",
    "p2_clientes_unicos",
    "p3_ingreso_total",
    "p4_producto_mas_vendido",
    "p5_cliente_mayor_compra",
    "p6_top5_paises_fuera_uk",
    "p7_ticket_promedio_factura",
    "p8_estadisticas_productos_factura",
    "p9_ventas_por_mes",
    "p10_porcentaje_devoluciones",
    "extra_orderby_top10_transacciones",
    "extra_join_facturas_clientes",
    "extra_window_top3_por_pais",
)


def business_reports(
    raw: DataFrame, sales: DataFrame, rollup: DataFrame | None = None
) -> list[tuple[str, DataFrame]]:
    """The thirteen reports as (folder, DataFrame), in report order.

    With `rollup` (the ``sales_rollup`` of `sales`), every report that only
    needs revenue per invoice, customer, country and month re-aggregates the
    rollup, which is about one row per invoice instead of one per line; only
    the product and line rankings read the lines, and the credit-note rate
    the landed invoice numbers.
    """
    grain = sales
    if rollup is not None:
        grain = rollup.select(
            "invoice_no",
            "customer_id",
            "country",
            "invoice_month",
            F.col("revenue").alias("line_amount"),
        )
    builders: list[Callable[[], DataFrame]] = [
        lambda: headline.invoice_count(grain),
        lambda: headline.customer_count(grain),
        lambda: headline.total_revenue(grain),
        lambda: headline.top_products(sales),
        lambda: headline.top_customers(grain),
        lambda: headline.top_export_countries(grain),
        lambda: headline.average_invoice_value(grain),
        lambda: (
            headline.basket_size_stats_from_rollup(rollup)
            if rollup is not None
            else headline.basket_size_stats(sales)
        ),
        lambda: headline.revenue_by_month(grain),
        lambda: headline.credit_note_rate(raw),
        lambda: headline.top_lines(sales),
        lambda: headline.invoices_with_customer_profile(grain),
        lambda: headline.top_customers_per_country(grain),
    ]
    return [(folder, build()) for folder, build in zip(REPORT_FOLDERS, builders)]


def write_all_reports(
    spark: SparkSession, raw: DataFrame, root: str, skip_committed: bool = False
) -> DataFrame:
    """Type and clean `raw` once, write the thirteen reports under `root`.

    The typed lines and their invoice-grain rollup are each materialised once
    with a reliable checkpoint; the reports read those, never the landed text.
    When every report is kept, neither is computed.
    Returns one row per report with its folder name and the number of data
    rows written (read back from the report). With `skip_committed`, reports
    whose folder already holds a committed write are kept as they are.
    """
    root = root.rstrip("/")
    due = {f for f in REPORT_FOLDERS if not (skip_committed and fs.is_committed(spark, f"{root}/{f}"))}
    if due:
        _write_due(spark, raw, root, due)
    results = [(f, spark.read.options(**REPORT_OPTIONS).csv(f"{root}/{f}").count()) for f in REPORT_FOLDERS]
    return spark.createDataFrame(results, "report string, rows bigint")


def _write_due(spark: SparkSession, raw: DataFrame, root: str, due: set[str]) -> None:
    """Write the reports named in `due`."""
    checkpoint_root(spark)
    typed = conform_lines(raw).checkpoint(eager=True)
    sales = clean_sales(typed)
    rollup = sales_rollup(sales).checkpoint(eager=True)
    for folder, report in business_reports(typed, sales, rollup):
        if folder in due:
            write_report(report, root, folder)


def retail_etl_run(spark: SparkSession, archive_table: DataFrame, work: str) -> DataFrame:
    """Zipped workbooks to the thirteen reports, resumable stage by stage.

    Stages under `work`: ``staged`` (extracted rows, and the archives without a
    workbook as rejected ones), ``audit`` (raw, kept and dropped counts) and
    ``reports``. A stage whose output is committed is not run again, so every
    archive is opened once.
    """
    staged = stage_table(spark, archives.expand_archives(spark, archive_table), f"{work}/staged")
    raw = archives.workbook_rows(staged).select(
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "invoice_date",
        "unit_price",
        "customer_id",
        "country",
        F.col("archive_path").alias("source_file"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
    )
    audit_path = f"{work}/audit"
    if not fs.is_committed(spark, audit_path):
        cleaning_audit(raw).write.mode("overwrite").parquet(audit_path)
    return write_all_reports(spark, raw, f"{work}/reports", skip_committed=True)
