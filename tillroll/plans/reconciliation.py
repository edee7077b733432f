"""Check the written business reports against each other before anybody uses them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import fs
from tillroll.functions import mean_rounded_money
from tillroll.plans.etl import REPORT_FOLDERS
from tillroll.sinks.reports import read_report

# The columns of each report, in report order.
REPORT_COLUMNS = dict(zip(REPORT_FOLDERS, (
    "invoices",
    "customers",
    "revenue",
    "stock_code, description, units",
    "customer_id, revenue, invoices",
    "country, revenue, customers, invoices",
    "avg_invoice_value",
    "min_lines, max_lines, avg_lines",
    "invoice_month, revenue, invoices",
    "raw_invoices, credit_notes, credit_note_pct",
    "invoice_no, description, quantity, unit_price, line_amount",
    "customer_id, invoice_no, country, invoice_total, customer_revenue, customer_invoices",
    "customer_id, country, revenue, country_rank, country_position",
)))
_MONEY = "decimal(38,2)"


class ReportsUnusable(ValueError):
    """Some reports are missing or cannot be read; `problems` says what is wrong with each."""

    def __init__(self, problems: dict[str, str]):
        super().__init__("; ".join(f"{folder}: {problem}" for folder, problem in problems.items()))
        self.problems = problems


def report_problems(spark: SparkSession, root: str) -> dict[str, str]:
    """What keeps each report under `root` from being used; empty when all thirteen can be read."""
    problems = {}
    for folder, columns in REPORT_COLUMNS.items():
        path = f"{root.rstrip('/')}/{folder}"
        if not fs.exists(spark, path):
            problems[folder] = "missing"
        elif not fs.is_committed(spark, path):
            problems[folder] = "its writing did not finish"
        elif not any(file.endswith(".csv") for file in fs.children(spark, path)):
            problems[folder] = "holds no CSV file"
        else:
            header = spark.read.text(path).first()
            if header is None or header.value != columns.replace(", ", ","):
                problems[folder] = f"its header is not {columns}"
    return problems


def reconcile_reports(spark: SparkSession, root: str) -> DataFrame:
    """Six figures that two reports under `root` both tell, side by side.

    Every value comes from the written files. Raises ``ReportsUnusable``, naming
    the reports, when some are missing or unreadable. A figure that is not a
    number reads as null and so disagrees with the other side.
    """
    if problems := report_problems(spark, root):
        raise ReportsUnusable(problems)
    invoices, customers, revenue, _, best, _, average, _, months, _, _, profile, _ = (
        read_report(spark, f"{root.rstrip('/')}/{folder}", columns.split(", ")) for folder, columns in REPORT_COLUMNS.items()
    )
    value = lambda report, column, kind=_MONEY: report.agg(F.max(F.col(column).try_cast(kind))).scalar()
    total = lambda column: F.sum(F.col(column).try_cast(_MONEY)).cast(_MONEY)
    in_profile = F.struct(
        total("invoice_total").alias("revenue"),
        (F.count_distinct("invoice_no") + F.coalesce(F.max(F.col("invoice_no").isNull().cast("int")), F.lit(0))).alias("invoices"),
        F.count_distinct("customer_id").alias("customers"),
    )
    # The ranking holds ten customers at most.
    known = profile.join(F.broadcast(best.select("customer_id")), "customer_id", "left_semi").select("customer_id", "customer_revenue").distinct()
    figures = spark.range(1).select(
        value(invoices, "invoices", "bigint").alias("invoices"), value(customers, "customers", "bigint").alias("customers"),
        value(revenue, "revenue").alias("revenue"), value(average, "avg_invoice_value").alias("average"),
        months.agg(total("revenue")).scalar().alias("month_revenue"), best.agg(total("revenue")).scalar().alias("best_revenue"),
        known.agg(total("customer_revenue")).scalar().alias("known_revenue"), profile.agg(in_profile).scalar().alias("profile"),
    )
    checks = {
        "month_revenue": ("month_revenue", "revenue"),
        "invoice_revenue": ("profile.revenue", "revenue"),
        "invoices": ("profile.invoices", "invoices"),
        "customers": ("profile.customers", "customers"),
        "average": (mean_rounded_money("revenue", "invoices"), "average"),
        "top_customers": ("best_revenue", "known_revenue"),
    }
    column = lambda c: (F.col(c) if isinstance(c, str) else c).cast(_MONEY)
    rows = [
        F.struct(F.lit(name).alias("check_name"), column(found).alias("found"), column(expected).alias("expected"))
        for name, (found, expected) in checks.items()
    ]
    return figures.select(F.inline(F.array(*rows))).withColumn("agrees", F.col("found").eqNullSafe(F.col("expected")))
