"""One sales history from everything that reports sales: landed lines, exports and workbooks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.conform import clean_sales, conform_lines
from tillroll.operators.deliveries import latest_deliveries
from tillroll.plans.quality import canonical_customer_id
from tillroll.sources import archives, export_csv
from tillroll.sources.landed import store_table

HISTORY_COLUMNS = (
    "source", "origin", "invoice_no", "stock_code", "description", "quantity", "invoice_ts", "unit_price", "customer_id", "country",
    "line_amount", "invoice_month",
)


@dataclass(frozen=True)
class SalesHistory:
    """The stored tables of a history.

    `lines` has the sales, `counts` the lines read, kept and dropped per source,
    and `refused` the files that gave no lines, with the reason.
    """

    lines: DataFrame
    counts: DataFrame
    refused: DataFrame


def _from_files(lines: DataFrame, path: str) -> DataFrame:
    return lines.withColumnRenamed(path, "source_file").withColumn("received_at", F.lit(None).cast("timestamp_ntz"))


def _cleaned(lines: DataFrame, source: str) -> DataFrame:
    """Typed lines with each account under its canonical number, as far as they are sales."""
    typed = conform_lines(lines).withColumn("customer_id", canonical_customer_id())
    return clean_sales(typed).select(F.lit(source).alias("source"), F.col("source_file").alias("origin"), *HISTORY_COLUMNS[2:])


def consolidate(
    spark: SparkSession, landed: DataFrame, club: DataFrame, export_files: DataFrame, retail_archives: DataFrame, root: str
) -> SalesHistory:
    """Write the history of all four sources under `root`, replacing an earlier one.

    Of landed and club lines only each file's latest delivery counts; the
    others are dropped like lines that are no sales. Files are parsed once. The
    counts come from the stored tables, so a task that ran twice counts once.
    """
    exported = export_csv.store_export_files(spark, export_files, f"{root}/exports")
    unpacked = archives.store_archives(spark, retail_archives, f"{root}/archives")
    read = {
        "landed": landed,
        "club": club,
        "export": _from_files(export_csv.export_lines(exported), "file_path"),
        "archive": _from_files(archives.workbook_rows(unpacked), "archive_path"),
    }
    history = None
    for source, lines in read.items():
        part = _cleaned(latest_deliveries(lines) if source in ("landed", "club") else lines, source)
        history = part if history is None else history.unionByName(part)
    stored = store_table(history, f"{root}/lines")

    kept = {r["source"]: r["count"] for r in stored.groupBy("source").count().collect()}
    counts = [(source, n := lines.count(), kept.get(source, 0), n - kept.get(source, 0)) for source, lines in read.items()]
    refused = export_csv.export_rejects(exported).select(
        F.lit("export").alias("source"), F.col("file_path").alias("origin"), F.concat(F.lit("no column "), "missing_columns").alias("reason")
    ).unionByName(
        archives.archive_rejects(unpacked).select(F.lit("archive").alias("source"), F.col("archive_path").alias("origin"), F.lit("no workbook").alias("reason"))
    )
    schema = "source string, lines_read bigint, lines_kept bigint, lines_dropped bigint"
    return SalesHistory(
        stored, store_table(spark.createDataFrame(counts, schema).coalesce(1), f"{root}/counts"), store_table(refused, f"{root}/refused")
    )
