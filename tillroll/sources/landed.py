"""Readers for the landed tables of a tables folder.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``:
``invoice_lines`` (landed lines, all business values as text),
``export_files`` (one row per CSV export file) and ``retail_archives`` (one
row per zipped workbook delivery). Readers select only the columns a job
uses, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import RAW_COLUMNS


def table_path(tables_dir: str, table: str) -> str:
    """Location of `table` inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def spread_files(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Deal a table of whole files out over tasks before per-file parsing.

    Each row of the export and archive tables is a whole file that a Python
    task parses, and a scan packs many of them into one split. They are dealt
    round-robin over at least as many tasks as there are cores.
    """
    return df.repartition(max(spark.sparkContext.defaultParallelism, df.rdd.getNumPartitions()))


def store_table(made: DataFrame, path: str) -> DataFrame:
    """Store a result at `path`, replacing it, and read it back.

    Rows and rejects come from the same parse: whoever needs either, or both,
    filters the stored table instead of parsing the files again.
    """
    made.write.mode("overwrite").parquet(path)
    return made.sparkSession.read.schema(made.schema).parquet(path)


def read_invoice_lines(spark: SparkSession, tables_dir: str, table: str = "invoice_lines") -> DataFrame:
    """Landed invoice lines: eight text columns, source_file and received_at.

    `club_lines`, the lines of the members' shop, have the same columns.
    """
    df = spark.read.parquet(table_path(tables_dir, table))
    return df.select(
        *[c for c in RAW_COLUMNS if c != "received_at"],
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
    )


def read_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV export files: file_path, exported_at and the whole csv_text."""
    df = spark.read.parquet(table_path(tables_dir, "export_files"))
    return df.select(
        "file_path", F.col("exported_at").cast("timestamp_ntz").alias("exported_at"), "csv_text"
    )


def read_retail_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zipped workbook deliveries as a binary-file listing: path, time, size, content."""
    df = spark.read.parquet(table_path(tables_dir, "retail_archives"))
    return df.select(
        "archive_path",
        F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
        "size_bytes",
        "content",
    )
