"""Delivery files: audit re-deliveries and merge them so each file keeps its latest delivery.

A delivery is the set of lines that landed with one (source_file,
received_at). A file delivered again replaces all lines of its earlier
deliveries. The merged table is a Parquet table partitioned by the day on which
a file first arrived and the merge that brought it. New files therefore only
add partitions, and a re-delivered file rewrites the one it stands in.

A merge first reduces what came in to the latest delivery of each file and
writes the changed partitions aside. That copy is the merge's log: it is
complete before the table is touched, and a note beside it says when the table
has taken it over. When a merge stops halfway, the next one starts by taking
over the copies without a note, so no line is lost; a copy that was only partly
removed has its note and is left alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import fs
from tillroll.schema import RAW_COLUMNS, RAW_SCHEMA

DELIVERY_KEY = ("source_file", "received_at")
_TABLE_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("arrival", T.StringType())])
_TAKEN_OVER = ".taken-over"


def file_delivery_audit(raw: DataFrame) -> DataFrame:
    """Per source_file: deliveries, first and latest arrival, and their line counts."""
    per_delivery = raw.groupBy(*DELIVERY_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_delivery.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min_by("n", "received_at").alias("first_rows"),
        F.max_by("n", "received_at").alias("last_rows"),
        F.sum("n").alias("total_rows"),
    )


def latest_arrivals(lines: DataFrame) -> DataFrame:
    """(source_file, received_at) of each file's latest delivery."""
    return lines.groupBy("source_file").agg(F.max("received_at").alias("received_at"))


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Only the lines of each source_file's latest delivery, repeats kept.

    The latest arrival per file is a small aggregate; lines are kept by a
    semi join on (source_file, received_at), which adaptive execution splits
    when one file is very large.
    """
    return lines.join(latest_arrivals(lines), list(DELIVERY_KEY), "left_semi").select(*lines.columns)


def merge_deliveries(spark: SparkSession, incoming: DataFrame, table_path: str) -> DataFrame:
    """Merge incoming landed lines into the table at `table_path`; return the merged lines.

    Deliveries may come in any order or grouping, but each one whole. Merging
    what the table already holds writes nothing to it. One merge may run at a
    time.
    """
    log = f"{table_path.rstrip('/')}-merges"
    logged = fs.children(spark, log)
    for left in logged:
        if f"{left}{_TAKEN_OVER}" not in logged and fs.is_committed(spark, left):
            _take_over(spark, left, table_path)
            fs.write_text(spark, f"{left}{_TAKEN_OVER}", "")

    merge = uuid.uuid4().hex
    own_place = F.concat_ws("-", F.col("received_at").cast("date"), F.lit(merge[:12]))
    fresh = latest_deliveries(incoming.select(*RAW_COLUMNS))
    if fs.exists(spark, table_path):
        table = spark.read.schema(_TABLE_SCHEMA).parquet(table_path)
        held = table.groupBy("source_file").agg(F.max("received_at").alias("held_at"), F.max("arrival").alias("held_in"))
        files = latest_arrivals(incoming).join(held, "source_file", "left")
        newer = files.where(F.col("held_at").isNull() | (F.col("received_at") > F.col("held_at"))).select("source_file", "held_in")
        replaced = newer.where(F.col("held_in").isNotNull())
        places = replaced.select(F.col("held_in").alias("arrival")).distinct()
        kept = table.join(places, "arrival", "left_semi").join(replaced, "source_file", "left_anti")
        fresh = fresh.join(newer, "source_file").select(*RAW_COLUMNS, F.coalesce("held_in", own_place).alias("arrival"))
        fresh = fresh.unionByName(kept.select(*fresh.columns))
    else:
        fresh = fresh.withColumn("arrival", own_place)

    changed = f"{log}/{merge}"
    fresh.write.parquet(changed)
    _take_over(spark, changed, table_path)
    fs.write_text(spark, f"{changed}{_TAKEN_OVER}", "")
    fs.remove_own(spark, changed)
    fs.remove_own(spark, f"{changed}{_TAKEN_OVER}")
    return read_merged(spark, table_path)


def _take_over(spark: SparkSession, changed: str, table_path: str) -> None:
    """Replace the partitions that `changed` holds; doing it twice gives the same table."""
    # Sorting by file and invoice spreads a very large file over several tasks.
    (
        spark.read.schema(_TABLE_SCHEMA).parquet(changed)
        .repartitionByRange("arrival", "source_file", "invoice_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("arrival")
        .parquet(table_path)
    )


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged landed lines: each file's latest delivery, in landed column order."""
    return spark.read.schema(_TABLE_SCHEMA).parquet(table_path).select(*RAW_COLUMNS)


# DuckDB statements of the delivery reports over the landed `invoice_lines` view.
FILE_DELIVERY_AUDIT_SQL = """
WITH d AS (SELECT source_file, CAST(received_at AS TIMESTAMP) AS received_at, count(*) AS n
           FROM invoice_lines GROUP BY 1, 2)
SELECT source_file, count(*) AS deliveries, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, arg_min(n, received_at) AS first_rows,
       arg_max(n, received_at) AS last_rows, sum(n) AS total_rows
FROM d GROUP BY source_file
"""

UPSERT_FILE_DELIVERIES_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       source_file, CAST(received_at AS TIMESTAMP) AS received_at
FROM invoice_lines l
WHERE received_at = (SELECT max(received_at) FROM invoice_lines m WHERE m.source_file = l.source_file)
"""
