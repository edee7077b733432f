"""Streaming jobs over landed invoice lines and CSV export files.

Every job drains what has landed (``availableNow``), commits progress to its
checkpoint folder and can be stopped and started again at any point: file
sinks and the batch-partitioned update logs are exactly-once across restarts.
Each function returns the job's result table read back from its sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tillroll.functions import money_sum
from tillroll.functions.clock import micros_between
from tillroll.functions.parsing import parse_invoice_ts
from tillroll.operators.conform import clean_sales, conform_lines
from tillroll.operators.dealing import deal_out
from tillroll.operators.sessions import session_starts
from tillroll.schema import BUSINESS_COLUMNS, SALES_COLUMNS
from tillroll.sources.export_csv import parse_export_files
from tillroll.streaming.common import (
    ALLOWED_LATENESS,
    as_wall_clock,
    batch_log_writer,
    counted_sales,
    latest_per_key,
    read_landed_stream,
    read_log,
    run_to_end,
    stream_files,
)


# Purchases at most this many minutes apart belong to one shopping session.
SESSION_GAP_MINUTES = 30


def _start(writer, checkpoint: str):
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stream_append_lines(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Type and clean landed lines as they arrive and append them once to the sales table."""
    sales = clean_sales(conform_lines(read_landed_stream(spark, source)))
    run_to_end(_start(sales.writeStream.format("parquet").option("path", sink), checkpoint))
    return spark.read.schema(sales.schema).parquet(sink).select(*SALES_COLUMNS)


def stream_late_lines(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Side table of lines landing more than two days after their invoice time."""
    raw = read_landed_stream(spark, source)
    typed = raw.withColumn("invoice_ts", parse_invoice_ts("invoice_date"))
    late = typed.where(
        F.col("invoice_ts").isNotNull()
        & (F.col("received_at") > F.col("invoice_ts") + F.expr(f"INTERVAL {ALLOWED_LATENESS}"))
    ).select(
        *BUSINESS_COLUMNS,
        "source_file",
        "received_at",
        "invoice_ts",
        (micros_between("invoice_ts", "received_at") / F.lit(3_600_000_000.0)).alias(
            "lateness_hours"
        ),
    )
    run_to_end(_start(late.writeStream.format("parquet").option("path", sink), checkpoint))
    return spark.read.schema(late.schema).parquet(sink)


def _windowed(spark, source, log, checkpoint, starts: Column, size: str, keys: list[str]) -> DataFrame:
    """Partial revenue and lines per (window_start, *keys) of an invoice-time window.

    `starts` gives the window starts (an array, several for sliding windows)
    of a line's invoice time. The streaming aggregation also groups by the day
    of ``watermark_time``, which lets Spark evict a group two days after that
    day closes; the day is summed away when the log is read.
    """
    sales = counted_sales(read_landed_stream(spark, source)).withWatermark(
        "watermark_time", ALLOWED_LATENESS
    )
    keyed = sales.select("*", F.explode(starts).alias("window_start"))
    agg = keyed.groupBy(F.window("watermark_time", "1 day").alias("held"), "window_start", *keys).agg(
        *_partials()
    )
    out = agg.select(as_wall_clock("held.start").alias("held_day"), "window_start", *keys, "revenue", "lines")
    writer = out.writeStream.outputMode("update").foreachBatch(batch_log_writer(log))
    run_to_end(_start(writer, checkpoint))
    latest = latest_per_key(read_log(spark, log, out.schema), ["held_day", "window_start", *keys])
    return latest.groupBy("window_start", *keys).agg(
        F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines")
    ).withColumn("window_end", F.col("window_start") + F.expr(f"INTERVAL {size}"))


def _partials() -> list:
    return [F.sum("line_amount").alias("revenue"), F.count(F.lit(1)).alias("lines")]


def _day_start(ts: str) -> Column:
    """Midnight of a wall-clock time's date, computed without any time zone."""
    return F.to_date(ts).cast("timestamp_ntz")


def _hour_start(ts: str) -> Column:
    """The start of a wall-clock time's hour, computed without any time zone."""
    return F.timestamp_add("HOUR", F.hour(ts), _day_start(ts))


def stream_hourly_revenue(spark: SparkSession, source: str, log: str, checkpoint: str) -> DataFrame:
    """Revenue, lines and distinct invoices per invoice-time hour, two days' lateness allowed.

    The stream keeps one partial per (hour, invoice) and evicts it two days
    after its day closes; distinct invoices are counted when the log is read.
    """
    starts = F.array(_hour_start("invoice_ts"))
    parts = _windowed(spark, source, log, checkpoint, starts, "1 hour", ["invoice_no"])
    return parts.groupBy("window_start", "window_end").agg(
        money_sum("revenue").alias("revenue"),
        F.sum("lines").alias("lines"),
        F.count("invoice_no").alias("invoices"),
    )


def stream_daily_country_revenue(spark: SparkSession, source: str, log: str, checkpoint: str) -> DataFrame:
    """Revenue, lines and distinct customers per country and invoice-time day."""
    starts = F.array(_day_start("invoice_ts"))
    parts = _windowed(spark, source, log, checkpoint, starts, "1 day", ["country", "customer_id"])
    return parts.groupBy("country", "window_start", "window_end").agg(
        money_sum("revenue").alias("revenue"),
        F.sum("lines").alias("lines"),
        F.count("customer_id").alias("customers"),
    ).select("country", "window_start", "window_end", "revenue", "lines", "customers")


def stream_sliding_revenue(spark: SparkSession, source: str, log: str, checkpoint: str) -> DataFrame:
    """Revenue and lines in 24-hour windows starting every six hours (00, 06, 12, 18)."""
    last = F.timestamp_add("HOUR", -(F.hour("invoice_ts") % 6), _hour_start("invoice_ts"))
    starts = F.array(*[F.timestamp_add("HOUR", F.lit(-h), last) for h in (18, 12, 6, 0)])
    parts = _windowed(spark, source, log, checkpoint, starts, "24 hours", [])
    return parts.select(
        "window_start", "window_end", F.col("revenue").cast("decimal(38,2)").alias("revenue"), "lines"
    )


def stream_customer_sessions(spark: SparkSession, source: str, log: str, checkpoint: str) -> DataFrame:
    """Shopping sessions per customer: purchases at most thirty minutes apart.

    A late purchase can join or bridge sessions that were already seen, so the
    stream keeps per-batch partials at (customer, time, invoice) grain in its
    log and sessions are cut from the merged partials when the log is read,
    day by day so that a very active account is spread over many tasks.
    """
    sales = counted_sales(read_landed_stream(spark, source))

    def write(batch: DataFrame, batch_id: int) -> None:
        partials = batch.groupBy("customer_id", "invoice_ts", "invoice_no").agg(*_partials())
        batch_log_writer(log)(partials, batch_id)

    run_to_end(_start(sales.writeStream.foreachBatch(write), checkpoint))
    grain = sales.groupBy("customer_id", "invoice_ts", "invoice_no").agg(*_partials())
    merged = (
        read_log(spark, log, grain.schema)
        .groupBy("customer_id", "invoice_ts", "invoice_no")
        .agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))
    )
    starts = session_starts(merged, "customer_id", "invoice_ts", SESSION_GAP_MINUTES)
    tagged = merged.join(starts, ["customer_id", "invoice_ts"])
    return tagged.groupBy("customer_id", "session_start").agg(
        (F.max("invoice_ts") + F.expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")).alias("session_end"),
        F.sum("lines").alias("lines"),
        F.count_distinct("invoice_no").alias("invoices"),
        money_sum("revenue").alias("revenue"),
    )


_LINE_KEY = [*BUSINESS_COLUMNS, "source_file"]


def stream_dedup_lines(spark: SparkSession, source: str, log: str, checkpoint: str) -> DataFrame:
    """One row per distinct landed line (business columns and file), with its first arrival.

    The output table is the only memory: each micro-batch is reduced to its own
    distinct lines, those that earlier batches wrote are dropped by a join on
    the line's digest, and the rest is appended. A line repeated any time later
    is recognised without streaming state, and a batch replayed after a restart
    looks only at the batches before it, so it writes the same rows again.
    """
    raw = read_landed_stream(spark, source)
    # Null fields are left out of the JSON text, so they differ from empty ones.
    digest = F.unhex(F.md5(F.to_json(F.struct(*_LINE_KEY)))).alias("line_digest")
    schema = StructType([*raw.schema.fields, StructField("line_digest", BinaryType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        # Nearly all lines differ, so they are dealt out before they are compared: a task holds its share and not all it read.
        dealt = deal_out(batch, "source_file", "invoice_no")
        first = dealt.groupBy(*_LINE_KEY).agg(F.min("received_at").alias("received_at")).select("*", digest)
        written = read_log(batch.sparkSession, log, schema).where(F.col("batch_id") < batch_id)
        batch_log_writer(log)(first.join(written.select("line_digest"), "line_digest", "left_anti"), batch_id)

    run_to_end(_start(raw.writeStream.foreachBatch(write), checkpoint))
    return read_log(spark, log, schema).select(*_LINE_KEY, "received_at")


_EXPORT_SCHEMA = "file_path string, exported_at timestamp_ntz, csv_text string"


def stream_ingest_export_files(
    spark: SparkSession, source: str, lines_table: str, quarantine: str, checkpoint: str
) -> DataFrame:
    """Parse export files as they arrive and append their lines to the staged table.

    Files missing a required column go to the quarantine table with the names
    they lack. Each micro-batch writes its own batch partition in both tables,
    so a replay after a restart never loads a file twice.
    """
    files = stream_files(spark, source, _EXPORT_SCHEMA)
    parsed = parse_export_files(files)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good = batch.where(F.col("missing_columns").isNull()).drop("missing_columns")
            bad = batch.where(F.col("missing_columns").isNotNull()).select("file_path", "missing_columns")
            batch_log_writer(lines_table)(good, batch_id)
            batch_log_writer(quarantine)(bad, batch_id)
        finally:
            batch.unpersist()

    run_to_end(_start(parsed.writeStream.foreachBatch(write), checkpoint))
    lines_schema = parsed.drop("missing_columns").schema
    return read_log(spark, lines_table, lines_schema).drop("batch_id")
