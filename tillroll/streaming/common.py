"""Shared pieces of the streaming jobs: sources, clocks, lateness and the update log.

Landed lines are read as a file stream in arrival order and typed with the
same expressions as the batch jobs. Windowed jobs run a watermarked streaming
aggregation in update mode; every micro-batch's updated rows are written by
``foreachBatch`` into ``<sink>/batch_id=<n>`` with dynamic partition
overwrite, so a micro-batch replayed after a restart rewrites exactly its own
rows and the final state is, per key, the row of the highest batch. Progress
and aggregation state live in the query's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import fs
from tillroll.functions.clock import wall_clock_micros
from tillroll.operators.conform import clean_sales, conform_lines
from tillroll.schema import RAW_SCHEMA

# A sale counts in the windowed jobs when it lands at most this long after its invoice time.
ALLOWED_LATENESS = "2 days"


def _epoch() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ, built from text so no zone is involved."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def stream_files(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing at `path` as a stream with a declared schema.

    `path` is a folder that files land in, or a single file, which is then
    watched inside its folder by name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not fs.is_dir(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)


def read_landed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed lines at `path` as a stream with the declared all-text schema."""
    return stream_files(spark, path, RAW_SCHEMA, files_per_batch)


def as_instant(ntz: Column | str) -> Column:
    """A wall-clock TIMESTAMP_NTZ as the TIMESTAMP instant with the same UTC reading.

    Watermarks need instants; converting through UTC keeps hours and days
    aligned with the written wall-clock time whatever the session time zone.
    """
    c = F.col(ntz) if isinstance(ntz, str) else ntz
    return F.timestamp_micros(wall_clock_micros(c))


def as_wall_clock(instant: Column | str) -> Column:
    """The inverse of ``as_instant``: the UTC reading of an instant as TIMESTAMP_NTZ."""
    c = F.col(instant) if isinstance(instant, str) else instant
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch())


def counted_sales(raw: DataFrame) -> DataFrame:
    """Sales with an invoice time that landed at most two days after it.

    ``watermark_time`` is the earlier of the invoice time and the landing
    time (as instants). The watermark follows it: lines arrive in landing
    order, so it never passes a counted line's own time, even for a line
    stamped with an invoice time later than its landing.
    """
    sales = clean_sales(conform_lines(raw))
    on_time = F.col("received_at") <= F.col("invoice_ts") + F.expr(f"INTERVAL {ALLOWED_LATENESS}")
    return sales.where(F.col("invoice_ts").isNotNull() & on_time).withColumn(
        "watermark_time", F.least(as_instant("invoice_ts"), as_instant("received_at"))
    )


def batch_log_writer(path: str):
    """A ``foreachBatch`` function writing each micro-batch under its own batch_id partition."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row written by the highest micro-batch."""
    newest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return log.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1).drop("_r", "batch_id")


def run_to_end(query) -> None:
    """Wait for an available-now query to drain its source, surfacing any failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """The update log at `path`, or an empty one when no micro-batch has written yet."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if fs.exists(spark, path):
        return spark.read.schema(full).parquet(path)
    return spark.createDataFrame([], full)
