"""Sales figures that stay right while corrected deliveries stream in.

A file delivered again replaces all lines of its earlier delivery, at any later
time. Each micro-batch therefore works out the changes it makes: its own lines
where no newer delivery of their file is known, less the lines that they
replace. Four tables under one folder carry what later batches need, and every
one is written by micro-batch, so a batch run again after a stop writes the
same rows again and reads only what came before it:

- ``files``: the latest delivery of each file the batch brought;
- ``sales``: the lines counted, summed by delivery and all dimensions, to be
  taken back once their delivery is replaced;
- ``invoices``: the changes per member and invoice, so that an invoice counts
  once however many batches, files or corrections it is spread over;
- ``figures``: the full figures as they stand after the batch; a member whose
  sales were all taken back stays with 0 lines.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import fs
from tillroll.functions import money_sum
from tillroll.operators.conform import TYPED_AND_SALES_SQL as _S
from tillroll.operators.conform import sales_from_raw
from tillroll.operators.deliveries import latest_arrivals
from tillroll.schema import TOTAL_TYPE
from tillroll.streaming.common import batch_log_writer, read_landed_stream, read_log, run_to_end

DIMENSIONS = {"month": "sales_month", "country": "country", "customer": "customer_id", "product": "stock_code"}

_MEASURES = {"revenue": TOTAL_TYPE, "units": T.LongType(), "lines": T.LongType()}
_TEXT, _TIME = T.StringType(), T.TimestampNTZType()


def _schema(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


_FILES = _schema(source_file=_TEXT, latest=_TIME, before=_TIME)
_DELIVERED = {"source_file": _TEXT, "received_at": _TIME, **dict.fromkeys(DIMENSIONS.values(), _TEXT), "invoice_no": _TEXT}
_SALES = _schema(**_DELIVERED, **_MEASURES)
_INVOICES = _schema(dimension=_TEXT, member=_TEXT, invoice_no=_TEXT, **_MEASURES)
_FIGURES = _schema(dimension=_TEXT, member=_TEXT, **_MEASURES, invoices=T.LongType())


def _summed(*more) -> list:
    return [money_sum("revenue").alias("revenue"), F.sum("units").alias("units"), F.sum("lines").alias("lines"), *more]


def _arrivals(batch: DataFrame, known: DataFrame) -> DataFrame:
    """Each file of the batch with its latest delivery by now and the one that was the latest before."""
    before = known.groupBy("source_file").agg(F.max("latest").alias("before"))
    return latest_arrivals(batch).join(before, "source_file", "left").select(
        "source_file", F.greatest("received_at", "before").cast("timestamp_ntz").alias("latest"), "before"
    )


def _taken_back(files: DataFrame, known: DataFrame, sales: DataFrame) -> DataFrame:
    """What earlier batches counted of the deliveries that this batch replaces, with its sign turned."""
    replaced = files.where(F.col("before") < F.col("latest")).select("source_file", F.col("before").alias("latest"))
    # One number per micro-batch at most; only their partitions are read.
    places = [r.batch_id for r in known.join(replaced, ["source_file", "latest"], "left_semi").select("batch_id").distinct().collect()]
    old = sales.where(F.col("batch_id").isin(places)).join(
        replaced.withColumnRenamed("latest", "received_at"), ["source_file", "received_at"], "left_semi"
    )
    return old.select(*[(-F.col(c)).alias(c) if c in _MEASURES else F.col(c) for c in _SALES.names])


def _by_member(changes: DataFrame) -> DataFrame:
    """Changes per dimension, member and invoice, in order of invoices.

    They are dealt out by invoice before every sale becomes a row per dimension.
    """
    members = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("member")) for d, c in DIMENSIONS.items()])
    members_changed = changes.repartitionByRange("invoice_no").select("invoice_no", *_MEASURES, F.inline(members))
    return members_changed.groupBy("dimension", "member", "invoice_no").agg(*_summed()).sortWithinPartitions("invoice_no")


def _same_invoices(changes: DataFrame, earlier: DataFrame, ranges: list) -> DataFrame:
    """Earlier rows of the invoices in `changes`.

    Invoice numbers run on with time, so those of one month lie close together.
    The log is sorted by them: files outside the months' ranges are skipped.
    """
    near = reduce(or_, [F.col("invoice_no").between(r.first, r.last) for r in ranges], F.lit(False))
    return earlier.where(near).join(changes.select("invoice_no").distinct(), "invoice_no", "left_semi")


def _figure_changes(changes: DataFrame, earlier: DataFrame) -> DataFrame:
    """Changes per member, an invoice counting from its first line until its last one is taken back."""
    key = ("dimension", "member", "invoice_no")
    held = earlier.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(F.sum("lines").alias("held"))
    if earlier.isEmpty():  # mostly, as a delivery brings new invoices
        per_invoice = changes.withColumn("held", F.lit(0))
    else:
        per_invoice = changes.join(held, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]), "left")
    before = F.coalesce("held", F.lit(0))
    step = F.when(F.col("invoice_no").isNotNull(), (before + F.col("lines") > 0).cast("bigint") - (before > 0).cast("bigint"))
    return per_invoice.groupBy("dimension", "member").agg(*_summed(F.coalesce(F.sum(step), F.lit(0)).alias("invoices")))


def stream_corrected_figures(
    spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Revenue, units and invoices per month, country, customer and product of each file's latest delivery.

    Lines may come late, in any order and with a delivery split over batches.
    Returns the stored figures once all that landed has been read.
    """
    files_log, sales_log, invoices_log, figures_log = (f"{root.rstrip('/')}/{t}" for t in ("files", "sales", "invoices", "figures"))
    snapshots: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = lambda path, schema: read_log(session, path, schema).where(F.col("batch_id") < batch_id)
        written = lambda path, schema: read_log(session, path, schema).where(F.col("batch_id") == batch_id).drop("batch_id")

        known = earlier(files_log, _FILES)
        batch_log_writer(files_log)(_arrivals(batch, known), batch_id)
        files = written(files_log, _FILES)

        current = sales_from_raw(batch).join(files.select("source_file", F.col("latest").alias("received_at")), ["source_file", "received_at"], "left_semi")
        counted = current.select(
            "*", F.date_format("invoice_ts", "yyyy-MM").alias("sales_month"), F.col("line_amount").alias("revenue"),
            F.col("quantity").alias("units"), F.lit(1).alias("lines"),
        ).repartition("source_file", "received_at", "invoice_no").groupBy(*_DELIVERED).agg(*_summed())
        batch_log_writer(sales_log)(counted, batch_id)

        changed = written(sales_log, _SALES).unionByName(_taken_back(files, known, earlier(sales_log, _SALES)))
        batch_log_writer(invoices_log)(_by_member(changed), batch_id)
        changes = written(invoices_log, _INVOICES)
        months = changes.where("dimension = 'month' AND invoice_no IS NOT NULL").groupBy("member")
        ranges = months.agg(F.min("invoice_no").alias("first"), F.max("invoice_no").alias("last")).collect()
        same = _same_invoices(changes, earlier(invoices_log, _INVOICES), ranges)

        figures = earlier(figures_log, _FIGURES)
        last = figures.where(F.col("batch_id") == figures.agg(F.max("batch_id")).scalar()).drop("batch_id")
        now = last.unionByName(_figure_changes(changes, same)).groupBy("dimension", "member").agg(*_summed(F.sum("invoices").alias("invoices")))
        batch_log_writer(figures_log)(now, batch_id)
        # The figures before these are needed should this batch run again; older ones of this run are not.
        snapshots.append(batch_id)
        for old in snapshots[:-2]:
            fs.remove_own(session, f"{figures_log}/batch_id={old}")
        del snapshots[:-2]

    query = read_landed_stream(spark, source, files_per_batch).writeStream.foreachBatch(write)
    run_to_end(query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return read_figures(spark, root)


def read_figures(spark: SparkSession, root: str) -> DataFrame:
    """The stored figures as they stand after the last finished micro-batch."""
    figures = read_log(spark, f"{root.rstrip('/')}/figures", _FIGURES)
    latest = figures.agg(F.max("batch_id")).scalar()
    return figures.where((F.col("batch_id") == latest) & (F.col("lines") > 0)).select("dimension", "member", "revenue", "units", "invoices")


CORRECTED_FIGURES_SQL = _S + """
, kept AS (SELECT * FROM sales s WHERE received_at = (SELECT max(received_at) FROM typed t WHERE t.source_file = s.source_file)),
m AS (SELECT 'month' AS dimension, strftime(invoice_ts, '%Y-%m') AS member, * FROM kept
      UNION ALL SELECT 'country', country, * FROM kept
      UNION ALL SELECT 'customer', customer_id, * FROM kept
      UNION ALL SELECT 'product', stock_code, * FROM kept)
SELECT dimension, member, CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT invoice_no) AS invoices
FROM m GROUP BY 1, 2
"""
