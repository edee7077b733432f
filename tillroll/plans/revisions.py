"""What deliveries changed after the fact: revised revenue, and lines added or withdrawn."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money_sum
from tillroll.operators.conform import TYPED_AND_SALES_SQL as _S
from tillroll.operators.conform import sales_from_raw
from tillroll.schema import BUSINESS_COLUMNS


def delivery_times(raw: DataFrame) -> DataFrame:
    """Every (source_file, received_at), with the time of the file's next delivery and whether it is the first."""
    in_order = Window.partitionBy("source_file").orderBy("received_at")
    return raw.select("source_file", "received_at").distinct().select(
        "source_file",
        "received_at",
        F.lead("received_at").over(in_order).alias("replaced_at"),
        F.lag("received_at").over(in_order).isNull().alias("is_first"),
    )


def month_start(ts) -> F.Column:
    """The first day of a time's calendar month."""
    return F.trunc(F.to_date(ts), "month")


def revenue_revisions(raw: DataFrame) -> DataFrame:
    """Revenue of each sales month as the books stood at the end of each month with deliveries.

    The books of a month hold, of every file, the latest delivery received by
    its end. A delivery thus counts from the month it arrived until the month
    its successor did, and adds its revenue at the one and takes it back at the
    other; running sums of these changes give all books from one pass over the
    lines. `change` is the difference to the books before, null for the first
    that know the sales month.
    """
    per_delivery = (
        sales_from_raw(raw).where(F.col("invoice_ts").isNotNull())
        .groupBy("source_file", "received_at", month_start("invoice_ts").alias("sales_month"))
        .agg(money_sum("line_amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )
    deliveries = delivery_times(raw)
    spans = deliveries.select("source_file", "received_at", month_start("received_at").alias("since"), month_start("replaced_at").alias("until"))
    step = lambda month, sign: F.struct(month.alias("known_month"), (F.col("revenue") * sign).alias("revenue"), (F.col("lines") * sign).alias("lines"))
    changes = (
        per_delivery.join(spans.where("until IS NULL OR until > since"), ["source_file", "received_at"])
        .select("sales_month", F.inline(F.array(step(F.col("since"), 1), step(F.col("until"), -1))))
        .where("known_month IS NOT NULL")
        .groupBy("sales_month", "known_month").agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))
    )
    # A month without changes still has books; months of arrival are few, whatever the number of lines.
    months = deliveries.agg(F.collect_set(month_start("received_at"))).scalar()
    unchanged = changes.select("sales_month").distinct().select("sales_month", F.explode(months).alias("known_month"))
    so_far = Window.partitionBy("sales_month").orderBy("known_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    books = (
        unchanged.join(changes, ["sales_month", "known_month"], "left")
        .select("sales_month", "known_month", F.sum("revenue").over(so_far).alias("revenue"), F.sum("lines").over(so_far).alias("lines"))
        .where("lines > 0")
    )
    before = F.lag("revenue").over(Window.partitionBy("sales_month").orderBy("known_month"))
    return books.select(
        "sales_month", "known_month", F.col("revenue").cast("decimal(38,2)"), (F.col("revenue") - before).cast("decimal(38,2)").alias("change")
    )


def redelivery_changes(raw: DataFrame) -> DataFrame:
    """Lines that a repeated delivery of a file holds more or fewer copies of than the delivery before.

    Each line counts for its own delivery and against the next one of its file,
    so the difference of two deliveries is a sum by line and no delivery is
    joined with another. Nulls are equal to nulls.
    """
    repeated = delivery_times(raw).where("replaced_at IS NOT NULL OR NOT is_first")
    lines = raw.join(repeated, ["source_file", "received_at"])
    step = lambda at, copies, wanted: F.when(wanted, F.struct(at.alias("received_at"), F.lit(copies).alias("copies")))
    steps = F.array(
        step(F.col("received_at"), 1, ~F.col("is_first")), step(F.col("replaced_at"), -1, F.col("replaced_at").isNotNull())
    )
    return (
        lines.select("source_file", *BUSINESS_COLUMNS, F.explode(steps).alias("step")).where("step IS NOT NULL")
        .groupBy("source_file", F.col("step.received_at").alias("received_at"), *BUSINESS_COLUMNS)
        .agg(F.sum("step.copies").alias("more"))
        .where("more <> 0")
        .select(
            "source_file", "received_at", *BUSINESS_COLUMNS,
            F.when(F.col("more") > 0, "added").otherwise("withdrawn").alias("change"),
            F.abs("more").cast("long").alias("copies"),
        )
    )


REVENUE_REVISIONS_SQL = _S + """
, months AS (SELECT DISTINCT date_trunc('month', received_at)::DATE AS known_month FROM typed),
latest AS (SELECT known_month, source_file, max(received_at) AS received_at
           FROM typed JOIN months ON received_at < known_month + INTERVAL 1 MONTH GROUP BY 1, 2),
books AS (SELECT date_trunc('month', invoice_ts)::DATE AS sales_month, known_month,
                 CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue
          FROM sales JOIN latest USING (source_file, received_at) WHERE invoice_ts IS NOT NULL GROUP BY 1, 2)
SELECT sales_month, known_month, revenue,
       revenue - lag(revenue) OVER (PARTITION BY sales_month ORDER BY known_month) AS change
FROM books
"""

_LINE = ", ".join(BUSINESS_COLUMNS)
REDELIVERY_CHANGES_SQL = f"""
WITH d AS (SELECT source_file, received_at, lag(received_at) OVER (PARTITION BY source_file ORDER BY received_at) AS before
           FROM (SELECT DISTINCT source_file, received_at FROM invoice_lines)),
both_sides AS (
  SELECT source_file, d.received_at, {_LINE}, 1 AS n FROM invoice_lines l JOIN d USING (source_file, received_at) WHERE before IS NOT NULL
  UNION ALL
  SELECT source_file, d.received_at, {_LINE}, -1 AS n FROM invoice_lines l JOIN d USING (source_file) WHERE l.received_at = before)
SELECT source_file, CAST(received_at AS TIMESTAMP) AS received_at, {_LINE},
       CASE WHEN sum(n) > 0 THEN 'added' ELSE 'withdrawn' END AS change, CAST(abs(sum(n)) AS BIGINT) AS copies
FROM both_sides GROUP BY ALL HAVING sum(n) <> 0
"""
