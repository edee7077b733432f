"""Training rows for customer models: what was known at each month's end, and what came after.

The books of a month hold, of every file, the latest delivery received by its
end. A sale is thus in the books from one month on, until a corrected delivery
replaces it. Instead of building every month's books, each fact about a
customer is written as the change it makes in the month where it starts or
stops to hold, and running sums give all months from one pass over the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.operators.conform import TYPED_AND_SALES_SQL as _S
from tillroll.operators.conform import sales_from_raw
from tillroll.operators.dealing import deal_out
from tillroll.plans.revisions import delivery_times, month_start

TARGET_DAYS = 90  # how far after a month's end the spend to predict reaches

_CHANGES = {
    "revenue": "decimal(38,2)", "lines": "bigint", "invoices": "bigint", "products": "bigint",
    "latest_day": "date", "latest_day_while": "date", "next_revenue": "decimal(38,2)", "wanted": "boolean",
}


def _changes(rows: DataFrame, month: F.Column | str, **values: F.Column) -> DataFrame:
    """Rows of (customer_id, known_month) and every kind of change, null where not given."""
    month = F.col(month) if isinstance(month, str) else month
    return rows.select(
        "customer_id", month.alias("known_month"), *[values.get(c, F.lit(None)).cast(t).alias(c) for c, t in _CHANGES.items()]
    )


def _presence(sales: DataFrame, column: str, rows: int) -> DataFrame:
    """+1 in the month where a customer's books first hold a value of `column`, -1 where they lose it."""
    step = lambda month, sign: F.struct(F.col(month).alias("month"), F.lit(sign).alias("lines"))
    steps = (
        deal_out(sales.where(F.col(column).isNotNull()).select("customer_id", column, "since", "until"), "customer_id", column, rows=rows)
        .select("customer_id", column, F.inline(F.array(step("since", 1), step("until", -1)))).where("month IS NOT NULL")
        .groupBy("customer_id", column, "month").agg(F.sum("lines").alias("lines"))
    )
    in_order = Window.partitionBy("customer_id", column).orderBy("month")
    held = F.sum("lines").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return steps.select("customer_id", "month", "lines", held.alias("held")).select(
        "customer_id", "month", ((F.col("held") > 0).cast("int") - (F.col("held") > F.col("lines")).cast("int")).alias("change")
    ).where("change <> 0")


def customer_feature_history(raw: DataFrame) -> DataFrame:
    """One row per customer and month with deliveries whose books hold a sale of theirs made by its end.

    Features never change when lines arrive later. ``next_revenue`` is the spend
    of the TARGET_DAYS after the month by all deliveries known today; it is null
    while deliveries do not reach that far. A customer costs a few rows a month,
    however many lines they have.
    """
    checkpoint_root(raw.sparkSession)
    times = delivery_times(raw).select(
        "source_file", "received_at", month_start("received_at").alias("received"), month_start("replaced_at").alias("until")
    )
    # A sale dated after its delivery is known from its own month on.
    sales = (
        sales_from_raw(raw).where(F.col("invoice_ts").isNotNull())
        .join(times, ["source_file", "received_at"])
        .select(
            "customer_id", "invoice_no", "stock_code", "line_amount", F.to_date("invoice_ts").alias("day"),
            F.greatest("received", month_start("invoice_ts")).alias("since"), "until",
        )
        .where("until IS NULL OR until > since")
        .checkpoint()
    )
    arrivals = raw.agg(
        F.collect_set(month_start("received_at")).alias("months"), F.max("received_at").cast("timestamp_ntz").alias("latest")
    ).checkpoint()

    rows = sales.count()
    spans = sales.groupBy("customer_id", "since", "until").agg(
        F.sum("line_amount").alias("revenue"), F.count(F.lit(1)).alias("lines"), F.max("day").alias("day")
    )
    replaced = spans.where("until IS NOT NULL")
    while_held = F.explode(F.sequence("since", F.add_months("until", -1), F.expr("INTERVAL 1 MONTH")))
    days = sales.where("until IS NULL").groupBy("customer_id", "day").agg(F.sum("line_amount").alias("revenue"))
    # The day lies within TARGET_DAYS of the start of its own month and of those shortly before.
    starts = F.transform(F.sequence(F.lit(0), F.lit(TARGET_DAYS // 28)), lambda back: F.add_months(month_start("day"), -back))
    targets = days.select("customer_id", "day", "revenue", F.explode(starts).alias("start")).where(
        F.date_add("start", TARGET_DAYS) > F.col("day")
    )
    # Every customer becomes a row a month, so the few customers are dealt over as many tasks as the sales.
    customers = deal_out(sales.select("customer_id").distinct(), "customer_id", rows=rows).select("customer_id", F.explode(arrivals.select("months").scalar()).alias("month"))
    parts = [
        _changes(spans, "since", revenue=F.col("revenue"), lines=F.col("lines"), latest_day=F.when(F.col("until").isNull(), F.col("day"))),
        _changes(replaced, "until", revenue=-F.col("revenue"), lines=-F.col("lines")),
        _changes(replaced.select("customer_id", "day", while_held.alias("month")), "month", latest_day_while=F.col("day")),
        _changes(_presence(sales, "invoice_no", rows), "month", invoices=F.col("change")),
        _changes(_presence(sales, "stock_code", rows), "month", products=F.col("change")),
        _changes(targets, F.add_months("start", -1), next_revenue=F.col("revenue")),
        _changes(customers, "month", wanted=F.lit(True)),
    ]
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part)
    so_far = Window.partitionBy("customer_id").orderBy("known_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    books = (
        changes.groupBy("customer_id", "known_month")
        .agg(*[F.sum(c).alias(c) for c in ("revenue", "lines", "invoices", "products", "next_revenue")],
             *[F.max(c).alias(c) for c in ("latest_day", "latest_day_while", "wanted")])
        .select(
            "customer_id", "known_month", "wanted", "next_revenue", *[total(c).alias(c) for c in ("revenue", "lines", "invoices", "products")],
            F.greatest(F.max("latest_day").over(so_far), "latest_day_while").alias("latest_day"),
            F.add_months("known_month", 1).alias("end"),
        )
        .where("wanted AND lines > 0")
    )
    reached = arrivals.select("latest").scalar() >= F.date_add("end", TARGET_DAYS).cast("timestamp_ntz")
    return books.select(
        "customer_id", "known_month", F.col("revenue").cast("decimal(38,2)").alias("revenue"), "invoices", "products",
        F.datediff("end", "latest_day").alias("days_since_last"),
        F.when(reached, F.coalesce("next_revenue", F.lit(0))).cast("decimal(38,2)").alias("next_revenue"),
    )


CUSTOMER_FEATURE_HISTORY_SQL = _S + """
, months AS (SELECT DISTINCT date_trunc('month', received_at)::DATE AS known_month,
                    date_trunc('month', received_at) + INTERVAL 1 MONTH AS e FROM typed),
latest AS (SELECT known_month, e, source_file, max(received_at) AS received_at
           FROM typed JOIN months ON received_at < e GROUP BY ALL),
known AS (SELECT customer_id, known_month, e, sum(line_amount) AS revenue, count(DISTINCT invoice_no) AS invoices,
                 count(DISTINCT stock_code) AS products, max(invoice_ts) AS last_ts
          FROM sales JOIN latest USING (source_file, received_at) WHERE invoice_ts < e GROUP BY ALL),
today AS (SELECT * FROM sales s WHERE received_at = (SELECT max(received_at) FROM typed t WHERE t.source_file = s.source_file)),
after AS (SELECT k.customer_id, k.known_month, sum(line_amount) AS revenue
          FROM known k JOIN today t ON t.customer_id = k.customer_id AND invoice_ts >= e AND invoice_ts < e + INTERVAL 90 DAY GROUP BY ALL)
SELECT customer_id, known_month, CAST(k.revenue AS DECIMAL(38,2)) AS revenue, invoices, products,
       CAST(date_diff('day', last_ts::DATE, e::DATE) AS INTEGER) AS days_since_last,
       CASE WHEN (SELECT max(received_at) FROM typed) >= e + INTERVAL 90 DAY
            THEN CAST(coalesce(a.revenue, 0) AS DECIMAL(38,2)) END AS next_revenue
FROM known k LEFT JOIN after a USING (customer_id, known_month)
"""
