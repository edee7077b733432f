"""Shared rollups of sales lines.

Most business figures re-aggregate exactly from a rollup at invoice grain,
which is about twenty times smaller than the lines. Building it first gives
every later distinct count and join a small input, and its map-side partial
aggregation means a hot customer or invoice never ships its raw lines
through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money_sum
from tillroll.operators.conform import TYPED_AND_SALES_SQL as _S


def sales_rollup(sales: DataFrame) -> DataFrame:
    """Sales by (invoice_no, customer_id, country, invoice_month); NULLs are values.

    revenue is the sum of line_amount, lines counts rows (repeats included),
    coded_lines counts rows with a stock code and units sums quantity.
    """
    return sales.groupBy("invoice_no", "customer_id", "country", "invoice_month").agg(
        money_sum("line_amount").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count("stock_code").alias("coded_lines"),
        F.sum("quantity").alias("units"),
    )


def invoice_totals(sales: DataFrame) -> DataFrame:
    """One row per invoice_no among sales, NULL forming one group.

    invoice_total sums line_amount, lines counts rows, coded_lines counts rows
    with a stock code, customers counts distinct accounts and first_ts is the
    earliest invoice time.
    """
    return sales.groupBy("invoice_no").agg(
        money_sum("line_amount").alias("invoice_total"),
        F.count(F.lit(1)).alias("lines"),
        F.count("stock_code").alias("coded_lines"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("invoice_ts").alias("first_ts"),
    )


def customer_totals(sales: DataFrame) -> DataFrame:
    """One row per customer_id among sales (exact text).

    revenue, distinct non-NULL invoices, lines, distinct non-NULL countries and
    the first and last invoice time. Lines are first rolled up to
    (customer, invoice, country) so the two distinct counts expand a small input.
    """
    grain = sales.groupBy("customer_id", "invoice_no", "country").agg(
        F.sum("line_amount").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )
    return grain.groupBy("customer_id").agg(
        money_sum("revenue").alias("revenue"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.sum("lines").alias("lines"),
        F.count_distinct("country").alias("countries"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


# DuckDB statements of the rollups over the landed `invoice_lines` view.

SALES_ROLLUP_SQL = _S + """
SELECT invoice_no, customer_id, country, invoice_month,
       CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue, count(*) AS lines,
       count(stock_code) AS coded_lines, CAST(sum(quantity) AS BIGINT) AS units
FROM sales GROUP BY ALL
"""

INVOICE_TOTALS_SQL = _S + """
SELECT invoice_no, CAST(sum(line_amount) AS DECIMAL(38,2)) AS invoice_total, count(*) AS lines,
       count(stock_code) AS coded_lines, count(DISTINCT customer_id) AS customers,
       min(invoice_ts) AS first_ts
FROM sales GROUP BY invoice_no
"""

CUSTOMER_TOTALS_SQL = _S + """
SELECT customer_id, CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT invoice_no) AS invoices, count(*) AS lines,
       count(DISTINCT country) AS countries, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
FROM sales GROUP BY customer_id
"""
