"""The headline sales reports: counts, revenue, rankings and the customer profile.

Every function takes ``sales`` (the output of ``clean_sales``) or ``raw``
(landed lines) and returns a lazy DataFrame; nothing is collected. Scalar
answers are one-row aggregates. Rankings carry a total order (a tie-break on
the keys), so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (
    is_credit_note,
    is_valid_sale,
    line_amount,
    mean_rounded_double,
    mean_rounded_money,
    money_sum,
    ratio_rounded,
)
from tillroll.operators.ranking import top_k, top_n_per_group
from tillroll.operators.conform import TYPED_AND_SALES_SQL as _S
from tillroll.operators.conform import conform_lines
from tillroll.operators.rollups import sales_rollup
from tillroll.operators.skewed_join import join_to_one


def invoice_count(sales: DataFrame) -> DataFrame:
    """Distinct invoice numbers among sales; a NULL invoice counts as one."""
    return sales.select("invoice_no").distinct().agg(F.count(F.lit(1)).alias("invoices"))


def customer_count(sales: DataFrame) -> DataFrame:
    """Distinct customer accounts among sales, compared as exact text."""
    return sales.select("customer_id").distinct().agg(F.count("customer_id").alias("customers"))


def total_revenue(sales: DataFrame) -> DataFrame:
    """Gross revenue: the sum of rounded line amounts; NULL without sales."""
    return sales.agg(money_sum("line_amount").alias("revenue"))


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """Best sellers by units; a product is the exact (stock_code, description) pair."""
    products = sales.groupBy("stock_code", "description").agg(F.sum("quantity").alias("units"))
    return top_k(
        products,
        [F.desc("units"), F.asc_nulls_last("stock_code"), F.asc_nulls_last("description")],
        k,
    )


def top_customers(sales: DataFrame, k: int = 10) -> DataFrame:
    """Biggest spenders with their number of distinct invoices."""
    per_invoice = sales.groupBy("customer_id", "invoice_no").agg(
        F.sum("line_amount").alias("revenue")
    )
    customers = per_invoice.groupBy("customer_id").agg(
        money_sum("revenue").alias("revenue"),
        F.count("invoice_no").alias("invoices"),
    )
    return top_k(customers, [F.desc("revenue"), F.asc_nulls_last("customer_id")], k)


def top_export_countries(sales: DataFrame, home: str = "United Kingdom", k: int = 5) -> DataFrame:
    """Countries other than `home` by revenue, with distinct customers and invoices.

    NULL countries drop out with the home market. Lines are rolled up to
    (country, customer, invoice) before the two distinct counts.
    """
    grain = (
        sales.where(F.col("country") != home)
        .groupBy("country", "customer_id", "invoice_no")
        .agg(F.sum("line_amount").alias("revenue"))
    )
    countries = grain.groupBy("country").agg(
        money_sum("revenue").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice_no").alias("invoices"),
    )
    return top_k(countries, [F.desc("revenue"), F.asc_nulls_last("country")], k)


def average_invoice_value(sales: DataFrame) -> DataFrame:
    """Mean invoice total, exact and rounded half up to the cent; NULL without sales.

    Works on lines or on any rollup carrying `line_amount` per invoice.
    """
    totals = sales.groupBy("invoice_no").agg(F.sum("line_amount").alias("invoice_total"))
    stats = totals.agg(F.sum("invoice_total").alias("total"), F.count("invoice_total").alias("n"))
    return stats.select(mean_rounded_money("total", "n").alias("avg_invoice_value"))


def _basket_stats(sizes: DataFrame) -> DataFrame:
    stats = sizes.agg(
        F.min("coded_lines").alias("min_lines"),
        F.max("coded_lines").alias("max_lines"),
        F.sum("coded_lines").alias("total"),
        F.count(F.lit(1)).alias("n"),
    )
    return stats.select(
        "min_lines", "max_lines", mean_rounded_double("total", "n").alias("avg_lines")
    )


def basket_size_stats(sales: DataFrame) -> DataFrame:
    """Smallest, largest and mean count of coded lines per invoice (NULL invoice is one)."""
    return _basket_stats(
        sales.groupBy("invoice_no").agg(F.count("stock_code").alias("coded_lines"))
    )


def basket_size_stats_from_rollup(rollup: DataFrame) -> DataFrame:
    """``basket_size_stats`` re-aggregated from ``sales_rollup`` rows."""
    return _basket_stats(
        rollup.groupBy("invoice_no").agg(F.sum("coded_lines").alias("coded_lines"))
    )


def revenue_by_month(sales: DataFrame) -> DataFrame:
    """Revenue and distinct invoices per month of year (years pooled), highest first."""
    grain = sales.groupBy("invoice_month", "invoice_no").agg(
        F.sum("line_amount").alias("revenue")
    )
    months = grain.groupBy("invoice_month").agg(
        money_sum("revenue").alias("revenue"),
        F.count("invoice_no").alias("invoices"),
    )
    return months.orderBy(F.desc("revenue"), F.asc_nulls_last("invoice_month"))


def raw_invoice_flags(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """Distinct landed invoice numbers (NULL is one) with their credit-note flag."""
    return (
        raw.select("invoice_no")
        .distinct()
        .select("invoice_no", is_credit_note("invoice_no", prefix).alias("is_credit_note"))
    )


def credit_note_rate(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """Share of distinct landed invoice numbers that are credit notes.

    The denominator includes the credit notes. The percentage is rounded to
    two places with ties to even; NULL without invoices.
    """
    flags = raw_invoice_flags(raw, prefix)
    counts = flags.agg(
        F.count(F.lit(1)).alias("raw_invoices"),
        F.count_if("is_credit_note").alias("credit_notes"),
    )
    return counts.select(
        "raw_invoices",
        "credit_notes",
        ratio_rounded("credit_notes", "raw_invoices", half_even=True).alias("credit_note_pct"),
    )


def top_lines(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k single sale lines with the largest amounts."""
    lines = sales.select("invoice_no", "description", "quantity", "unit_price", "line_amount")
    order = [F.desc("line_amount")] + [
        F.asc_nulls_last(c) for c in ("invoice_no", "description", "quantity", "unit_price")
    ]
    return top_k(lines, order, k)


def invoices_with_customer_profile(sales: DataFrame) -> DataFrame:
    """Every (customer, invoice, country) with its total and the customer's lifetime profile.

    customer_revenue and customer_invoices span all the customer's invoices and
    countries. The profile is aggregated from the invoice-grain rollup, so the
    join sees one row per invoice rather than per line, and it counts them, so
    the join can spread an account with very many invoices over several tasks.
    """
    invoices = sales.groupBy("customer_id", "invoice_no", "country").agg(
        money_sum("line_amount").alias("invoice_total")
    )
    profile = invoices.groupBy("customer_id").agg(
        money_sum("invoice_total").alias("customer_revenue"),
        F.count_distinct("invoice_no").alias("customer_invoices"),
        F.count(F.lit(1)).alias("rows"),
    )
    return join_to_one(invoices, profile, "customer_id", "rows").orderBy(
        F.desc("customer_revenue"),
        F.asc_nulls_last("customer_id"),
        F.asc_nulls_last("invoice_no"),
        F.asc_nulls_last("country"),
    )


def top_customers_per_country(sales: DataFrame, n: int = 3) -> DataFrame:
    """Customers ranked n or better by revenue within each country, ties kept.

    country_rank leaves gaps after ties; country_position numbers customers by
    revenue then customer_id. A NULL country is a country of its own.
    """
    per_customer = sales.groupBy("customer_id", "country").agg(
        money_sum("line_amount").alias("revenue")
    )
    ranked = top_n_per_group(
        per_customer,
        ["country"],
        F.desc("revenue"),
        n,
        tie_break=[F.asc("customer_id")],
        rank_name="country_rank",
        position_name="country_position",
    )
    return ranked.select(
        "customer_id", "country", "revenue", "country_rank", "country_position"
    ).orderBy(F.asc_nulls_first("country"), "country_rank", F.asc_nulls_last("customer_id"))


def kpi_summary(raw: DataFrame, prefix: str = "C") -> DataFrame:
    """One row of headline figures from a single pass over the landed lines.

    Lines are typed once and rolled up to (invoice_no, customer_id) with their
    valid-sale totals. One grouping-sets aggregation then folds that rollup
    per invoice and per customer at once, and a last one-row aggregation reads
    every figure off those groups: landed invoice numbers and credit notes
    from all invoice groups, invoices, revenue, mean invoice value and basket
    sizes from the invoice groups holding a sale, and customers from the
    customer groups holding one. One scan, no joins.
    """
    typed = conform_lines(raw)
    valid = is_valid_sale()
    grain = typed.groupBy("invoice_no", "customer_id").agg(
        F.count_if(valid).alias("sale_rows"),
        F.sum(F.when(valid, line_amount("quantity", "unit_price"))).alias("total"),
        F.count_if(valid & F.col("stock_code").isNotNull()).alias("coded"),
    )
    folded = grain.groupingSets(
        [["invoice_no"], ["customer_id"]],
        "invoice_no",
        "customer_id",
    ).agg(
        F.grouping_id().alias("gid"),
        (F.sum("sale_rows") > 0).alias("has_sale"),
        F.sum("total").alias("invoice_total"),
        F.sum("coded").alias("coded_lines"),
    )
    per_invoice = F.col("gid") == 1  # grouped by invoice_no only
    sold_invoice = per_invoice & F.col("has_sale")
    stats = folded.agg(
        F.count_if(per_invoice).alias("raw_invoices"),
        F.count_if(per_invoice & is_credit_note("invoice_no", prefix)).alias("credit_notes"),
        F.count_if(sold_invoice).alias("invoices"),
        F.count_if((F.col("gid") == 2) & F.col("has_sale")).alias("customers"),
        money_sum(F.when(sold_invoice, F.col("invoice_total"))).alias("revenue"),
        F.sum(F.when(sold_invoice, F.col("invoice_total"))).alias("total"),
        F.count(F.when(sold_invoice, F.col("invoice_total"))).alias("valued"),
        F.min(F.when(sold_invoice, F.col("coded_lines"))).alias("min_lines"),
        F.max(F.when(sold_invoice, F.col("coded_lines"))).alias("max_lines"),
        F.sum(F.when(sold_invoice, F.col("coded_lines"))).alias("coded"),
    )
    return stats.select(
        "invoices",
        "customers",
        "revenue",
        mean_rounded_money("total", "valued").alias("avg_invoice_value"),
        "min_lines",
        "max_lines",
        mean_rounded_double("coded", "invoices").alias("avg_lines"),
        ratio_rounded("credit_notes", "raw_invoices", half_even=True).alias("credit_note_pct"),
    )


__all__ = [
    "average_invoice_value",
    "basket_size_stats",
    "credit_note_rate",
    "customer_count",
    "invoice_count",
    "invoices_with_customer_profile",
    "kpi_summary",
    "raw_invoice_flags",
    "revenue_by_month",
    "sales_rollup",
    "top_customers",
    "top_customers_per_country",
    "top_export_countries",
    "top_lines",
    "top_products",
    "total_revenue",
]


# DuckDB statements of the same reports over the landed `invoice_lines` view,
# written independently of the DataFrame code above as a check on it.

_INVOICE_GROUPS = """
, groups AS (SELECT invoice_no, sum(line_amount) AS total, count(stock_code) AS coded
             FROM sales GROUP BY invoice_no)
"""

INVOICE_COUNT_SQL = _S + "SELECT count(*) AS invoices FROM (SELECT DISTINCT invoice_no FROM sales)"

CUSTOMER_COUNT_SQL = _S + "SELECT count(DISTINCT customer_id) AS customers FROM sales"

TOTAL_REVENUE_SQL = _S + "SELECT CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue FROM sales"

TOP_PRODUCTS_SQL = _S + """
SELECT stock_code, description, CAST(sum(quantity) AS BIGINT) AS units
FROM sales GROUP BY stock_code, description
ORDER BY units DESC, stock_code ASC NULLS LAST, description ASC NULLS LAST LIMIT 10
"""

TOP_CUSTOMERS_SQL = _S + """
SELECT customer_id, CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT invoice_no) AS invoices
FROM sales GROUP BY customer_id
ORDER BY revenue DESC, customer_id ASC LIMIT 10
"""

TOP_EXPORT_COUNTRIES_SQL = _S + """
SELECT country, CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS invoices
FROM sales WHERE country <> 'United Kingdom' GROUP BY country
ORDER BY revenue DESC, country ASC LIMIT 5
"""

AVERAGE_INVOICE_VALUE_SQL = _S + _INVOICE_GROUPS + """
SELECT CAST(CASE WHEN count(total) > 0 THEN
         ((2 * CAST(sum(total) * 100 AS HUGEINT) + count(total)) // (2 * count(total))) / 100
       END AS DECIMAL(38,2)) AS avg_invoice_value
FROM groups
"""

BASKET_SIZE_STATS_SQL = _S + _INVOICE_GROUPS + """
SELECT min(coded) AS min_lines, max(coded) AS max_lines,
       CASE WHEN count(*) > 0 THEN
         CAST((200 * sum(coded) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END AS avg_lines
FROM groups
"""

REVENUE_BY_MONTH_SQL = _S + """
SELECT invoice_month, CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT invoice_no) AS invoices
FROM sales GROUP BY invoice_month
ORDER BY revenue DESC, invoice_month ASC NULLS LAST
"""

RAW_INVOICE_FLAGS_SQL = """
SELECT DISTINCT invoice_no, coalesce(starts_with(invoice_no, 'C'), false) AS is_credit_note
FROM invoice_lines
"""

CREDIT_NOTE_RATE_SQL = """
WITH f AS (SELECT DISTINCT invoice_no FROM invoice_lines)
SELECT count(*) AS raw_invoices,
       count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS credit_notes,
       CASE WHEN count(*) > 0 THEN
         round_even(100.0 * count(*) FILTER (WHERE starts_with(invoice_no, 'C')) / count(*), 2)
       END AS credit_note_pct
FROM f
"""

TOP_LINES_SQL = _S + """
SELECT invoice_no, description, quantity, unit_price, line_amount FROM sales
ORDER BY line_amount DESC, invoice_no ASC NULLS LAST, description ASC NULLS LAST,
         quantity ASC NULLS LAST, unit_price ASC NULLS LAST
LIMIT 10
"""

INVOICES_WITH_CUSTOMER_PROFILE_SQL = _S + """
SELECT g.customer_id, g.invoice_no, g.country, g.invoice_total, p.customer_revenue, p.customer_invoices
FROM (SELECT customer_id, invoice_no, country, CAST(sum(line_amount) AS DECIMAL(38,2)) AS invoice_total
      FROM sales GROUP BY ALL) g
JOIN (SELECT customer_id, CAST(sum(line_amount) AS DECIMAL(38,2)) AS customer_revenue,
             count(DISTINCT invoice_no) AS customer_invoices
      FROM sales GROUP BY customer_id) p USING (customer_id)
ORDER BY p.customer_revenue DESC, g.customer_id ASC NULLS LAST, g.invoice_no ASC NULLS LAST,
         g.country ASC NULLS LAST
"""

TOP_CUSTOMERS_PER_COUNTRY_SQL = _S + """
SELECT customer_id, country, revenue, country_rank, country_position FROM (
  SELECT customer_id, country, revenue,
         CAST(rank() OVER (PARTITION BY country ORDER BY revenue DESC) AS INTEGER) AS country_rank,
         CAST(row_number() OVER (PARTITION BY country ORDER BY revenue DESC, customer_id) AS INTEGER)
           AS country_position
  FROM (SELECT customer_id, country, CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue
        FROM sales GROUP BY customer_id, country))
WHERE country_rank <= 3
ORDER BY country ASC NULLS FIRST, country_rank, customer_id
"""

KPI_SUMMARY_SQL = _S + _INVOICE_GROUPS + """
SELECT (SELECT count(*) FROM groups) AS invoices,
       (SELECT count(DISTINCT customer_id) FROM sales) AS customers,
       (SELECT CAST(sum(line_amount) AS DECIMAL(38,2)) FROM sales) AS revenue,
       (SELECT CAST(CASE WHEN count(total) > 0 THEN
          ((2 * CAST(sum(total) * 100 AS HUGEINT) + count(total)) // (2 * count(total))) / 100
        END AS DECIMAL(38,2)) FROM groups) AS avg_invoice_value,
       (SELECT min(coded) FROM groups) AS min_lines,
       (SELECT max(coded) FROM groups) AS max_lines,
       (SELECT CASE WHEN count(*) > 0 THEN
          CAST((200 * sum(coded) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END FROM groups)
         AS avg_lines,
       (SELECT CASE WHEN count(*) > 0 THEN
          round_even(100.0 * count(*) FILTER (WHERE starts_with(invoice_no, 'C')) / count(*), 2) END
        FROM (SELECT DISTINCT invoice_no FROM invoice_lines)) AS credit_note_pct
"""
