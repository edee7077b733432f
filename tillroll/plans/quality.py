"""Data-quality reports over landed lines: unparseable values, duplicates and variants.

These read every landed row (before cleaning). Each is a single aggregation
pass; the variant reports first reduce the lines to their distinct texts with
a map-side partial aggregate, so the grouping that builds the sorted lists
works on a few rows per key however many lines carry them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import has_customer, line_amount, money_sum, ratio_rounded
from tillroll.functions.parsing import parse_invoice_ts, parse_price, parse_quantity
from tillroll.operators.conform import TYPED_AND_SALES_SQL as _S
from tillroll.operators.dealing import deal_out
from tillroll.schema import BUSINESS_COLUMNS, RAW_COLUMNS


def invalid_value_report(raw: DataFrame) -> DataFrame:
    """Per typed column: rows, NULL texts, and texts present that do not parse."""
    checks = {
        "quantity": parse_quantity("quantity"),
        "unit_price": parse_price("unit_price"),
        "invoice_date": parse_invoice_ts("invoice_date"),
    }
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name, parsed in checks.items():
        text = F.col(name)
        aggs.append(F.count_if(text.isNull()).alias(f"{name}_null"))
        aggs.append(F.count_if(text.isNotNull() & parsed.isNull()).alias(f"{name}_bad"))
    counts = raw.agg(*aggs)
    stack = ", ".join(f"'{n}', rows, {n}_null, {n}_bad" for n in checks)
    return counts.selectExpr(
        f"stack({len(checks)}, {stack}) AS (column_name, rows, null_values, unparseable_values)"
    )


def duplicate_lines_report(raw: DataFrame) -> DataFrame:
    """Landed lines occurring more than once, identical in all ten columns.

    Lines are dealt out by delivery and invoice, so that those of an invoice stay
    side by side: they have much text in common and compress well on the way.
    """
    return (
        deal_out(raw, "source_file", "received_at", "invoice_no")
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def description_variants(raw: DataFrame) -> DataFrame:
    """Stock codes carrying two or more distinct descriptions (exact text)."""
    pairs = (
        raw.where(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
        .select("stock_code", "description")
        .distinct()
    )
    return (
        pairs.groupBy("stock_code")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.collect_list("description")).alias("descriptions"),
        )
        .where(F.col("variants") >= 2)
    )


def _spellings(raw: DataFrame, column: str, key: F.Column, key_name: str, list_name: str):
    texts = raw.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        texts.withColumn(key_name, key)
        .groupBy(key_name)
        .agg(
            F.count(F.lit(1)).alias("texts"),
            F.array_sort(F.collect_list(column)).alias(list_name),
            F.sum("n").alias("rows"),
        )
        .where(F.col("texts") >= 2)
        .select(key_name, list_name, "rows")
    )


def country_name_variants(raw: DataFrame) -> DataFrame:
    """Country texts that differ only in case or outer white space, grouped by key."""
    key = F.lower(F.regexp_replace("country", r"(?U)^\s+|\s+$", ""))
    return _spellings(raw, "country", key, "country_key", "spellings")


def canonical_customer_id(customer_id: F.Column | str = "customer_id") -> F.Column:
    """Outer spaces, then one trailing ``.0``, then leading zeros removed (one digit kept)."""
    c = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    trimmed = F.regexp_replace(c, r"^ +| +\z", "")
    no_fraction = F.regexp_replace(trimmed, r"\.0\z", "")
    return F.regexp_replace(no_fraction, r"^0+(?!\z)", "")


def customer_id_variants(raw: DataFrame) -> DataFrame:
    """Customer accounts written in several forms (``.0``, leading zeros, spaces)."""
    present = raw.where(F.col("customer_id") != "")
    return _spellings(present, "customer_id", canonical_customer_id(), "canonical_id", "forms")


def anonymous_sales_summary(typed: DataFrame) -> DataFrame:
    """How much positive-quantity, positive-price volume has no customer."""
    lines = typed.where((F.col("quantity") > 0) & (F.col("unit_price") > 0)).select(
        line_amount("quantity", "unit_price").alias("amount"),
        (~has_customer("customer_id")).alias("anonymous"),
    )
    totals = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("anonymous").alias("anonymous_lines"),
        money_sum("amount").alias("amount"),
        money_sum(F.when(F.col("anonymous"), F.col("amount"))).alias("anonymous_amount"),
    )
    return totals.select(
        "lines",
        "anonymous_lines",
        "amount",
        "anonymous_amount",
        ratio_rounded(F.coalesce("anonymous_amount", F.lit(0)), "amount").alias("anonymous_pct"),
    )


INVALID_VALUE_REPORT_SQL = _S + """
SELECT 'quantity' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE quantity_text IS NULL) AS null_values,
       count(*) FILTER (WHERE quantity_text IS NOT NULL AND quantity IS NULL) AS unparseable_values
FROM parsed
UNION ALL
SELECT 'unit_price', count(*), count(*) FILTER (WHERE unit_price_text IS NULL),
       count(*) FILTER (WHERE unit_price_text IS NOT NULL AND unit_price IS NULL)
FROM parsed
UNION ALL
SELECT 'invoice_date', count(*), count(*) FILTER (WHERE invoice_date IS NULL),
       count(*) FILTER (WHERE invoice_date IS NOT NULL AND invoice_ts IS NULL)
FROM parsed
"""

DUPLICATE_LINES_REPORT_SQL = f"""
SELECT {", ".join(BUSINESS_COLUMNS)}, source_file, CAST(received_at AS TIMESTAMP) AS received_at,
       count(*) AS copies
FROM invoice_lines GROUP BY ALL HAVING count(*) > 1
"""

DESCRIPTION_VARIANTS_SQL = """
SELECT stock_code, count(*) AS variants, list_sort(list(description)) AS descriptions
FROM (SELECT DISTINCT stock_code, description FROM invoice_lines
      WHERE stock_code IS NOT NULL AND description IS NOT NULL)
GROUP BY stock_code HAVING count(*) >= 2
"""

CUSTOMER_ID_VARIANTS_SQL = r"""
WITH t AS (SELECT customer_id, count(*) AS n FROM invoice_lines
           WHERE customer_id IS NOT NULL AND customer_id <> '' GROUP BY customer_id),
k AS (SELECT *, regexp_replace(regexp_replace(regexp_replace(customer_id, '^ +| +$', '', 'g'),
             '\.0$', ''), '^0+', '') AS stripped FROM t)
SELECT CASE WHEN stripped = '' AND regexp_matches(regexp_replace(regexp_replace(customer_id,
              '^ +| +$', '', 'g'), '\.0$', ''), '^0+$') THEN '0' ELSE stripped END AS canonical_id,
       list_sort(list(customer_id)) AS forms, sum(n) AS rows
FROM k GROUP BY 1 HAVING count(*) >= 2
"""

ANONYMOUS_SALES_SUMMARY_SQL = _S + """
, l AS (SELECT CAST(round(CAST(quantity AS DECIMAL(20,0)) * unit_price, 2) AS DECIMAL(18,2)) AS amount,
               (customer_id IS NULL OR customer_id = '') AS anonymous
        FROM typed WHERE quantity > 0 AND unit_price > 0)
SELECT count(*) AS lines, count(*) FILTER (WHERE anonymous) AS anonymous_lines,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
       CAST(sum(amount) FILTER (WHERE anonymous) AS DECIMAL(38,2)) AS anonymous_amount,
       CASE WHEN sum(amount) <> 0 THEN
         round(100 * CAST(coalesce(sum(amount) FILTER (WHERE anonymous), 0) AS DECIMAL(38,2))
               / sum(amount), 2) END::DOUBLE AS anonymous_pct
FROM l
"""

COUNTRY_NAME_VARIANTS_SQL = r"""
WITH t AS (SELECT country, count(*) AS n FROM invoice_lines WHERE country IS NOT NULL GROUP BY country)
SELECT lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS country_key,
       list_sort(list(country)) AS spellings, sum(n) AS rows
FROM t GROUP BY 1 HAVING count(*) >= 2
"""
