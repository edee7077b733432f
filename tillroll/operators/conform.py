"""Typing and cleaning of landed invoice lines.

``conform_lines`` types the landed text and keeps every row; ``clean_sales``
keeps valid sale lines and adds the line amount and month. Both are narrow
projections and filters, so they fuse into the scan's code-generated stage
and push nothing but column pruning down to the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (
    has_customer,
    sale_condition,
    is_valid_sale,
    line_amount,
    parse_invoice_ts,
    parse_price,
    parse_quantity,
)
from tillroll.schema import BUSINESS_COLUMNS, SALES_COLUMNS, TYPED_COLUMNS


def conform_lines(raw: DataFrame) -> DataFrame:
    """Type landed lines: quantity, unit price and invoice time are parsed, the rest kept.

    One output row per input row, repeats included. Text that does not parse
    becomes NULL; nothing is trimmed or re-cased.
    """
    return raw.select(
        "invoice_no",
        "stock_code",
        "description",
        parse_quantity("quantity").alias("quantity"),
        parse_invoice_ts("invoice_date").alias("invoice_ts"),
        parse_price("unit_price").alias("unit_price"),
        "customer_id",
        "country",
        "source_file",
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
    )


def clean_sales(typed: DataFrame) -> DataFrame:
    """Valid sale lines with their rounded amount and month of year.

    Keeps rows with quantity > 0, unit_price > 0 and a customer that is neither
    NULL nor empty. Credit notes, NULL invoices, times or countries and repeated
    rows stay. ``line_amount`` is quantity x price rounded half up to the cent;
    ``invoice_month`` is 1 to 12, NULL without a time.
    """
    return typed.where(sale_condition()).select(
        *TYPED_COLUMNS,
        line_amount("quantity", "unit_price").alias("line_amount"),
        F.month("invoice_ts").alias("invoice_month"),
    )


def sales_from_raw(raw: DataFrame) -> DataFrame:
    """``clean_sales(conform_lines(raw))``."""
    return clean_sales(conform_lines(raw))


def rejection_reason(
    quantity: Column | str = "quantity",
    unit_price: Column | str = "unit_price",
    customer_id: Column | str = "customer_id",
) -> Column:
    """The first cleaning rule a typed line fails, or NULL for a valid sale."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return (
        F.when(q.isNull(), F.lit("quantity_invalid"))
        .when(q <= 0, F.lit("quantity_not_positive"))
        .when(p.isNull(), F.lit("price_invalid"))
        .when(p <= 0, F.lit("price_not_positive"))
        .when(~has_customer(customer_id), F.lit("customer_missing"))
    )


def quarantine_invalid_lines(raw: DataFrame) -> DataFrame:
    """Every landed line that cleaning drops, as landed, with the first rule it fails.

    Kept and quarantined lines together make up the input exactly.
    """
    reason = rejection_reason(
        parse_quantity("quantity"), parse_price("unit_price"), "customer_id"
    )
    return (
        raw.select(*BUSINESS_COLUMNS, "source_file", "received_at", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    )


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row: raw lines, lines kept by cleaning, and lines dropped (one pass)."""
    valid = is_valid_sale(parse_quantity("quantity"), parse_price("unit_price"), "customer_id")
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(valid).alias("kept_rows"),
    ).select(
        "raw_rows",
        "kept_rows",
        (F.col("raw_rows") - F.col("kept_rows")).alias("dropped_rows"),
    )


__all__ = [
    "SALES_COLUMNS",
    "clean_sales",
    "cleaning_audit",
    "conform_lines",
    "quarantine_invalid_lines",
    "rejection_reason",
    "sales_from_raw",
]


# DuckDB text of the typed and cleaned views, used as an independent statement
# of what conform_lines and clean_sales return. Queries append their SELECT to it.
# `parsed` keeps the landed text next to the typed values.
TYPED_AND_SALES_SQL = r"""
WITH parsed AS (
  SELECT invoice_no, stock_code, description,
    quantity AS quantity_text, invoice_date, unit_price AS unit_price_text,
    CASE WHEN regexp_matches(quantity, '^ *[+-]?[0-9]+ *$')
         THEN TRY_CAST(trim(quantity) AS BIGINT) END AS quantity,
    CASE WHEN regexp_matches(invoice_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_matches(invoice_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$')
         THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS invoice_ts,
    CASE WHEN regexp_matches(unit_price, '^ *[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4}) *$')
         THEN TRY_CAST(trim(unit_price) AS DECIMAL(14,4)) END AS unit_price,
    customer_id, country, source_file, CAST(received_at AS TIMESTAMP) AS received_at
  FROM invoice_lines
),
typed AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price,
         customer_id, country, source_file, received_at
  FROM parsed
),
sales AS (
  SELECT *,
    CAST(round(CAST(quantity AS DECIMAL(20,0)) * unit_price, 2) AS DECIMAL(18,2)) AS line_amount,
    CAST(month(invoice_ts) AS INTEGER) AS invoice_month
  FROM typed
  WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL AND customer_id <> ''
)
"""

CONFORM_LINES_SQL = TYPED_AND_SALES_SQL + "SELECT * FROM typed"

CLEAN_SALES_SQL = TYPED_AND_SALES_SQL + "SELECT * FROM sales"

CLEANING_AUDIT_SQL = TYPED_AND_SALES_SQL + """
SELECT (SELECT count(*) FROM typed) AS raw_rows,
       (SELECT count(*) FROM sales) AS kept_rows,
       (SELECT count(*) FROM typed) - (SELECT count(*) FROM sales) AS dropped_rows
"""

QUARANTINE_INVALID_LINES_SQL = TYPED_AND_SALES_SQL + """
SELECT invoice_no, stock_code, description, quantity_text AS quantity, invoice_date,
       unit_price_text AS unit_price, customer_id, country, source_file, received_at,
       CASE WHEN quantity IS NULL THEN 'quantity_invalid'
            WHEN quantity <= 0 THEN 'quantity_not_positive'
            WHEN unit_price IS NULL THEN 'price_invalid'
            WHEN unit_price <= 0 THEN 'price_not_positive'
            ELSE 'customer_missing' END AS reason
FROM parsed
WHERE NOT coalesce(quantity > 0 AND unit_price > 0 AND customer_id <> '', false)
"""
