"""Column names and types of the landed and typed invoice-line tables.

Landed lines keep every business value as the text the export gave; the typed
("conformed") table parses quantity, price and invoice time and leaves the rest
as it is.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight business columns of an invoice line, in export order.
BUSINESS_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

# Delivery bookkeeping carried by every landed line.
DELIVERY_COLUMNS = ("source_file", "received_at")

RAW_COLUMNS = BUSINESS_COLUMNS + DELIVERY_COLUMNS

# Header names of the spreadsheet and CSV exports, in the same order as
# BUSINESS_COLUMNS.
EXPORT_HEADERS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

HEADER_TO_COLUMN = dict(zip(EXPORT_HEADERS, BUSINESS_COLUMNS))

QUANTITY_TYPE = T.LongType()
PRICE_TYPE = T.DecimalType(14, 4)
AMOUNT_TYPE = T.DecimalType(18, 2)
TOTAL_TYPE = T.DecimalType(38, 2)

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in BUSINESS_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

TYPED_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", QUANTITY_TYPE),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("unit_price", PRICE_TYPE),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

TYPED_COLUMNS = tuple(f.name for f in TYPED_SCHEMA.fields)

SALES_COLUMNS = TYPED_COLUMNS + ("line_amount", "invoice_month")
