"""Invoice-line CSV files on storage, read with Spark's own CSV source.

Files carry a header row naming the export columns (InvoiceNo, StockCode, ...)
in any order; fields are quoted with ``"`` and a quote inside is doubled, and
quoted fields may span lines. By default every value is read as text (the
landed form, typed later by ``conform_lines``); ``infer=True`` lets Spark infer
column types instead, which costs an extra pass over the files. The delivery
columns come from the file metadata: the file's path and modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import HEADER_TO_COLUMN

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    # An unquoted empty field is NULL and a quoted empty field the empty
    # string; the reader keeps them apart only with a NULL marker no text holds.
    "nullValue": "\u0000",
    "emptyValue": "",
    "encoding": "UTF-8",
}


def read_invoice_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Invoice lines from the CSV files at `path`, as landed lines.

    Columns are matched by header name; a missing export column comes back as
    NULL and extra columns are dropped.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", str(infer).lower())
    df = reader.csv(path)
    present = set(df.columns)
    cols = []
    for header, name in HEADER_TO_COLUMN.items():
        value = F.col(f"`{header}`") if header in present else F.lit(None)
        cols.append(value.cast("string").alias(name) if not infer else value.alias(name))
    return df.select(
        *cols,
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
    )
