"""CSV export files held as text, parsed into invoice lines on the executors.

Each row of the export table is one whole file. Files are dealt out over the
cluster and every task parses its files with Python's C-implemented ``csv``
reader inside ``mapInPandas``, yielding Arrow batches of text columns; the
declared output schema is all text, so nothing is inferred. Columns are found
by header name in any order, other columns are ignored, and a file lacking any
of the eight required names yields one reject row naming what is missing.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import BUSINESS_COLUMNS, EXPORT_HEADERS
from tillroll.sources.landed import spread_files, store_table

PARSED_SCHEMA = (
    "file_path string, record_no int, "
    + ", ".join(f"{c} string" for c in BUSINESS_COLUMNS)
    + ", missing_columns string"
)

_BATCH_ROWS = 20_000


def _parse_file(path: str, text: str) -> Iterator[pd.DataFrame]:
    # Unquoted empty fields read as None (null); quoted text is kept exactly.
    if text.startswith("\ufeff"):
        text = text[1:]
    reader = csv.reader(io.StringIO(text, newline=""), quoting=csv.QUOTE_NOTNULL)
    header = next(reader, None) or []
    positions = {}
    for i, name in enumerate(header):
        positions.setdefault(name, i)
    missing = [h for h in EXPORT_HEADERS if h not in positions]
    if missing:
        row = {"file_path": path, "record_no": None, "missing_columns": ",".join(missing)}
        row.update({c: None for c in BUSINESS_COLUMNS})
        yield pd.DataFrame([row])
        return
    idx = [positions[h] for h in EXPORT_HEADERS]
    buffer: list[list] = []
    record_no = 0
    for record in reader:
        if not record:
            continue
        record_no += 1
        width = len(record)
        values = [record[i] if i < width else None for i in idx]
        buffer.append([path, record_no, *values, None])
        if len(buffer) >= _BATCH_ROWS:
            yield _frame(buffer)
            buffer = []
    if buffer:
        yield _frame(buffer)


def _frame(rows: list[list]) -> pd.DataFrame:
    cols = ["file_path", "record_no", *BUSINESS_COLUMNS, "missing_columns"]
    frame = pd.DataFrame(rows, columns=cols)
    frame["record_no"] = frame["record_no"].astype("Int32")
    return frame


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(sys.maxsize)  # a field may be as long as its file
    for batch in batches:
        for path, text in zip(batch["file_path"], batch["csv_text"]):
            yield from _parse_file(path, text)


def parse_export_files(files: DataFrame) -> DataFrame:
    """Parse (file_path, csv_text) rows into text lines plus one reject row per bad file.

    Good rows carry NULL missing_columns; a reject row has NULL record_no and
    names the missing header columns.
    """
    return files.select("file_path", "csv_text").mapInPandas(_parse_batches, PARSED_SCHEMA)


def export_lines(parsed: DataFrame) -> DataFrame:
    """The invoice lines of files that had every required column."""
    return parsed.where(F.col("missing_columns").isNull()).drop("missing_columns")


def export_rejects(parsed: DataFrame) -> DataFrame:
    """Files lacking a required column, with the missing header names."""
    return parsed.where(F.col("missing_columns").isNotNull()).select("file_path", "missing_columns")


def store_export_files(spark: SparkSession, files: DataFrame, path: str) -> DataFrame:
    """Parse the export files once and store lines and rejects together at `path`."""
    return store_table(parse_export_files(spread_files(spark, files)), path)
