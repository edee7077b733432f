"""Zipped workbook deliveries, read as a binary-file listing, expanded on the executors.

Every archive is opened inside a ``mapInPandas`` task with the standard
``zipfile`` module, so archives are processed in parallel, one task per
archive or more. The workbook is the first member (in stored order) whose
name ends in ``.xlsx``; its first sheet in workbook order is streamed with
``iterparse`` and turned into text cells the way a spreadsheet-to-CSV
conversion writes them. Archives without a workbook yield one reject row, so
one stored parse answers both what was read and what was refused.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree.ElementTree import iterparse

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import BUSINESS_COLUMNS, EXPORT_HEADERS
from tillroll.sources.landed import spread_files, store_table

WORKBOOK_SUFFIX = ".xlsx"

MANIFEST_SCHEMA = (
    "archive_path string, member_no int, member_name string, size_bytes bigint, "
    "chosen boolean, has_workbook boolean"
)

ROWS_SCHEMA = (
    "archive_path string, row_no int, "
    + ", ".join(f"{c} string" for c in BUSINESS_COLUMNS)
    + ", rejected boolean"
)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)
_BATCH_ROWS = 20_000


def chosen_member(names: list[str]) -> str | None:
    """The first member name ending in the workbook suffix (case-sensitive), if any."""
    return next((n for n in names if n.endswith(WORKBOOK_SUFFIX)), None)


def _manifest_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["archive_path", "member_no", "member_name", "size_bytes", "chosen", "has_workbook"]
    for batch in batches:
        rows = []
        for path, content in zip(batch["archive_path"], batch["content"]):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    infos = zf.infolist()
            except zipfile.BadZipFile:
                # An unreadable archive has no members to list.
                continue
            names = [i.filename for i in infos]
            chosen = chosen_member(names)
            chosen_no = names.index(chosen) + 1 if chosen is not None else 0
            for no, info in enumerate(infos, start=1):
                rows.append((path, no, info.filename, info.file_size, no == chosen_no, chosen_no > 0))
        frame = pd.DataFrame(rows, columns=cols)
        frame["member_no"] = frame["member_no"].astype("int32")
        frame["size_bytes"] = frame["size_bytes"].astype("int64")
        yield frame


def archive_manifest(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """One row per member of every archive, marking the workbook the load uses."""
    listing = spread_files(spark, archives.select("archive_path", "content"))
    return listing.mapInPandas(_manifest_batches, MANIFEST_SCHEMA)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        handle = zf.open("xl/sharedStrings.xml")
    except KeyError:
        return []
    out = []
    with handle:
        for _, el in iterparse(handle):
            if el.tag == f"{_MAIN}si":
                out.append("".join(t.text or "" for t in el.iter(f"{_MAIN}t")))
                el.clear()
    return out


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    try:
        handle = zf.open("xl/styles.xml")
    except KeyError:
        return set()
    custom_dates: set[int] = set()
    styles: list[int] = []
    with handle:
        in_xfs = False
        for event, el in iterparse(handle, events=("start", "end")):
            if el.tag == f"{_MAIN}numFmt" and event == "end":
                code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", el.get("formatCode", ""))
                if re.search(r"[dmyhs]", code, re.IGNORECASE):
                    custom_dates.add(int(el.get("numFmtId")))
            elif el.tag == f"{_MAIN}cellXfs":
                in_xfs = event == "start"
            elif el.tag == f"{_MAIN}xf" and event == "end" and in_xfs:
                styles.append(int(el.get("numFmtId", "0")))
    return {i for i, fmt in enumerate(styles) if fmt in _DATE_FORMAT_IDS or fmt in custom_dates}


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    with zf.open("xl/workbook.xml") as handle:
        first = next(
            el for _, el in iterparse(handle) if el.tag == f"{_MAIN}sheet"
        )
        rid = first.get(f"{_REL}id")
    with zf.open("xl/_rels/workbook.xml.rels") as handle:
        for _, el in iterparse(handle):
            if el.tag == f"{_PKG_REL}Relationship" and el.get("Id") == rid:
                target = el.get("Target")
                break
    target = target.lstrip("/")
    return target if target.startswith("xl/") else f"xl/{target}"


def _number_text(raw: str) -> str:
    value = float(raw)
    if value.is_integer() and abs(value) < 1e21:
        return str(int(value))
    return repr(value)


def _date_text(raw: str) -> str:
    serial = float(raw)
    stamp = _EXCEL_EPOCH + dt.timedelta(days=serial)
    stamp = (stamp + dt.timedelta(microseconds=500_000)).replace(microsecond=0)
    return stamp.strftime("%Y-%m-%d %H:%M:%S")


def _sheet_rows(zf: zipfile.ZipFile, sheet: str, shared: list[str], dates: set[int]):
    """(row number, {column index: text}) for every row element of the sheet."""
    with zf.open(sheet) as handle:
        for _, el in iterparse(handle):
            if el.tag != f"{_MAIN}row":
                continue
            cells: dict[int, str] = {}
            for c in el.iter(f"{_MAIN}c"):
                kind = c.get("t", "n")
                v = c.find(f"{_MAIN}v")
                if kind == "inlineStr":
                    node = c.find(f"{_MAIN}is")
                    text = "".join(t.text or "" for t in node.iter(f"{_MAIN}t")) if node is not None else None
                elif v is None or v.text is None:
                    text = None
                elif kind == "s":
                    text = shared[int(v.text)]
                elif kind in ("str", "e"):
                    text = v.text
                elif kind == "d":
                    text = v.text.replace("T", " ")[:19]
                elif kind == "b":
                    text = "True" if v.text == "1" else "False"
                elif int(c.get("s", "0")) in dates:
                    text = _date_text(v.text)
                else:
                    text = _number_text(v.text)
                if text is not None:
                    cells[_column_index(c.get("r"))] = text
            yield int(el.get("r")), cells
            el.clear()


def _workbook_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["archive_path", "row_no", *BUSINESS_COLUMNS, "rejected"]
    for batch in batches:
        for path, content in zip(batch["archive_path"], batch["content"]):
            reject = pd.DataFrame([[path, None, *([None] * len(BUSINESS_COLUMNS)), True]], columns=cols)
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as outer:
                    member = chosen_member([i.filename for i in outer.infolist()])
                    if member is None:
                        yield reject
                        continue
                    book = zipfile.ZipFile(io.BytesIO(outer.read(member)))
            except zipfile.BadZipFile:
                # An unreadable archive or workbook is rejected like one without a workbook.
                yield reject
                continue
            with book:
                shared = _shared_strings(book)
                dates = _date_styles(book)
                rows = _sheet_rows(book, _first_sheet_path(book), shared, dates)
                header_row = next(rows, None)
                if header_row is None:
                    continue
                names = {text: idx for idx, text in sorted(header_row[1].items(), reverse=True)}
                wanted = [names.get(h) for h in EXPORT_HEADERS]
                buffer = []
                for row_number, cells in rows:
                    buffer.append(
                        [path, row_number - 1, *[cells.get(i) if i is not None else None for i in wanted], False]
                    )
                    if len(buffer) >= _BATCH_ROWS:
                        yield _rows_frame(buffer, cols)
                        buffer = []
                if buffer:
                    yield _rows_frame(buffer, cols)


def _rows_frame(rows: list, cols: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=cols)
    frame["row_no"] = frame["row_no"].astype("Int32")
    return frame


def expand_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """Workbook rows of every archive plus one ``rejected`` row per archive without a workbook."""
    listing = spread_files(spark, archives.select("archive_path", "content"))
    return listing.mapInPandas(_workbook_batches, ROWS_SCHEMA)


def store_archives(spark: SparkSession, archives: DataFrame, path: str) -> DataFrame:
    """Expand the archives once and store rows and rejects together at `path`."""
    return store_table(expand_archives(spark, archives), path)


def workbook_rows(expanded: DataFrame) -> DataFrame:
    """The invoice-line rows of archives that hold a workbook."""
    return expanded.where(~F.col("rejected")).drop("rejected")


def archive_rejects(expanded: DataFrame) -> DataFrame:
    """Paths of archives that hold no workbook."""
    return expanded.where(F.col("rejected")).select("archive_path")
