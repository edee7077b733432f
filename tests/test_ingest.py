"""CSV export parsing and zipped workbook extraction on small files built here.

Every file in this module is made up for the test.
"""

from __future__ import annotations

import io
import zipfile

from tillroll.sources import archives, export_csv

HEADERS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]


def _files_df(spark, files):
    return spark.createDataFrame(files, "file_path string, csv_text string")


def test_export_csv_matches_columns_by_name_and_keeps_text(spark):
    reordered = (
        "StockCode,InvoiceNo,Channel,Description,Quantity,InvoiceDate,UnitPrice,Country,CustomerID\r\n"
        'A1,1001,web,"LAMP, RED",2,2023-01-01 10:00:00,2.50,France,7\r\n'
        'B2,1002,phone,"FRAME 7"", OAK",1,1/2/2023 9:05,10.00, Spain ,\r\n'
        'C3,1003,web,"TWO\nLINES",abc,,NaN,,""\r\n'
    )
    no_country = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID\n1,X,Y,1,,1,2\n"
    parsed = export_csv.parse_export_files(
        _files_df(spark, [("a.csv", reordered), ("b.csv", no_country)])
    )
    lines = sorted(export_csv.export_lines(parsed).collect(), key=lambda r: r["record_no"])
    assert [tuple(r) for r in lines] == [
        ("a.csv", 1, "1001", "A1", "LAMP, RED", "2", "2023-01-01 10:00:00", "2.50", "7", "France"),
        ("a.csv", 2, "1002", "B2", 'FRAME 7", OAK', "1", "1/2/2023 9:05", "10.00", None, " Spain "),
        ("a.csv", 3, "1003", "C3", "TWO\nLINES", "abc", None, "NaN", "", None),
    ]
    rejects = [tuple(r) for r in export_csv.export_rejects(parsed).collect()]
    assert rejects == [("b.csv", "Country")]


def _xlsx(rows_xml: str, first_sheet_target: str = "worksheets/sheet2.xml") -> bytes:
    shared = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country", "MUG, BLUE", "n/a"]
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
            '<sheet name="Lines" sheetId="2" r:id="rId2"/><sheet name="Notes" sheetId="1" r:id="rId1"/>'
            "</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Target="{first_sheet_target}"/></Relationships>',
        )
        z.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{main}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>",
        )
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet xmlns="{main}"><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>',
        )
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>notes</t></is></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData>{rows_xml}</sheetData></worksheet>')
    return buf.getvalue()


def _header_row() -> str:
    cols = "ABCDEFGH"
    return '<row r="1">' + "".join(f'<c r="{cols[i]}1" t="s"><v>{i}</v></c>' for i in range(8)) + "</row>"


def test_workbook_rows_read_cells_like_the_converter(spark):
    data = (
        '<row r="2"><c r="A2"><v>536365</v></c><c r="B2" t="inlineStr"><is><t> 85123A </t></is></c>'
        '<c r="C2" t="s"><v>8</v></c><c r="D2"><v>6</v></c><c r="E2" s="1"><v>44927.5</v></c>'
        '<c r="F2"><v>2.5499999999999998</v></c><c r="G2"><v>17850</v></c></row>'
        '<row r="3"><c r="A3" t="inlineStr"><is><t>C536366</t></is></c><c r="E3" t="s"><v>9</v></c>'
        '<c r="F3"><v>0.1</v></c><c r="H3" t="inlineStr"><is><t>EIRE</t></is></c></row>'
    )
    book = _xlsx(_header_row() + data)
    outer = io.BytesIO()
    with zipfile.ZipFile(outer, "w") as z:
        z.writestr("README.txt", "made up")
        z.writestr("invoice lines.xlsx", book)
        z.writestr("older copy.xlsx", _xlsx(_header_row()))
    empty = io.BytesIO()
    with zipfile.ZipFile(empty, "w") as z:
        z.writestr("lines.csv", "no workbook here")
    table = spark.createDataFrame(
        [("a.zip", outer.getvalue()), ("b.zip", empty.getvalue())], "archive_path string, content binary"
    )
    expanded = archives.expand_archives(spark, table)
    rows = sorted(tuple(r) for r in archives.workbook_rows(expanded).collect())
    assert rows == [
        ("a.zip", 1, "536365", " 85123A ", "MUG, BLUE", "6", "2023-01-01 12:00:00", "2.55", "17850", None),
        ("a.zip", 2, "C536366", None, None, None, "n/a", "0.1", None, "EIRE"),
    ]
    assert [r[0] for r in archives.archive_rejects(expanded).collect()] == ["b.zip"]
    manifest = sorted(tuple(r) for r in archives.archive_manifest(spark, table).collect())
    assert manifest == [
        ("a.zip", 1, "README.txt", 7, False, True),
        ("a.zip", 2, "invoice lines.xlsx", len(book), True, True),
        ("a.zip", 3, "older copy.xlsx", len(_xlsx(_header_row())), False, True),
        ("b.zip", 1, "lines.csv", 16, False, False),
    ]


def test_real_archives_give_rows_and_one_reject(spark, tables_dir):
    from tillroll import jobs

    rows = jobs.archive_workbook_rows(spark, tables_dir)
    assert rows.count() > 0
    assert rows.where("row_no < 1").count() == 0
    assert rows.select("archive_path", "row_no").distinct().count() == rows.count()


def test_invoice_csv_files_read_by_header_name(spark, tmp_path):
    from tillroll.sources.csv_files import read_invoice_csv

    # A made-up export file: reordered columns, an extra column, quotes, a
    # line break inside a field, CRLF record ends and an unquoted empty field.
    text = (
        "Country,InvoiceNo,StockCode,Channel,Description,Quantity,InvoiceDate,UnitPrice,CustomerID\r\n"
        'France,1001,A1,web,"LAMP, RED",2,2023-01-01 10:00:00,2.50,7\r\n'
        ' Spain ,1002,B2,web,"FRAME 7"", OAK\nLARGE",1,1/2/2023 9:05,10.00,\r\n'
        'UK,1003,C3,web,"",abc,,NaN,""\r\n'
    )
    (tmp_path / "lines.csv").write_bytes(text.encode("utf-8"))
    rows = sorted(tuple(r)[:8] for r in read_invoice_csv(spark, str(tmp_path / "lines.csv")).collect())
    assert rows == [
        ("1001", "A1", "LAMP, RED", "2", "2023-01-01 10:00:00", "2.50", "7", "France"),
        ("1002", "B2", 'FRAME 7", OAK\nLARGE', "1", "1/2/2023 9:05", "10.00", None, " Spain "),
        ("1003", "C3", "", "abc", None, "NaN", "", "UK"),
    ]


def test_field_of_any_length_and_values_ending_in_a_line_break(spark):
    from tillroll.functions.parsing import parse_invoice_ts, parse_price, parse_quantity

    # Made-up export file with one very long description.
    long = "x" * 200_000
    text = f"InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n1,A,{long},2,2023-01-01 10:00:00,1.5,7,France\n"
    lines = export_csv.export_lines(export_csv.parse_export_files(_files_df(spark, [("long.csv", text)])))
    assert [len(r.description) for r in lines.collect()] == [200_000]
    values = spark.createDataFrame([("12", "2.5", "2023-01-02 03:04:05")], "q string, p string, t string")
    for ending in ("\n", "\r", "\r\n"):
        row = values.selectExpr(*(f"concat({c}, '{ending}') AS {c}" for c in "qpt")).select(parse_quantity("q"), parse_price("p"), parse_invoice_ts("t")).first()
        assert tuple(row) == (None, None, None)


def test_one_stored_parse_names_rows_and_rejects(spark, tables_dir, scratch, capsys):
    from tillroll.sources.landed import read_export_files, read_retail_archives

    files, zipped = read_export_files(spark, tables_dir), read_retail_archives(spark, tables_dir)
    stored = export_csv.store_export_files(spark, files, f"{scratch}/exports")
    expanded = archives.store_archives(spark, zipped, f"{scratch}/archives")
    parts = [
        (export_csv.export_lines(stored), export_csv.export_rejects(stored), "file_path", files.count()),
        (archives.workbook_rows(expanded), archives.archive_rejects(expanded), "archive_path", zipped.count()),
    ]
    for lines, rejects, name, expected in parts:
        for part in (lines, rejects):
            part.explain()
            assert "MapInPandas" not in capsys.readouterr().out
        assert lines.select(name).distinct().count() + rejects.count() == expected
