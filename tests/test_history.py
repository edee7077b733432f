"""The consolidated history against SQL over what each source gives, and similar products against SQL."""

from __future__ import annotations

import numpy as np
import pytest

from tests.oracle import assert_matches
from tillroll import jobs
from tillroll.operators.conform import CLEAN_SALES_SQL
from tillroll.operators.deliveries import UPSERT_FILE_DELIVERIES_SQL
from tillroll.plans import history, similarity
from tillroll.sources.landed import read_export_files, read_invoice_lines, read_retail_archives

# Canonical accounts: outer spaces, a trailing ".0" and leading zeros removed.
CANONICAL = r"regexp_replace(regexp_replace(trim(customer_id, ' '), '\.0$', ''), '^0+(.)', '\1')"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_equals_sql_over_every_source(spark, data_root, scratch, folder):
    tables = str(data_root / folder)
    made = history.consolidate(
        spark, read_invoice_lines(spark, tables), read_invoice_lines(spark, tables, "club_lines"), read_export_files(spark, tables),
        read_retail_archives(spark, tables), f"{scratch}/history",
    )
    jobs.read_export_csv(spark, tables).write.parquet(f"{scratch}/export")
    jobs.archive_workbook_rows(spark, tables).write.parquet(f"{scratch}/archive")
    landed = lambda name: UPSERT_FILE_DELIVERIES_SQL.replace("FROM invoice_lines", f"FROM '{tables}/{name}.parquet'")
    files = lambda name, path: (
        f"SELECT * EXCLUDE ({path}, {number}), {path} AS source_file, NULL::TIMESTAMP AS received_at FROM '{scratch}/{name}/*.parquet'"
        if (number := {"export": "record_no", "archive": "row_no"}[name]) else ""
    )
    parts = {"landed": landed("invoice_lines"), "club": landed("club_lines"), "export": files("export", "file_path"), "archive": files("archive", "archive_path")}
    columns = ", ".join(history.HISTORY_COLUMNS[2:])
    sql = " UNION ALL ".join(
        f"SELECT '{name}' AS source, source_file AS origin, {columns} FROM ("
        + CLEAN_SALES_SQL.replace("FROM invoice_lines", f"FROM (SELECT * REPLACE ({CANONICAL} AS customer_id) FROM ({lines}))") + ")"
        for name, lines in parts.items()
    )
    assert_matches(made.lines, tables, sql)
    counts = {r["source"]: r for r in made.counts.collect()}
    assert counts.keys() == parts.keys()
    assert all(r.lines_read == r.lines_kept + r.lines_dropped and r.lines_kept > 0 for r in counts.values())
    assert counts["landed"].lines_read == read_invoice_lines(spark, tables).count()
    assert sum(r.lines_kept for r in counts.values()) == made.lines.count()
    assert {r["source"] for r in made.refused.collect()} == {"export", "archive"}


@pytest.mark.parametrize("folder,cells", [("sf0.001", None), ("odd", 500_000)])
def test_similar_products_match_sql(spark, data_root, monkeypatch, folder, cells):
    if cells:  # the matrix in several blocks and shards
        monkeypatch.setattr(similarity, "BLOCK_CELLS", cells)
        monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 5000)
    tables = str(data_root / folder)
    assert_matches(jobs.similar_products_jaccard(spark, tables), tables, similarity.SIMILAR_PRODUCTS_SQL)


def test_similar_products_of_no_sales(spark, small_tables_dir):
    sales = jobs.clean_sales(spark, small_tables_dir)
    assert similarity.similar_products(sales.where("false")).count() == 0


@pytest.mark.parametrize("first,lines", [(0, 9), (3, 4)])
def test_shared_customers_are_counted_line_by_line(monkeypatch, first, lines):
    # Counting must stay within a line of the matrix: reaching all over it is what made large catalogues slow.
    monkeypatch.setattr(np, "ix_", None)
    baskets = [np.array(b) for b in ([4, 0, 8], [8], [3, 4, 5, 6, 8], [4, 0])]
    shared = np.ones((lines, 9), np.int32)
    similarity.add_baskets(shared, first, baskets)
    expected = [[1 + sum(a in b and c in b for b in baskets) for c in range(9)] for a in range(first, first + lines)]
    assert shared.tolist() == expected
