"""Customer features over time, price and volume effects and the shareable extract against SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from tillroll import jobs
from tillroll.operators.conform import sales_from_raw
from tillroll.plans import customer_history, price_volume, shareable
from tillroll.schema import RAW_SCHEMA

CASES = [
    ("customer_feature_history", customer_history.CUSTOMER_FEATURE_HISTORY_SQL),
    ("revenue_bridge_by_product", price_volume.REVENUE_BRIDGE_SQL),
    ("shareable_sales_extract", shareable.SHAREABLE_SALES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, folder, name, sql):
    tables = str(data_root / folder)
    assert_matches(getattr(jobs, name)(spark, tables), tables, sql)


def test_empty_tables_give_empty_results(spark):
    raw = spark.createDataFrame([], RAW_SCHEMA)
    assert customer_history.customer_feature_history(raw).count() == 0
    assert price_volume.revenue_bridge_by_product(sales_from_raw(raw)).count() == 0
    assert shareable.shareable_sales(sales_from_raw(raw)).count() == 0


def _lines(spark, rows):
    """Made-up landed lines from (source_file, received_at, customer, invoice, code, date, quantity)."""
    table = spark.createDataFrame(rows, "source_file string, r string, customer_id string, invoice_no string, stock_code string, d string, quantity string")
    return table.selectExpr(
        "invoice_no", "stock_code", "'thing' AS description", "quantity", "d || ' 10:00:00' AS invoice_date", "'1.00' AS unit_price",
        "customer_id", "'France' AS country", "source_file", "CAST(r AS TIMESTAMP_NTZ) AS received_at",
    )


def test_a_replaced_sale_leaves_the_books_from_the_month_of_its_correction(spark):
    raw = _lines(spark, [
        ("a", "2023-01-20", "c1", "i1", "p1", "2023-01-10", "5"),
        ("a", "2023-01-20", "c1", "i2", "p2", "2023-01-15", "7"),
        ("a", "2023-03-05", "c1", "i1", "p1", "2023-01-10", "4"),
        ("b", "2023-02-03", "c2", "i3", "p1", "2023-02-01", "1"),
        ("c", "2023-06-30", "c2", "i4", "p1", "2023-04-20", "2"),
    ])
    found = {(r.customer_id, str(r.known_month)): tuple(r)[2:] for r in customer_history.customer_feature_history(raw).collect()}
    assert {k: tuple(map(lambda v: v if v is None else int(v), v)) for k, v in found.items()} == {
        ("c1", "2023-01-01"): (12, 2, 2, 17, 0),
        ("c1", "2023-02-01"): (12, 2, 2, 45, 0),
        ("c1", "2023-03-01"): (4, 1, 1, 81, 0),
        ("c1", "2023-06-01"): (4, 1, 1, 172, None),
        ("c2", "2023-02-01"): (1, 1, 1, 28, 2),
        ("c2", "2023-03-01"): (1, 1, 1, 59, 2),
        ("c2", "2023-06-01"): (3, 2, 1, 72, None),
    }


def test_every_published_figure_covers_enough_customers(spark):
    # Six buyers of one product, two of another; the two alone are too few for any remainder.
    raw = _lines(spark, [("a", "2023-01-20", f"c{k}", f"i{k}", "p1" if k < 6 else "p2", "2023-01-10", "1") for k in range(8)])
    rows = shareable.shareable_sales(sales_from_raw(raw)).collect()
    assert [(r.stock_code, r.customers, r.units) for r in rows] == [("p1", 6, 6)]
