"""The headline reports on a seventeen-line table of awkward cases, order included.

The lines are made up for the test: duplicates, a renamed product, a quoted
description, sub-cent and zero prices, a NULL stock code, both date layouts,
a missing date, an anonymous sale, credit notes with both prefixes and a
NULL invoice number.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from tillroll.operators.conform import clean_sales, cleaning_audit, conform_lines
from tillroll.plans import headline

LINES = [
    ("1001", "A1", "MUG", "2", "2010-12-01 08:26:00", "2.50", "1", "United Kingdom"),
    ("1001", "A1", "MUG", "2", "2010-12-01 08:26:00", "2.50", "1", "United Kingdom"),
    ("1001", "B2", "LAMP, RED", "1", "2010-12-01 08:26:00", "10.00", "1", "United Kingdom"),
    ("1002", "A1", "BLUE MUG", "4", "2011-12-05 09:00:00", "2.50", "2", "France"),
    ("1003", "B2", "LAMP, RED", "1", "1/10/2011 10:00", "10.00", "3", "France"),
    ("1004", "B2", "LAMP, RED", "1", "2011-01-11 10:00:00", "10.00", "4", "France"),
    ("1005", "C3", 'FRAME 7", OAK', "1", "2011-01-12 10:00:00", "10.00", "5", "France"),
    ("1006", "D4", "PIN", "1", "2011-02-01 11:00:00", "0.005", "2", "Spain"),
    ("1006", "D4", "PIN", "1", "2011-02-01 11:00:00", "0.005", "2", "Spain"),
    ("1007", None, None, "3", "2011-02-02 12:00:00", "1.00", "6", "Spain"),
    ("1008", "A1", "MUG", "1", None, "2.50", "7", None),
    ("1009", "A1", "MUG", "5", "2011-03-01 09:00:00", "2.50", None, "Spain"),
    ("1010", "A1", "MUG", "5", "2011-03-01 09:00:00", "0.00", "1", "United Kingdom"),
    ("C1011", "A1", "MUG", "-2", "2011-03-02 09:00:00", "2.50", "1", "United Kingdom"),
    ("1012", "A1", "MUG", "-1", "2011-03-03 09:00:00", "0.00", None, "United Kingdom"),
    ("c1013", "A1", "MUG", "-1", "2011-03-03 09:30:00", "2.50", "1", "United Kingdom"),
    (None, "A1", "MUG", "1", "2011-03-04 09:00:00", "2.50", "1", "United Kingdom"),
]

SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity string, invoice_date string, "
    "unit_price string, customer_id string, country string, source_file string, received_at timestamp_ntz"
)


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame([(*r, "edge.csv", None) for r in LINES], SCHEMA)


@pytest.fixture(scope="module")
def sales(raw):
    return clean_sales(conform_lines(raw))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_kpi_summary_matches_single_reports(raw):
    assert rows(headline.kpi_summary(raw)) == [(9, 7, D("68.02"), D("7.56"), 0, 3, 1.22, 7.14)]


def test_scalars(raw, sales):
    assert rows(headline.invoice_count(sales)) == [(9,)]
    assert rows(headline.customer_count(sales)) == [(7,)]
    assert rows(headline.total_revenue(sales)) == [(D("68.02"),)]
    assert rows(headline.average_invoice_value(sales)) == [(D("7.56"),)]
    assert rows(headline.basket_size_stats(sales)) == [(0, 3, 1.22)]
    assert rows(headline.credit_note_rate(raw)) == [(14, 1, 7.14)]
    assert rows(cleaning_audit(raw)) == [(17, 12, 5)]


def test_rankings_in_order(sales):
    assert rows(headline.top_products(sales)) == [
        ("A1", "MUG", 6), ("A1", "BLUE MUG", 4), ("B2", "LAMP, RED", 3), (None, None, 3),
        ("D4", "PIN", 2), ("C3", 'FRAME 7", OAK', 1),
    ]
    assert rows(headline.top_customers(sales)) == [
        ("1", D("22.50"), 1), ("2", D("10.02"), 2), ("3", D("10.00"), 1), ("4", D("10.00"), 1),
        ("5", D("10.00"), 1), ("6", D("3.00"), 1), ("7", D("2.50"), 1),
    ]
    assert rows(headline.top_export_countries(sales)) == [
        ("France", D("40.00"), 4, 4), ("Spain", D("3.02"), 2, 2),
    ]
    assert rows(headline.revenue_by_month(sales)) == [
        (1, D("30.00"), 3), (12, D("30.00"), 2), (2, D("3.02"), 2), (3, D("2.50"), 0), (None, D("2.50"), 1),
    ]
    top3 = rows(headline.top_lines(sales, k=3))
    assert [r[0] for r in top3] == ["1001", "1002", "1003"]


def test_profile_and_country_ranks(sales):
    profile = rows(headline.invoices_with_customer_profile(sales))
    assert len(profile) == 9
    assert profile[:4] == [
        ("1", "1001", "United Kingdom", D("20.00"), D("22.50"), 1),
        ("1", None, "United Kingdom", D("2.50"), D("22.50"), 1),
        ("2", "1002", "France", D("10.00"), D("10.02"), 2),
        ("2", "1006", "Spain", D("0.02"), D("10.02"), 2),
    ]
    assert rows(headline.top_customers_per_country(sales)) == [
        ("7", None, D("2.50"), 1, 1), ("2", "France", D("10.00"), 1, 1), ("3", "France", D("10.00"), 1, 2),
        ("4", "France", D("10.00"), 1, 3), ("5", "France", D("10.00"), 1, 4), ("6", "Spain", D("3.00"), 1, 1),
        ("2", "Spain", D("0.02"), 2, 2), ("1", "United Kingdom", D("22.50"), 1, 1),
    ]


def test_empty_input_gives_one_row_of_zero_counts(spark):
    empty = spark.createDataFrame([], SCHEMA)
    sales = clean_sales(conform_lines(empty))
    assert rows(headline.invoice_count(sales)) == [(0,)]
    assert rows(headline.total_revenue(sales)) == [(None,)]
    assert rows(headline.basket_size_stats(sales)) == [(None, None, None)]
    assert rows(headline.credit_note_rate(empty)) == [(0, 0, None)]
    assert rows(headline.kpi_summary(empty)) == [(0, 0, None, None, None, None, None, None)]


def test_rounding_ties_to_even_for_credit_note_rate(spark):
    lines = [(f"{i}", "A", "X", "1", None, "1", "1", "UK", "f", None) for i in range(31)]
    lines.append(("C99", "A", "X", "-1", None, "1", "1", "UK", "f", None))
    raw = spark.createDataFrame(lines, SCHEMA)
    assert rows(headline.credit_note_rate(raw)) == [(32, 1, 3.12)]


def test_parsing_edges(spark):
    raw = spark.createDataFrame(
        [
            ("1", "A", "X", " 12 ", "2023-02-30 10:00:00", "1.00005", "007", "UK", "f", None),
            ("2", "A", "X", "1,000", "12/31/2023 23:59", " 2.5 ", "7", "UK", "f", None),
            ("3", "A", "X", "+3", "n/a", "NaN", "7.0", "UK", "f", None),
        ],
        SCHEMA,
    )
    typed = rows(conform_lines(raw).select("quantity", "invoice_ts", "unit_price", "customer_id"))
    import datetime as dt

    assert typed == [
        (12, None, None, "007"),
        (None, dt.datetime(2023, 12, 31, 23, 59), D("2.5000"), "7"),
        (3, None, None, "7.0"),
    ]
