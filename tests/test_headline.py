"""Headline reports against independent DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from tillroll import jobs
from tillroll.operators import conform, rollups
from tillroll.plans import headline

CASES = [
    ("conform_lines", conform.CONFORM_LINES_SQL, False),
    ("clean_sales", conform.CLEAN_SALES_SQL, False),
    ("cleaning_audit", conform.CLEANING_AUDIT_SQL, False),
    ("quarantine_invalid_lines", conform.QUARANTINE_INVALID_LINES_SQL, False),
    ("invoice_count", headline.INVOICE_COUNT_SQL, False),
    ("customer_count", headline.CUSTOMER_COUNT_SQL, False),
    ("total_revenue", headline.TOTAL_REVENUE_SQL, False),
    ("top_products", headline.TOP_PRODUCTS_SQL, True),
    ("top_customers", headline.TOP_CUSTOMERS_SQL, True),
    ("top_export_countries", headline.TOP_EXPORT_COUNTRIES_SQL, True),
    ("average_invoice_value", headline.AVERAGE_INVOICE_VALUE_SQL, False),
    ("basket_size_stats", headline.BASKET_SIZE_STATS_SQL, False),
    ("revenue_by_month", headline.REVENUE_BY_MONTH_SQL, True),
    ("raw_invoice_flags", headline.RAW_INVOICE_FLAGS_SQL, False),
    ("credit_note_rate", headline.CREDIT_NOTE_RATE_SQL, False),
    ("top_lines", headline.TOP_LINES_SQL, True),
    ("invoices_with_customer_profile", headline.INVOICES_WITH_CUSTOMER_PROFILE_SQL, True),
    ("top_customers_per_country", headline.TOP_CUSTOMERS_PER_COUNTRY_SQL, True),
    ("kpi_summary", headline.KPI_SUMMARY_SQL, False),
    ("sales_rollup", rollups.SALES_ROLLUP_SQL, False),
    ("invoice_totals", rollups.INVOICE_TOTALS_SQL, False),
    ("customer_totals", rollups.CUSTOMER_TOTALS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, name, sql, ordered):
    df = getattr(jobs, name)(spark, tables_dir)
    assert_matches(df, tables_dir, sql, ordered)
