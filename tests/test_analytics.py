"""Quality, calendar, customer and product reports against DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from tillroll import jobs
from tillroll.operators import deliveries
from tillroll.plans import calendar, customers, products, quality

CASES = [
    ("invalid_value_report", quality.INVALID_VALUE_REPORT_SQL),
    ("duplicate_lines_report", quality.DUPLICATE_LINES_REPORT_SQL),
    ("description_variants", quality.DESCRIPTION_VARIANTS_SQL),
    ("customer_id_variants", quality.CUSTOMER_ID_VARIANTS_SQL),
    ("country_name_variants", quality.COUNTRY_NAME_VARIANTS_SQL),
    ("file_delivery_audit", deliveries.FILE_DELIVERY_AUDIT_SQL),
    ("upsert_file_deliveries", deliveries.UPSERT_FILE_DELIVERIES_SQL),
    ("anonymous_sales_summary", quality.ANONYMOUS_SALES_SUMMARY_SQL),
    ("revenue_by_year_month", calendar.REVENUE_BY_YEAR_MONTH_SQL),
    ("daily_sales", calendar.DAILY_SALES_SQL),
    ("revenue_by_country_month", calendar.REVENUE_BY_COUNTRY_MONTH_SQL),
    ("revenue_rollup_country_year", calendar.REVENUE_ROLLUP_COUNTRY_YEAR_SQL),
    ("country_month_pivot", calendar.COUNTRY_MONTH_PIVOT_SQL),
    ("running_revenue_by_day", calendar.RUNNING_REVENUE_BY_DAY_SQL),
    ("month_over_month_growth", calendar.MONTH_OVER_MONTH_GROWTH_SQL),
    ("moving_avg_daily_revenue", calendar.MOVING_AVG_DAILY_REVENUE_SQL),
    ("hourly_weekday_profile", calendar.HOURLY_WEEKDAY_PROFILE_SQL),
    ("revenue_share_by_country", calendar.REVENUE_SHARE_BY_COUNTRY_SQL),
    ("customers_multi_country", customers.CUSTOMERS_MULTI_COUNTRY_SQL),
    ("customer_rfm", customers.CUSTOMER_RFM_SQL),
    ("rfm_scores", customers.RFM_SCORES_SQL),
    ("cohort_retention", customers.COHORT_RETENTION_SQL),
    ("repeat_purchase_rate", customers.REPEAT_PURCHASE_RATE_SQL),
    ("interpurchase_gap", customers.INTERPURCHASE_GAP_SQL),
    ("new_vs_returning_by_month", customers.NEW_VS_RETURNING_BY_MONTH_SQL),
    ("revenue_pareto", customers.REVENUE_PARETO_SQL),
    ("basket_size_distribution", products.BASKET_SIZE_DISTRIBUTION_SQL),
    ("invoice_value_percentiles", products.INVOICE_VALUE_PERCENTILES_SQL),
    ("price_points_by_product", products.PRICE_POINTS_BY_PRODUCT_SQL),
    ("top_products_by_revenue", products.TOP_PRODUCTS_BY_REVENUE_SQL),
    ("top_products_per_country", products.TOP_PRODUCTS_PER_COUNTRY_SQL),
    ("product_monthly_units", products.PRODUCT_MONTHLY_UNITS_SQL),
    ("non_product_revenue", products.NON_PRODUCT_REVENUE_SQL),
    ("product_returns", products.PRODUCT_RETURNS_SQL),
    ("net_revenue_by_customer", products.NET_REVENUE_BY_CUSTOMER_SQL),
    ("returns_without_sale", products.RETURNS_WITHOUT_SALE_SQL),
    ("product_pairs", products.PRODUCT_PAIRS_SQL),
    ("product_association_rules", products.PRODUCT_ASSOCIATION_RULES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, tables_dir, name, sql):
    df = getattr(jobs, name)(spark, tables_dir)
    assert_matches(df, tables_dir, sql, ordered=name in {"product_pairs", "top_products_by_revenue"})
