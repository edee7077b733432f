"""Approximate reports stay within their error allowances of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators.conform import sales_from_raw
from tillroll.sources.landed import read_invoice_lines


def _sales(spark, tables_dir):
    return sales_from_raw(read_invoice_lines(spark, tables_dir))


def test_customers_by_country_within_five_percent(spark, tables_dir):
    exact = {
        r[0]: r[1]
        for r in _sales(spark, tables_dir).groupBy("country").agg(F.count_distinct("customer_id")).collect()
    }
    approx = {r[0]: r[1] for r in jobs.approx_customers_by_country(spark, tables_dir).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        if v <= 100:
            assert approx[k] == v
        else:
            assert abs(approx[k] - v) <= 0.05 * v


def test_distinct_products_by_month_within_five_percent(spark, tables_dir):
    sales = _sales(spark, tables_dir).where("invoice_ts IS NOT NULL")
    exact = {
        (r[0], r[1]): r[2]
        for r in sales.groupBy(F.year("invoice_ts"), F.month("invoice_ts"))
        .agg(F.count_distinct("stock_code"))
        .collect()
    }
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_products_by_month(spark, tables_dir).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_invoice_value_quantiles_within_one_percent_of_rank(spark, tables_dir):
    exact = jobs.invoice_value_percentiles(spark, tables_dir).first()
    approx = jobs.approx_invoice_value_quantiles(spark, tables_dir).first()
    totals = sorted(
        r[1] for r in _sales(spark, tables_dir).groupBy("invoice_no").agg(F.sum("line_amount")).collect()
    )
    n = len(totals)
    assert approx["invoices"] == exact["invoices"] == n
    for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        import math

        target = math.ceil(p * n)
        ranks = [i + 1 for i, t in enumerate(totals) if t == approx[name]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_frequent_products_thresholds(spark, tables_dir):
    sales = _sales(spark, tables_dir)
    n = sales.count()
    exact = {r[0]: r[1] for r in sales.groupBy("stock_code").count().collect() if r[0] is not None}
    found = {r[0]: r[1] for r in jobs.approx_frequent_products(spark, tables_dir).collect()}
    for code, count in exact.items():
        if count >= 0.005 * n:
            assert code in found
        if count < 0.0025 * n:
            assert code not in found
    for code, est in found.items():
        assert abs(est - exact[code]) <= 0.0005 * n
