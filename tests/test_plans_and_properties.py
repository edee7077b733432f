"""Plan shapes that matter at scale, and properties that tie reports together."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.functions import parse_invoice_ts, parse_price, parse_quantity
from tillroll.operators.conform import sales_from_raw
from tillroll.plans import headline
from tillroll.sources.landed import read_invoice_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_planned_as_take_ordered(spark, small_tables_dir):
    assert "TakeOrderedAndProject" in _plan(jobs.top_customers(spark, small_tables_dir))
    assert "TakeOrderedAndProject" in _plan(jobs.top_lines(spark, small_tables_dir))


def test_rank_filter_limits_groups_before_the_shuffle(spark, small_tables_dir):
    plan = _plan(jobs.top_customers_per_country(spark, small_tables_dir))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan


def test_no_python_after_ingest_and_scans_are_pruned(spark, small_tables_dir):
    for name in ("top_customers", "kpi_summary", "daily_sales", "revenue_pareto", "product_pairs"):
        plan = _plan(getattr(jobs, name)(spark, small_tables_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, name
    scan = _plan(jobs.total_revenue(spark, small_tables_dir))
    assert "ReadSchema: struct<quantity:string,unit_price:string,customer_id:string>" in scan


def test_reports_add_up(spark, tables_dir):
    total = jobs.total_revenue(spark, tables_dir).first()["revenue"]
    by_month = jobs.revenue_by_month(spark, tables_dir).agg(F.sum("revenue")).first()[0]
    by_invoice = jobs.invoices_with_customer_profile(spark, tables_dir).agg(F.sum("invoice_total")).first()[0]
    by_country = jobs.country_month_pivot(spark, tables_dir).agg(F.sum("total")).first()[0]
    assert total == by_month == by_invoice == by_country


def test_results_do_not_depend_on_partitioning(spark, small_tables_dir):
    raw = read_invoice_lines(spark, small_tables_dir)
    for parts in (1, 7):
        a = headline.kpi_summary(raw.repartition(parts)).first()
        b = headline.kpi_summary(raw).first()
        assert a == b
        x = headline.top_customers_per_country(sales_from_raw(raw.repartition(parts))).collect()
        y = headline.top_customers_per_country(sales_from_raw(raw)).collect()
        assert x == y


# Reference readings of the landed text, written independently with Python's re and datetime.
def _quantity(text):
    if text is None or not re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return None
    value = int(text.strip(" "))
    return value if -(2**63) <= value < 2**63 else None


def _price(text):
    if text is None or not re.fullmatch(r" *[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4}) *", text):
        return None
    value = Decimal(text.strip(" "))
    return value if abs(value) < Decimal(10) ** 10 else None


def _timestamp(text):
    if text is None:
        return None
    for pattern, layout in (
        (r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
        (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}", "%m/%d/%Y %H:%M"),
    ):
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, layout)
            except ValueError:
                return None
    return None


_pieces = st.sampled_from([" ", "+", "-", "0", "1", "9", "12", ".", ".5", "00", "abc", ",", "NaN", "7"])
_texts = st.one_of(st.none(), st.lists(_pieces, max_size=6).map("".join))
_dates = st.one_of(
    st.none(),
    st.builds(
        lambda y, m, d, h, mi, s: f"{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
        st.integers(1999, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
        st.integers(0, 60), st.integers(0, 60),
    ),
    st.builds(
        lambda m, d, y, h, mi: f"{m}/{d}/{y} {h}:{mi:02d}",
        st.integers(0, 13), st.integers(0, 32), st.integers(1999, 2030), st.integers(0, 25), st.integers(0, 60),
    ),
    st.sampled_from(["n/a", "", "2023-02-30 10:00:00", "2024-02-29 23:59:59", " 2023-01-01 10:00:00"]),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(_texts, _texts, _dates), min_size=1, max_size=40))
def test_parsing_matches_a_reference_reading(spark, rows):
    df = spark.createDataFrame(rows, "q string, p string, d string")
    got = df.select(parse_quantity("q"), parse_price("p"), parse_invoice_ts("d")).collect()
    for (q, p, d), row in zip(rows, got):
        assert row[0] == _quantity(q), q
        assert row[1] == _price(p), p
        assert row[2] == _timestamp(d), d
