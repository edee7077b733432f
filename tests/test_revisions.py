"""Revised revenue, re-delivered lines and matched returns against plain restatements."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.oracle import assert_matches
from tillroll import jobs
from tillroll.plans import returns, revisions
from tillroll.operators.conform import conform_lines
from tillroll.plans.returns import match_returns
from tillroll.sources.landed import read_invoice_lines


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revisions_and_changes_match_sql(spark, data_root, folder):
    tables = str(data_root / folder)
    assert_matches(jobs.revenue_revisions(spark, tables), tables, revisions.REVENUE_REVISIONS_SQL)
    assert_matches(jobs.redelivery_changes(spark, tables), tables, revisions.REDELIVERY_CHANGES_SQL)


def unit_by_unit(lines: list[tuple]) -> tuple[dict, dict]:
    """Purchases and uncovered returns, with every single unit on a list of its own pair."""
    moments = defaultdict(lambda: [0, 0])
    for customer, code, at, quantity in lines:
        moments[customer, code, at][quantity < 0] += abs(quantity)
    units, bought, uncovered = defaultdict(list), {}, {}
    for (customer, code, at), (sold, back) in sorted(moments.items()):
        if sold:
            bought[customer, code, at] = [sold, 0, None]
        units[customer, code] += [at] * sold
        for _ in range(back):
            if units[customer, code]:
                purchase = bought[customer, code, units[customer, code].pop()]
                purchase[1:] = purchase[1] + 1, at
            else:
                uncovered[customer, code, at] = uncovered.get((customer, code, at), 0) + 1
    return {k: tuple(v) for k, v in bought.items()}, uncovered


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matched_returns_equal_a_stack_of_units(spark, data_root, folder):
    typed = jobs.conform_lines(spark, str(data_root / folder))
    rows = typed.where("unit_price > 0 AND customer_id <> '' AND stock_code IS NOT NULL AND quantity IS NOT NULL AND invoice_ts IS NOT NULL")
    lines = [(r.customer_id, r.stock_code, r.invoice_ts, r.quantity) for r in rows.collect()]
    check_matching(returns.match_returns(typed), lines)
    found = jobs.returns_matched_to_purchases(spark, str(data_root / folder))
    assert found.count() == len(unit_by_unit(lines)[0])


def test_matching_many_returns_of_few_products(spark):
    # Made-up lines: three accounts that keep buying and returning the same two products.
    lines = [(f"c{k % 3}", f"p{k % 2}", f"2023-01-{1 + k * 7 % 28:02} 10:00:00", (k * 37 % 11) - 5) for k in range(400)]
    table = spark.createDataFrame([(*x, 1) for x in lines], "customer_id string, stock_code string, t string, quantity long, p int")
    typed = table.selectExpr("*", "CAST(t AS TIMESTAMP_NTZ) AS invoice_ts", "CAST(p AS DECIMAL(14,4)) AS unit_price").repartition(5)
    plain = [(c, s, r.invoice_ts, q) for (c, s, _, q), r in zip(lines, spark.createDataFrame([(x[2],) for x in lines], "t string").selectExpr("CAST(t AS TIMESTAMP_NTZ) AS invoice_ts").collect())]
    check_matching(returns.match_returns(typed), plain)
    assert returns.match_returns(typed.limit(0)).count() == 0


def check_matching(matched, lines: list[tuple]) -> None:
    bought, uncovered = unit_by_unit(lines)
    assert uncovered and any(v[1] for v in bought.values())
    matched = matched.cache()
    found = returns.purchases(matched).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == bought and len(found) == len(bought)
    left = returns.uncovered_returns(matched).collect()
    assert {tuple(r)[:3]: r.uncovered_units for r in left} == uncovered
    matched.unpersist()


def test_returns_read_the_lines_once(spark, small_tables_dir):
    # As for tables too large to broadcast, and with a plan that shows which steps share a shuffle.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        matched = match_returns(conform_lines(read_invoice_lines(spark, small_tables_dir)))
        assert matched._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    finally:
        for name in settings:
            spark.conf.unset(name)
