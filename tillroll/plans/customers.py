"""Customer behaviour: countries, RFM, cohorts, repeat buying, gaps and concentration.

Customers grow with the data, so nothing here orders all customers in one
window: positions and running shares use the distributed global position
operator. Per-customer windows only ever see a customer's distinct months or
distinct purchase times, which the calendar bounds even for a hot account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.functions import money_sum, ratio_rounded
from tillroll.operators.conform import TYPED_AND_SALES_SQL as _S
from tillroll.operators.ranking_global import tile_of, with_global_position
from tillroll.operators.sessions import gap_stats


def customers_multi_country(sales: DataFrame) -> DataFrame:
    """Customers whose sales carry two or more distinct countries, with the sorted list."""
    pairs = sales.where(F.col("country").isNotNull()).select("customer_id", "country").distinct()
    return (
        pairs.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("countries"),
            F.array_sort(F.collect_list("country")).alias("country_list"),
        )
        .where(F.col("countries") >= 2)
    )


def customer_rfm(sales: DataFrame) -> DataFrame:
    """Recency in days before the latest sale, distinct invoices and total spend per customer."""
    per_invoice = sales.groupBy("customer_id", "invoice_no").agg(
        F.sum("line_amount").alias("revenue"), F.max("invoice_ts").alias("last_ts")
    )
    per_customer = per_invoice.groupBy("customer_id").agg(
        F.max("last_ts").alias("last_ts"),
        F.count("invoice_no").alias("frequency"),
        money_sum("revenue").alias("monetary"),
    )
    # The latest sale time is a scalar subquery, evaluated once.
    as_of = sales.agg(F.max("invoice_ts")).scalar()
    return per_customer.where(F.col("last_ts").isNotNull()).select(
        "customer_id",
        F.datediff(F.to_date(as_of), F.to_date("last_ts")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def rfm_scores(sales: DataFrame) -> DataFrame:
    """Quintile scores 1..5 for recency, frequency and monetary value, and the segment code.

    Each score tiles the customers in its own total order; positions come from
    a distributed sort, not a single-task window.
    """
    checkpoint_root(sales.sparkSession)
    # Materialised once: three sorts and a count read it.
    rfm = customer_rfm(sales).checkpoint(eager=True)
    n = rfm.agg(F.count(F.lit(1))).scalar()
    orders = {
        "r_score": [F.desc("recency_days"), F.asc("customer_id")],
        "f_score": [F.asc("frequency"), F.asc("customer_id")],
        "m_score": [F.asc("monetary"), F.asc("customer_id")],
    }
    scored = None
    for score, order in orders.items():
        positioned = with_global_position(rfm, order, "p")
        tiles = positioned.select("customer_id", tile_of("p", n, 5).alias(score))
        scored = tiles if scored is None else scored.join(tiles, "customer_id")
    return scored.select(
        "customer_id",
        "r_score",
        "f_score",
        "m_score",
        F.concat_ws("", "r_score", "f_score", "m_score").alias("segment"),
    )


def _customer_months(sales: DataFrame) -> DataFrame:
    return (
        sales.where(F.col("invoice_ts").isNotNull())
        .select("customer_id", F.trunc(F.to_date("invoice_ts"), "month").alias("month_start"))
        .distinct()
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Per first-purchase month and months since: active customers and the cohort's size."""
    months = _customer_months(sales)
    by_customer = Window.partitionBy("customer_id")
    active = months.withColumn("cohort", F.min("month_start").over(by_customer)).withColumn(
        "period", F.months_between("month_start", "cohort").cast("int")
    )
    counts = active.groupBy("cohort", "period").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = active.where(F.col("period") == 0).groupBy("cohort").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    return counts.join(sizes, "cohort").select("cohort", "period", "active_customers", "cohort_size")


def new_vs_returning_by_month(sales: DataFrame) -> DataFrame:
    """Per calendar month: active customers, those buying for the first time, and the rest."""
    months = _customer_months(sales).withColumn(
        "first_month", F.min("month_start").over(Window.partitionBy("customer_id"))
    )
    per_month = months.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("month_start") == F.col("first_month")).alias("new_customers"),
    )
    return per_month.select(
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        "active_customers",
        "new_customers",
        (F.col("active_customers") - F.col("new_customers")).alias("returning_customers"),
    )


def repeat_purchase_rate(sales: DataFrame) -> DataFrame:
    """Share of customers with two or more distinct invoices."""
    per_customer = (
        sales.select("customer_id", "invoice_no")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count("invoice_no").alias("invoices"))
    )
    counts = per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("invoices") >= 2).alias("repeat_customers"),
    )
    return counts.select(
        "customers",
        "repeat_customers",
        ratio_rounded("repeat_customers", "customers").alias("repeat_pct"),
    )


def interpurchase_gap(sales: DataFrame) -> DataFrame:
    """Per customer with two or more distinct purchase times: gap count, mean, min and max in days.

    Gaps are taken between consecutive distinct invoice times, split by day
    so that a very active account is spread over many tasks.
    """
    return gap_stats(sales, "customer_id", "invoice_ts")


def revenue_pareto(sales: DataFrame) -> DataFrame:
    """Customers by spend with their position, cumulative revenue and cumulative share."""
    per_customer = sales.groupBy("customer_id").agg(money_sum("line_amount").alias("revenue"))
    # All revenue is a scalar subquery, evaluated once.
    total = per_customer.agg(F.sum("revenue")).scalar()
    positioned = with_global_position(
        per_customer,
        [F.desc("revenue"), F.asc("customer_id")],
        "position",
        running={"cumulative_revenue": "revenue"},
    )
    return positioned.select(
        "customer_id",
        "position",
        "revenue",
        F.col("cumulative_revenue").cast("decimal(38,2)").alias("cumulative_revenue"),
        (F.col("cumulative_revenue").cast("double") / total.cast("double")).alias(
            "cumulative_share"
        ),
    )


CUSTOMER_RFM_SQL = _S + """
SELECT customer_id,
       CAST(date_diff('day', CAST(max(invoice_ts) AS DATE),
                      CAST((SELECT max(invoice_ts) FROM sales) AS DATE)) AS INTEGER) AS recency_days,
       count(DISTINCT invoice_no) AS frequency, CAST(sum(line_amount) AS DECIMAL(38,2)) AS monetary
FROM sales GROUP BY customer_id HAVING max(invoice_ts) IS NOT NULL
"""

RFM_SCORES_SQL = _S + """
, r AS (SELECT customer_id,
       date_diff('day', CAST(max(invoice_ts) AS DATE), CAST((SELECT max(invoice_ts) FROM sales) AS DATE)) AS rec,
       count(DISTINCT invoice_no) AS freq, sum(line_amount) AS mon
       FROM sales GROUP BY customer_id HAVING max(invoice_ts) IS NOT NULL)
SELECT customer_id,
       CAST(ntile(5) OVER (ORDER BY rec DESC, customer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY freq, customer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY mon, customer_id) AS INTEGER) AS m_score,
       CAST(ntile(5) OVER (ORDER BY rec DESC, customer_id) AS VARCHAR)
         || CAST(ntile(5) OVER (ORDER BY freq, customer_id) AS VARCHAR)
         || CAST(ntile(5) OVER (ORDER BY mon, customer_id) AS VARCHAR) AS segment
FROM r
"""

COHORT_RETENTION_SQL = _S + """
, m AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_ts)::DATE AS ms FROM sales
        WHERE invoice_ts IS NOT NULL),
c AS (SELECT customer_id, min(ms) AS cohort FROM m GROUP BY 1)
SELECT c.cohort, CAST(date_diff('month', c.cohort, m.ms) AS INTEGER) AS period,
       count(*) AS active_customers,
       (SELECT count(*) FROM c c2 WHERE c2.cohort = c.cohort) AS cohort_size
FROM m JOIN c USING (customer_id) GROUP BY 1, 2
"""

NEW_VS_RETURNING_BY_MONTH_SQL = _S + """
, m AS (SELECT DISTINCT customer_id, date_trunc('month', invoice_ts)::DATE AS ms FROM sales
        WHERE invoice_ts IS NOT NULL),
f AS (SELECT customer_id, min(ms) AS first_ms FROM m GROUP BY 1)
SELECT CAST(year(ms) AS INTEGER) AS year, CAST(month(ms) AS INTEGER) AS month,
       count(*) AS active_customers, count(*) FILTER (WHERE ms = first_ms) AS new_customers,
       count(*) FILTER (WHERE ms <> first_ms) AS returning_customers
FROM m JOIN f USING (customer_id) GROUP BY 1, 2
"""

REPEAT_PURCHASE_RATE_SQL = _S + """
, c AS (SELECT customer_id, count(DISTINCT invoice_no) AS n FROM sales GROUP BY 1)
SELECT count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CASE WHEN count(*) > 0 THEN
         CAST(round(100 * CAST(count(*) FILTER (WHERE n >= 2) AS DECIMAL(38,0)) / count(*), 2) AS DOUBLE)
       END AS repeat_pct
FROM c
"""

INTERPURCHASE_GAP_SQL = _S + """
, t AS (SELECT DISTINCT customer_id, invoice_ts FROM sales WHERE invoice_ts IS NOT NULL),
g AS (SELECT customer_id, epoch(invoice_ts) - lag(epoch(invoice_ts)) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS s FROM t)
SELECT customer_id, count(*) AS gaps, avg(s / 86400.0) AS mean_gap_days, min(s / 86400.0) AS min_gap_days,
       max(s / 86400.0) AS max_gap_days
FROM g WHERE s IS NOT NULL GROUP BY 1
"""

REVENUE_PARETO_SQL = _S + """
, c AS (SELECT customer_id, CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue FROM sales GROUP BY 1)
SELECT customer_id, row_number() OVER w AS position, revenue,
       CAST(sum(revenue) OVER w AS DECIMAL(38,2)) AS cumulative_revenue,
       CAST(sum(revenue) OVER w AS DOUBLE) / CAST((SELECT sum(revenue) FROM c) AS DOUBLE) AS cumulative_share
FROM c WINDOW w AS (ORDER BY revenue DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CUSTOMERS_MULTI_COUNTRY_SQL = _S + """
SELECT customer_id, count(*) AS countries, list_sort(list(country)) AS country_list
FROM (SELECT DISTINCT customer_id, country FROM sales WHERE country IS NOT NULL)
GROUP BY 1 HAVING count(*) >= 2
"""
