"""Sales over the calendar: days, months, years, weekdays and hours.

Dates are the calendar dates of invoice_ts as written (no zone conversion);
sales without invoice_ts are left out unless a report says otherwise.
Distinct counts first roll lines up to (period, invoice, customer) so the
distinct step sees about one row per invoice. Series that need neighbouring
periods (previous month, trailing seven days, running totals) are built with
equi-joins and per-year windows instead of one window over the whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money_sum, ratio_rounded
from tillroll.operators.conform import TYPED_AND_SALES_SQL as _S


def _dated(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("invoice_ts").isNotNull())


def _period_rollup(sales: DataFrame, keys: list, with_customers: bool = True) -> DataFrame:
    """Revenue, distinct invoices and customers and lines per period key."""
    grain = sales.groupBy(*keys, "invoice_no", "customer_id").agg(
        F.sum("line_amount").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    aggs = [
        money_sum("revenue").alias("revenue"),
        F.count_distinct("invoice_no").alias("invoices"),
    ]
    if with_customers:
        aggs.append(F.count_distinct("customer_id").alias("customers"))
    aggs.append(F.sum("lines").alias("lines"))
    return grain.groupBy(*keys).agg(*aggs)


def revenue_by_year_month(sales: DataFrame) -> DataFrame:
    """Per calendar (year, month): revenue, invoices, customers and lines; NULL month kept."""
    keyed = sales.select(
        "*",
        F.year("invoice_ts").alias("year"),
        F.month("invoice_ts").alias("month"),
    )
    return _period_rollup(keyed, ["year", "month"])


def daily_sales(sales: DataFrame) -> DataFrame:
    """Per sale date: revenue, invoices, customers and lines."""
    keyed = _dated(sales).withColumn("sale_date", F.to_date("invoice_ts"))
    return _period_rollup(keyed, ["sale_date"])


def revenue_by_country_month(sales: DataFrame) -> DataFrame:
    """Per (country, year, month): revenue and invoices; NULL country is a value."""
    keyed = _dated(sales).select(
        "*", F.year("invoice_ts").alias("year"), F.month("invoice_ts").alias("month")
    )
    return _period_rollup(keyed, ["country", "year", "month"], with_customers=False).drop("lines")


def revenue_rollup_country_year(sales: DataFrame) -> DataFrame:
    """Revenue per (country, year), per country, and in total, told apart by level 0, 1, 2."""
    keyed = _dated(sales).withColumn("year", F.year("invoice_ts"))
    rolled = keyed.rollup("country", "year").agg(
        money_sum("line_amount").alias("revenue"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("level"), "country", "year", "revenue")


def country_month_pivot(sales: DataFrame) -> DataFrame:
    """One row per country, revenue per month of year in m01..m12, and the country total."""
    months = [
        money_sum(F.when(F.col("invoice_month") == m, F.col("line_amount"))).alias(f"m{m:02d}")
        for m in range(1, 13)
    ]
    return sales.groupBy("country").agg(*months, money_sum("line_amount").alias("total"))


def _daily_revenue(sales: DataFrame) -> DataFrame:
    return (
        _dated(sales)
        .groupBy(F.to_date("invoice_ts").alias("sale_date"))
        .agg(money_sum("line_amount").alias("revenue"))
    )


def running_revenue_by_day(sales: DataFrame) -> DataFrame:
    """Daily revenue with the cumulative revenue up to and including that date.

    The running sum restarts every year inside a window partitioned by year;
    the totals of earlier years (one row per year) are then added by a join.
    """
    daily = _daily_revenue(sales).withColumn("year", F.year("sale_date"))
    in_year = Window.partitionBy("year").orderBy("sale_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    daily = daily.withColumn("in_year", F.sum("revenue").over(in_year))
    years = daily.groupBy("year").agg(F.sum("revenue").alias("year_total"))
    # One row per calendar year: the window over it is tiny whatever the data volume.
    earlier = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    offsets = years.select("year", F.coalesce(F.sum("year_total").over(earlier), F.lit(0)).alias("before"))
    return daily.join(F.broadcast(offsets), "year").select(
        "sale_date",
        "revenue",
        (F.col("before") + F.col("in_year")).cast("decimal(38,2)").alias("cumulative_revenue"),
    )


def month_over_month_growth(sales: DataFrame) -> DataFrame:
    """Monthly revenue, the previous calendar month's revenue and the growth in percent."""
    monthly = (
        _dated(sales)
        .groupBy(F.trunc(F.to_date("invoice_ts"), "month").alias("month_start"))
        .agg(money_sum("line_amount").alias("revenue"))
    )
    previous = monthly.select(
        F.add_months("month_start", 1).alias("month_start"), F.col("revenue").alias("prev_revenue")
    )
    joined = monthly.join(previous, "month_start", "left")
    return joined.select(
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        "revenue",
        "prev_revenue",
        ratio_rounded(F.col("revenue") - F.col("prev_revenue"), "prev_revenue").alias("growth_pct"),
    )


def moving_avg_daily_revenue(sales: DataFrame, days: int = 7) -> DataFrame:
    """Trailing `days`-day revenue for each date with sales, and its daily average.

    Each day's revenue is sent to the `days` dates it counts for and summed
    there: an equi-aggregation with no window over the whole series.
    """
    daily = _daily_revenue(sales)
    spread = daily.select(
        F.explode(F.sequence("sale_date", F.date_add("sale_date", days - 1))).alias("sale_date"),
        "revenue",
    )
    trailing = spread.groupBy("sale_date").agg(F.sum("revenue").alias("revenue_7d"))
    out = daily.join(trailing, "sale_date")
    return out.select(
        "sale_date",
        "revenue",
        F.col("revenue_7d").cast("decimal(38,2)").alias("revenue_7d"),
        F.round(F.col("revenue_7d") / F.lit(days), 2).cast("decimal(38,2)").alias("avg_7d"),
    )


def hourly_weekday_profile(sales: DataFrame) -> DataFrame:
    """Revenue, invoices and lines by weekday (1 Monday .. 7 Sunday) and hour."""
    keyed = _dated(sales).select(
        "*",
        (F.weekday(F.to_date("invoice_ts")) + 1).alias("weekday"),
        F.hour("invoice_ts").alias("hour"),
    )
    grain = keyed.groupBy("weekday", "hour", "invoice_no").agg(
        F.sum("line_amount").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    return grain.groupBy("weekday", "hour").agg(
        money_sum("revenue").alias("revenue"),
        F.count("invoice_no").alias("invoices"),
        F.sum("lines").alias("lines"),
    )


def revenue_share_by_country(sales: DataFrame) -> DataFrame:
    """Each country's revenue and its share of all revenue, in percent to 4 places."""
    countries = sales.groupBy("country").agg(money_sum("line_amount").alias("revenue"))
    # All revenue is a scalar subquery, evaluated once.
    total = countries.agg(F.sum("revenue")).scalar()
    return countries.select(
        "country",
        "revenue",
        ratio_rounded("revenue", total, places=4).alias("share_pct"),
    )


REVENUE_BY_YEAR_MONTH_SQL = _S + """
SELECT CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month,
       CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue, count(DISTINCT invoice_no) AS invoices,
       count(DISTINCT customer_id) AS customers, count(*) AS lines
FROM sales GROUP BY 1, 2
"""

DAILY_SALES_SQL = _S + """
SELECT CAST(invoice_ts AS DATE) AS sale_date, CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT invoice_no) AS invoices, count(DISTINCT customer_id) AS customers,
       count(*) AS lines
FROM sales WHERE invoice_ts IS NOT NULL GROUP BY 1
"""

REVENUE_BY_COUNTRY_MONTH_SQL = _S + """
SELECT country, CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month,
       CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue, count(DISTINCT invoice_no) AS invoices
FROM sales WHERE invoice_ts IS NOT NULL GROUP BY 1, 2, 3
"""

REVENUE_ROLLUP_COUNTRY_YEAR_SQL = _S + """
SELECT CAST(grouping(country) + grouping(year) AS INTEGER) AS level, country, year,
       CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue
FROM (SELECT country, CAST(year(invoice_ts) AS INTEGER) AS year, line_amount FROM sales
      WHERE invoice_ts IS NOT NULL)
GROUP BY ROLLUP (country, year)
"""

COUNTRY_MONTH_PIVOT_SQL = _S + "SELECT country, " + ", ".join(
    f"CAST(sum(line_amount) FILTER (WHERE invoice_month = {m}) AS DECIMAL(38,2)) AS m{m:02d}"
    for m in range(1, 13)
) + ", CAST(sum(line_amount) AS DECIMAL(38,2)) AS total FROM sales GROUP BY country"

RUNNING_REVENUE_BY_DAY_SQL = _S + """
SELECT sale_date, revenue,
       CAST(sum(revenue) OVER (ORDER BY sale_date) AS DECIMAL(38,2)) AS cumulative_revenue
FROM (SELECT CAST(invoice_ts AS DATE) AS sale_date, CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue
      FROM sales WHERE invoice_ts IS NOT NULL GROUP BY 1)
"""

MONTH_OVER_MONTH_GROWTH_SQL = _S + """
, m AS (SELECT date_trunc('month', invoice_ts)::DATE AS ms, CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue
        FROM sales WHERE invoice_ts IS NOT NULL GROUP BY 1)
SELECT CAST(year(a.ms) AS INTEGER) AS year, CAST(month(a.ms) AS INTEGER) AS month, a.revenue,
       b.revenue AS prev_revenue,
       CAST(round(100 * (a.revenue - b.revenue) / b.revenue, 2) AS DOUBLE) AS growth_pct
FROM m a LEFT JOIN m b ON b.ms = a.ms - INTERVAL 1 MONTH
"""

MOVING_AVG_DAILY_REVENUE_SQL = _S + """
, d AS (SELECT CAST(invoice_ts AS DATE) AS sale_date, CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue
        FROM sales WHERE invoice_ts IS NOT NULL GROUP BY 1)
SELECT a.sale_date, a.revenue, CAST(sum(b.revenue) AS DECIMAL(38,2)) AS revenue_7d,
       CAST(round(sum(b.revenue) / 7, 2) AS DECIMAL(38,2)) AS avg_7d
FROM d a JOIN d b ON b.sale_date BETWEEN a.sale_date - 6 AND a.sale_date
GROUP BY a.sale_date, a.revenue
"""

HOURLY_WEEKDAY_PROFILE_SQL = _S + """
SELECT CAST(isodow(invoice_ts) AS INTEGER) AS weekday, CAST(hour(invoice_ts) AS INTEGER) AS hour,
       CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue, count(DISTINCT invoice_no) AS invoices,
       count(*) AS lines
FROM sales WHERE invoice_ts IS NOT NULL GROUP BY 1, 2
"""

REVENUE_SHARE_BY_COUNTRY_SQL = _S + """
SELECT country, CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(round(100 * sum(line_amount) / (SELECT sum(line_amount) FROM sales), 4) AS DOUBLE) AS share_pct
FROM sales GROUP BY country
"""
