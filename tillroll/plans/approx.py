"""Approximate answers for dashboards over very large histories.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), which
merge map-side and ship a fixed-size register array per group whatever the
group's size. Quantiles use Spark's mergeable quantile summaries
(``percentile_approx``). Heavy hitters are counted per code: the catalogue
bounds the number of groups, so exact partial counts are as cheap as a
sketch and need no error allowance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches (about 1%).
SKETCH_RSD = 0.01
# Theta sketches keep up to 2^14 hashes: exact below that, within about 1% beyond.
THETA_LOG_ENTRIES = 14


def approx_customers_by_country(sales: DataFrame) -> DataFrame:
    """Estimated distinct customers per country (NULL country is one); exact for small counts."""
    sketch = F.theta_sketch_agg("customer_id", THETA_LOG_ENTRIES)
    return sales.groupBy("country").agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("approx_customers"))


def approx_distinct_products_by_month(sales: DataFrame) -> DataFrame:
    """Estimated distinct stock codes sold per calendar (year, month)."""
    dated = sales.where(F.col("invoice_ts").isNotNull())
    return dated.groupBy(
        F.year("invoice_ts").alias("year"), F.month("invoice_ts").alias("month")
    ).agg(F.approx_count_distinct("stock_code", SKETCH_RSD).alias("approx_products"))


def approx_invoice_value_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Invoice count and approximate median, 90th and 99th percentile of invoice totals.

    `accuracy` bounds the rank error to about 1/accuracy of the invoices.
    """
    totals = sales.groupBy("invoice_no").agg(F.sum("line_amount").alias("total"))
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    stats = totals.agg(F.count(F.lit(1)).alias("invoices"), q.alias("q"))
    return stats.select(
        "invoices",
        *[F.col("q")[i].cast("decimal(38,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def approx_frequent_products(sales: DataFrame, share: float = 0.005) -> DataFrame:
    """Stock codes on at least `share` of sale lines, with their line counts."""
    counts = sales.where(F.col("stock_code").isNotNull()).groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("est_lines")
    )
    # The number of sale lines is a scalar subquery, evaluated once.
    total = sales.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_lines") >= total * F.lit(share)).select("stock_code", "est_lines")
