"""Sales figures that may leave the company: none covers fewer customers than a set minimum."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.functions import money_sum
from tillroll.operators.conform import TYPED_AND_SALES_SQL as _S
from tillroll.plans.quality import canonical_customer_id
from tillroll.plans.revisions import month_start

MIN_CUSTOMERS = 5
_GROUPS = ["sales_month", "country", "stock_code"]


def shareable_sales(sales: DataFrame, min_customers: int = MIN_CUSTOMERS) -> DataFrame:
    """Sales by month, country and product, small groups folded into the remainder above them.

    A group with fewer than `min_customers` customers joins the remainder of its
    month and country (null product), that one the remainder of its month, and
    that one a last remainder, which is left out when it is still too small.
    Accounts written in several forms count once. Only what a level holds back
    is counted again on the next, at a few customers a group.
    """
    checkpoint_root(sales.sparkSession)
    month, country = month_start("invoice_ts"), F.col("country")
    left = sales.select(
        month.alias("sales_month"), F.when(month.isNotNull(), country).alias("country"),
        F.when(month.isNotNull() & country.isNotNull(), F.col("stock_code")).alias("stock_code"),
        canonical_customer_id().alias("customer"), F.col("quantity").alias("units"), F.col("line_amount").alias("revenue"),
    )
    published = []
    for level in range(len(_GROUPS), -1, -1):
        keys = _GROUPS[:level]
        left = left.groupBy(*_GROUPS, "customer").agg(F.sum("units").alias("units"), money_sum("revenue").alias("revenue")).checkpoint()
        # A row without the last key waits for the level of its own remainder.
        due = left.where(F.col(keys[-1]).isNotNull()) if keys else left
        groups = due.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("customers"), F.sum("units").alias("units"), money_sum("revenue").alias("revenue")
        ).where(F.col("customers") >= min_customers)
        missing = [F.lit(None).cast(left.schema[c].dataType).alias(c) for c in _GROUPS[level:]]
        published.append(groups.select(*keys, *missing, "customers", "units", "revenue"))
        if keys:
            held_back = due.join(groups.select(*keys), keys, "left_anti").unionByName(left.where(F.col(keys[-1]).isNull()))
            left = held_back.withColumn(keys[-1], F.lit(None).cast(left.schema[keys[-1]].dataType))
    return reduce(DataFrame.unionByName, published)


SHAREABLE_SALES_SQL = _S + r"""
, s AS (SELECT date_trunc('month', invoice_ts)::DATE AS m, CASE WHEN m IS NOT NULL THEN country END AS c,
               CASE WHEN c IS NOT NULL THEN stock_code END AS p, quantity, line_amount,
               regexp_replace(regexp_replace(regexp_replace(customer_id, '^ +| +$', '', 'g'), '\.0$', ''), '^0+(.)', '\1') AS customer
        FROM sales),
s0 AS (SELECT *, p IS NOT NULL AND count(DISTINCT customer) OVER (PARTITION BY m, c, p) >= 5 AS out0 FROM s),
s1 AS (SELECT *, NOT out0 AND c IS NOT NULL AND count(DISTINCT customer) FILTER (NOT out0) OVER (PARTITION BY m, c) >= 5 AS out1 FROM s0),
s2 AS (SELECT *, NOT out0 AND NOT out1 AND m IS NOT NULL
                 AND count(DISTINCT customer) FILTER (NOT out0 AND NOT out1) OVER (PARTITION BY m) >= 5 AS out2 FROM s1)
SELECT CASE WHEN out0 OR out1 OR out2 THEN m END AS sales_month, CASE WHEN out0 OR out1 THEN c END AS country,
       CASE WHEN out0 THEN p END AS stock_code, count(DISTINCT customer) AS customers, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue
FROM s2 GROUP BY 1, 2, 3 HAVING count(DISTINCT customer) >= 5
"""
