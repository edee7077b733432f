"""Why a product's revenue changed between two years: more units, or another price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.functions import mean_rounded_money, money_sum
from tillroll.operators.conform import TYPED_AND_SALES_SQL as _S


def revenue_bridge_by_product(sales: DataFrame) -> DataFrame:
    """Per product, the change from the year before the latest to the latest year, split in two effects.

    The volume effect is the change in units at the earlier year's mean price,
    the price effect the rest, so both add up to the change in revenue. For a
    product new or gone in the latest year all of it is volume.
    """
    checkpoint_root(sales.sparkSession)
    years = (
        sales.where("stock_code IS NOT NULL AND invoice_ts IS NOT NULL")
        .groupBy("stock_code", F.year("invoice_ts").alias("year"))
        .agg(F.sum("quantity").alias("units"), money_sum("line_amount").alias("revenue"))
        .checkpoint()
    )
    latest = years.agg(F.max("year")).scalar()
    total = lambda value, back: F.coalesce(F.sum(F.when(F.col("year") == latest - back, F.col(value))), F.lit(0))
    money = lambda c: c.cast("decimal(38,2)")
    products = years.where(F.col("year") >= latest - 1).groupBy("stock_code").agg(
        total("units", 1).alias("units_before"), total("units", 0).alias("units_after"),
        money(total("revenue", 1)).alias("revenue_before"), money(total("revenue", 0)).alias("revenue_after"),
    )
    at_old_price = (F.col("units_after") - F.col("units_before")).cast("decimal(20,0)") * F.col("revenue_before")
    volume = F.coalesce(mean_rounded_money(at_old_price, "units_before"), "revenue_after")
    return products.withColumn("volume_effect", volume).withColumn(
        "price_effect", money(F.col("revenue_after") - F.col("revenue_before") - F.col("volume_effect"))
    )


REVENUE_BRIDGE_SQL = _S + """
, y AS (SELECT stock_code, year(invoice_ts) AS y, quantity, line_amount, max(year(invoice_ts)) OVER () AS latest
        FROM sales WHERE stock_code IS NOT NULL AND invoice_ts IS NOT NULL),
p AS (SELECT stock_code, CAST(coalesce(sum(quantity) FILTER (y < latest), 0) AS BIGINT) AS units_before,
             CAST(coalesce(sum(quantity) FILTER (y = latest), 0) AS BIGINT) AS units_after,
             CAST(coalesce(sum(line_amount) FILTER (y < latest), 0) AS DECIMAL(38,2)) AS revenue_before,
             CAST(coalesce(sum(line_amount) FILTER (y = latest), 0) AS DECIMAL(38,2)) AS revenue_after
      FROM y WHERE y >= latest - 1 GROUP BY 1),
-- Whole cents: twice the numerator plus the denominator, over twice the denominator, rounds halves up.
v AS (SELECT *, CAST(revenue_before * 100 AS HUGEINT) * abs(units_after - units_before) AS cents FROM p),
e AS (SELECT *, CASE WHEN units_before = 0 THEN revenue_after
                     ELSE CAST(sign(units_after - units_before) * ((2 * cents + units_before) // (2 * units_before)) AS DECIMAL(36,0)) / 100 END AS effect FROM v)
SELECT stock_code, units_before, units_after, revenue_before, revenue_after, CAST(effect AS DECIMAL(38,2)) AS volume_effect,
       revenue_after - revenue_before - CAST(effect AS DECIMAL(38,2)) AS price_effect
FROM e
"""
