"""Product recommendations from what customers bought, by low-rank matrix factorisation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.functions import is_service_code
from tillroll.operators.ranking_global import with_global_position

RANK, PASSES, REGULARISATION, CONFIDENCE = 12, 10, 0.1, 5.0
BLOCK_PRODUCTS, BLOCK_CUSTOMERS = 4096, 20_000
SCORED_CUSTOMERS = 500  # of a block, scored at once
FOUND = pa.schema({"customer": pa.int32(), "product": pa.int32(), "score": pa.float64()})


def purchase_counts(sales: DataFrame) -> DataFrame:
    """How often each customer bought each product (distinct invoices); service codes are no products."""
    products = sales.where(F.col("stock_code").isNotNull() & ~is_service_code())
    return products.groupBy("customer_id", "stock_code").agg(F.count_distinct("invoice_no").alias("times"))


def _best_in_block(customers: pa.Table, products: pa.Table, k: int) -> pa.Table:
    """The k best products of one block for each customer of another, without those already bought."""
    if not customers.num_rows or not products.num_rows:
        return FOUND.empty_table()
    factors = lambda t: np.array(t["factors"].combine_chunks().flatten(), np.float32).reshape(t.num_rows, -1)
    numbers = products["product"].to_numpy()
    order = np.argsort(numbers)
    numbers, theirs = numbers[order], factors(products)[order]
    parts = (customers.slice(at, SCORED_CUSTOMERS) for at in range(0, customers.num_rows, SCORED_CUSTOMERS))
    return pa.concat_tables([_best_of(part, factors(part), numbers, theirs, k) for part in parts])


def _best_of(customers: pa.Table, own_factors: np.ndarray, numbers: np.ndarray, theirs: np.ndarray, k: int) -> pa.Table:
    """The k best of the products `numbers`, which are in order, for each customer."""
    scores = own_factors @ theirs.T
    for line, bought in zip(scores, customers["bought"]):
        known = np.searchsorted(numbers, own := bought.values.to_numpy())
        known = np.minimum(known, len(numbers) - 1)
        line[known[numbers[known] == own]] = -np.inf
    best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    row = np.repeat(np.arange(len(scores)), best.shape[1])
    found = scores[row, best.ravel()]
    open_ones = np.isfinite(found)
    columns = [customers["customer"].to_numpy()[row], numbers[best.ravel()], found.astype(float)]
    return pa.table([c[open_ones] for c in columns], schema=FOUND)


def recommend_products(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k products each customer is likeliest to buy next, among those they have not bought.

    `counts` comes from `purchase_counts`. Customers and products get vectors
    whose product predicts a purchase, fitted by alternating least squares on
    implicit purchases: buying more often adds confidence, not value. Products are then
    scored in blocks against blocks of customers, each block keeps its best k,
    and these are merged. Returns customer_id, rank (from 1), stock_code and
    score; ties go to the smaller code. An empty input gives an empty result.
    """
    spark = counts.sparkSession
    checkpoint_root(spark)
    counts = counts.checkpoint()
    schema = "customer_id string, rank int, stock_code string, score double"
    if counts.isEmpty():
        return spark.createDataFrame([], schema)
    numbered = lambda name, number: with_global_position(counts.select(name).distinct(), [F.asc(name)], "at").select(name, F.col("at").cast("int").alias(number))
    customers, products = numbered("customer_id", "customer"), numbered("stock_code", "product")
    known = counts.join(customers, "customer_id").join(products, "stock_code").select("customer", "product", F.log1p("times").alias("weight"))
    known = known.checkpoint()
    model = ALS(
        rank=RANK, maxIter=PASSES, regParam=REGULARISATION, alpha=CONFIDENCE, implicitPrefs=True, seed=7,
        userCol="customer", itemCol="product", ratingCol="weight",
    ).fit(known)

    blocks = -(-products.count() // BLOCK_PRODUCTS)
    slices = -(-customers.count() // BLOCK_CUSTOMERS)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = (
        model.userFactors.select(F.col("id").alias("customer"), F.col("features").alias("factors"))
        .join(known.groupBy("customer").agg(F.collect_list("product").alias("bought")), "customer")
        .select("*", F.pmod(F.xxhash64("customer"), F.lit(slices)).cast("int").alias("slice"), every(blocks).alias("block"))
    )
    offered = model.itemFactors.select(
        F.col("id").alias("product"), F.col("features").alias("factors"), F.pmod("id", F.lit(blocks)).alias("block"), every(slices).alias("slice")
    )

    found = asking.groupBy("block", "slice").cogroup(offered.groupBy("block", "slice")).applyInArrow(
        lambda customers, products: _best_in_block(customers, products, k), "customer int, product int, score double"
    )
    rank = F.row_number().over(Window.partitionBy("customer").orderBy(F.desc("score"), "product"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.join(customers, "customer").join(products, "product").select("customer_id", "rank", "stock_code", "score")
