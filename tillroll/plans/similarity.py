"""Products bought by similar sets of customers.

How many customers two products share is an entry of a product-by-product
matrix. A customer adds one to every pair in their basket, in place, so someone
who buys the whole catalogue costs as many additions as there are pairs of
products and never becomes as many rows. Tasks add up their own customers;
what they exchange is one line of the matrix per product.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.operators.conform import TYPED_AND_SALES_SQL as _S
from tillroll.operators.ranking_global import with_global_position

BLOCK_CELLS = 32_000_000  # of the matrix, held by a task at once; four bytes each
PAIRS_PER_TASK = 10_000_000
PAIRS_AT_ONCE = 1_000_000


def add_baskets(shared: np.ndarray, first: int, baskets: list[np.ndarray]) -> None:
    """Count customers with these baskets in `shared`, the lines from `first` on of the matrix.

    Line by line: the baskets that hold its product follow each other, so counting
    stays within one line of the matrix instead of reaching all over it.
    """
    products, owners = np.concatenate(baskets), np.repeat(np.arange(len(baskets)), list(map(len, baskets)))
    inside = np.flatnonzero((products >= first) & (products < first + len(shared)))
    inside = inside[np.argsort(products[inside], kind="stable")]
    lines, starts = np.unique(products[inside], return_index=True)
    for line, buyers in zip(lines, np.split(owners[inside], starts[1:])):
        shared[line - first] += np.bincount(np.concatenate([baskets[i] for i in buyers.tolist()]), minlength=shared.shape[1])


def similar_products(sales: DataFrame, n: int = 5) -> DataFrame:
    """For each product, the `n` others with the largest Jaccard similarity of their customer sets.

    Exact; ties go to the smaller code. Lines without a code take no part.
    Memory depends on the catalogue: a number per product everywhere, and blocks
    of BLOCK_CELLS of the matrix in the counting tasks, however many customers there are.
    """
    spark = sales.sparkSession
    checkpoint_root(spark)
    bought = sales.where(F.col("stock_code").isNotNull()).select("customer_id", "stock_code").distinct().checkpoint()
    codes = with_global_position(bought.groupBy("stock_code").agg(F.count(F.lit(1)).alias("customers")), [F.asc("stock_code")], "number")
    codes = codes.select("stock_code", "customers", (F.col("number") - 1).cast("int").alias("number"))
    sizes = np.array([r.customers for r in codes.orderBy("number").select("customers").collect()], np.int64)
    lines = max(1, BLOCK_CELLS // max(1, len(sizes)))
    shards = max(1, -(-int(sizes.sum()) // PAIRS_PER_TASK))
    blocks = max(1, -(-len(sizes) // lines))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        baskets = ((block, products) for batch in batches for block, products in zip(batch.column(0).to_pylist(), batch.column(1)))
        for block, own in groupby(baskets, key=lambda b: b[0]):
            first = block * lines
            shared = np.zeros((min(lines, len(sizes) - first), len(sizes)), np.int32)
            held, pairs = [], 0
            for _, products in own:
                held.append(products.values.to_numpy().astype(np.int64))
                pairs += len(held[-1])
                if pairs >= PAIRS_AT_ONCE:
                    add_baskets(shared, first, held)
                    held, pairs = [], 0
            if held:
                add_baskets(shared, first, held)
            for line in np.flatnonzero(shared.any(1)):
                yield pa.RecordBatch.from_arrays([pa.array([first + line], pa.int32()), pa.array([shared[line].tobytes()])], ["number", "shared"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = ((number, data) for batch in batches for number, data in zip(batch.column(0).to_pylist(), batch.column(1)))
        for number, own in groupby(parts, key=lambda p: p[0]):
            shared = np.zeros(len(sizes), np.int64)
            for _, data in own:
                shared += np.frombuffer(data.as_buffer(), np.int32)
            shared[number] = 0
            others = np.flatnonzero(shared)
            similarity = shared[others] / (sizes[number] + sizes[others] - shared[others])
            best = np.argsort(-similarity, kind="stable")[:n]
            columns = [np.full(len(best), number, np.int32), np.arange(1, len(best) + 1, dtype=np.int32), others[best].astype(np.int32), shared[others[best]], similarity[best]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["number", "rank", "other", "shared_customers", "similarity"])

    baskets = bought.join(F.broadcast(codes), "stock_code").groupBy("customer_id").agg(F.collect_list("number").alias("products"))
    touched = F.array_distinct(F.transform("products", lambda p: F.floor(p / lines).cast("int")))
    counted = (
        baskets.select(F.explode(touched).alias("block"), "products", F.pmod(F.xxhash64("customer_id"), F.lit(shards)).alias("shard"))
        .repartitionById(blocks * shards, (F.col("block") * shards + F.col("shard")).cast("int")).select("block", "products")
        .mapInArrow(count_pairs, "number int, shared binary")
    )
    ranked = counted.repartition("number").sortWithinPartitions("number").mapInArrow(
        rank, "number int, rank int, other int, shared_customers bigint, similarity double"
    )
    others = codes.select(F.col("number").alias("other"), F.col("stock_code").alias("similar_code"))
    return ranked.join(codes, "number").join(others, "other").select("stock_code", "rank", "similar_code", "shared_customers", "similarity")


SIMILAR_PRODUCTS_SQL = _S + """
, c AS (SELECT DISTINCT customer_id, stock_code FROM sales WHERE stock_code IS NOT NULL),
n AS (SELECT stock_code, count(*) AS customers FROM c GROUP BY 1),
p AS (SELECT a.stock_code, b.stock_code AS similar_code, count(*) AS shared_customers
      FROM c a JOIN c b ON a.customer_id = b.customer_id AND a.stock_code <> b.stock_code GROUP BY 1, 2),
s AS (SELECT p.*, shared_customers / (x.customers + y.customers - shared_customers) AS similarity
      FROM p JOIN n x ON x.stock_code = p.stock_code JOIN n y ON y.stock_code = p.similar_code),
r AS (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY similarity DESC, similar_code) AS rank FROM s)
SELECT stock_code, CAST(rank AS INTEGER) AS rank, similar_code, shared_customers, similarity FROM r WHERE rank <= 5
"""
