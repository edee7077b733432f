"""Recommendations on purchases kept from training, against the most popular products."""

from __future__ import annotations

import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tillroll.operators.conform import sales_from_raw
from tillroll.plans.recommendations import _best_in_block, purchase_counts, recommend_products
from tillroll.sources.landed import read_invoice_lines


def test_recommendations_find_more_held_out_purchases_than_popular_products(spark, tables_dir):
    counts = purchase_counts(sales_from_raw(read_invoice_lines(spark, tables_dir, "club_lines"))).cache()
    hidden = F.pmod(F.xxhash64("customer_id", "stock_code"), F.lit(5)) == 0
    held_out, known = defaultdict(set), defaultdict(set)
    for r in counts.withColumn("hidden", hidden).collect():
        (held_out if r.hidden else known)[r.customer_id].add(r.stock_code)
    found = defaultdict(dict)
    for r in recommend_products(counts.where(~hidden)).collect():
        found[r.customer_id][r.rank] = r.stock_code
    assert found.keys() == known.keys()
    popular = [code for code, _ in Counter(code for own in known.values() for code in own).most_common()]
    hits = plain_hits = 0
    for customer, own in found.items():
        assert sorted(own) == list(range(1, 11)) and len(set(own.values())) == 10
        assert not set(own.values()) & known[customer]
        hits += len(set(own.values()) & held_out[customer])
        plain_hits += len(set([code for code in popular if code not in known[customer]][:10]) & held_out[customer])
    recall = hits / sum(map(len, held_out.values()))
    assert recall > 0.1 and hits > 3 * plain_hits
    assert recommend_products(counts.where("false")).count() == 0


def test_best_of_a_block_equals_a_full_sort():
    draw = np.random.default_rng(4)
    customers, products = draw.normal(size=(20, 3)), draw.normal(size=(15, 3))
    numbers = draw.permutation(40)[:15].astype(np.int32)
    bought = [draw.permutation(40)[: 2 * k].astype(np.int32) for k in range(20)]
    made = _best_in_block(
        pa.table({"customer": pa.array(range(20), pa.int32()), "factors": customers.tolist(), "bought": pa.array(bought, pa.list_(pa.int32()))}),
        pa.table({"product": pa.array(numbers), "factors": products.tolist()}), 4,
    ).to_pylist()
    for k in range(20):
        scores = {int(n): float(customers[k] @ products[i]) for i, n in enumerate(numbers) if n not in bought[k]}
        assert [r["product"] for r in made if r["customer"] == k] == sorted(scores, key=lambda n: -scores[n])[:4]


def test_scoring_a_block_holds_few_scores_at_once():
    draw = np.random.default_rng(2)
    factors = lambda n: draw.normal(size=(n, 4)).tolist()
    customers = pa.table({"customer": pa.array(range(5000), pa.int32()), "factors": factors(5000), "bought": pa.array([[1]] * 5000, pa.list_(pa.int32()))})
    products = pa.table({"product": pa.array(range(4000), pa.int32()), "factors": factors(4000)})
    tracemalloc.start()
    found = _best_in_block(customers, products, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows == 15000 and peak < 100_000_000
