"""Product reports: sellers, prices, service lines, returns and basket affinity.

Product-level aggregations are bounded by the catalogue, not by the number of
lines, and run as ordinary partial/final aggregations. Basket affinity never
pairs every product with every other: pairs are only formed among products
that can still reach the answer (frequent enough to pass a support threshold,
or to enter the top-k), and the top-k search widens that set until the k-th
pair count proves nothing outside it can tie or beat it.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.functions import (
    is_credit_note,
    is_service_code,
    is_valid_sale,
    line_amount,
    money_sum,
    ratio_rounded,
)
from tillroll.operators.conform import TYPED_AND_SALES_SQL as _S
from tillroll.operators.ranking import top_k, top_n_per_group
from tillroll.operators.ranking_global import with_global_position


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """How many invoices (NULL invoice is one) have each number of lines."""
    sizes = sales.groupBy("invoice_no").agg(F.count(F.lit(1)).alias("basket_lines"))
    return sizes.groupBy("basket_lines").agg(F.count(F.lit(1)).alias("invoices"))


def invoice_value_percentiles(sales: DataFrame, probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    """Exact nearest-rank percentiles of invoice totals (NULL invoice is one group).

    The p-percentile is the total at ascending position ceil(p x n). Positions
    come from a distributed sort, so no task holds all invoice totals.
    """
    totals = sales.groupBy("invoice_no").agg(money_sum("line_amount").alias("total"))
    positioned = with_global_position(totals.select("total"), [F.asc("total")], "position")
    n = totals.agg(F.count(F.lit(1)).alias("invoices"))
    names = [f"p{round(p * 100):d}" for p in probabilities]
    ranks = []
    for p in probabilities:
        frac = Fraction(str(p))
        # ceil(p * n) in exact integer arithmetic
        ranks.append(
            F.call_function(
                "div", F.col("invoices") * frac.numerator + (frac.denominator - 1), F.lit(frac.denominator)
            )
        )
    # The wanted ranks are scalar subqueries over the invoice count, evaluated once.
    wanted = [n.select(r).scalar() for r in ranks]
    chosen = positioned.agg(
        *[F.max(F.when(F.col("position") == w, F.col("total"))).alias(nm) for w, nm in zip(wanted, names)]
    )
    return chosen.select(
        n.scalar().alias("invoices"), *[F.col(nm).cast("decimal(38,2)").alias(nm) for nm in names]
    )


def price_points_by_product(sales: DataFrame) -> DataFrame:
    """Per stock code: distinct unit prices (numerically), lowest and highest."""
    prices = sales.where(F.col("stock_code").isNotNull()).select("stock_code", "unit_price").distinct()
    return prices.groupBy("stock_code").agg(
        F.count("unit_price").alias("price_points"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
    )


def top_products_by_revenue(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k (stock_code, description) products with most revenue, with their units."""
    products = sales.groupBy("stock_code", "description").agg(
        money_sum("line_amount").alias("revenue"), F.sum("quantity").alias("units")
    )
    return top_k(
        products,
        [F.desc("revenue"), F.asc_nulls_last("stock_code"), F.asc_nulls_last("description")],
        k,
    )


def top_products_per_country(sales: DataFrame, n: int = 3) -> DataFrame:
    """Best-selling stock codes by units within each country, ties kept."""
    per_code = sales.groupBy("country", "stock_code").agg(F.sum("quantity").alias("units"))
    ranked = top_n_per_group(per_code, ["country"], F.desc("units"), n, [], rank_name="product_rank")
    return ranked.select("country", "stock_code", "units", "product_rank")


def product_monthly_units(sales: DataFrame) -> DataFrame:
    """Units, revenue and distinct invoices per (stock_code, year, month)."""
    keyed = sales.where(F.col("invoice_ts").isNotNull() & F.col("stock_code").isNotNull()).select(
        "*", F.year("invoice_ts").alias("year"), F.month("invoice_ts").alias("month")
    )
    grain = keyed.groupBy("stock_code", "year", "month", "invoice_no").agg(
        F.sum("quantity").alias("units"), F.sum("line_amount").alias("revenue")
    )
    return grain.groupBy("stock_code", "year", "month").agg(
        F.sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
        F.count("invoice_no").alias("invoices"),
    )


def non_product_revenue(sales: DataFrame) -> DataFrame:
    """Service codes (not starting with a digit): lines, revenue and share of all revenue."""
    codes = sales.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("lines"), money_sum("line_amount").alias("revenue")
    )
    # All revenue is a scalar subquery, evaluated once.
    total = codes.agg(F.sum("revenue")).scalar()
    return codes.where(is_service_code("stock_code")).select(
        "stock_code",
        "lines",
        "revenue",
        ratio_rounded("revenue", total, places=4).alias("share_pct"),
    )


def product_returns(typed: DataFrame) -> DataFrame:
    """Per stock code: units sold, units returned and the return rate (4 places)."""
    lines = typed.where(F.col("stock_code").isNotNull() & F.col("quantity").isNotNull())
    per_code = lines.groupBy("stock_code").agg(
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0)).alias("sold_units"),
        F.coalesce(F.sum(F.when(F.col("quantity") < 0, -F.col("quantity"))), F.lit(0)).alias(
            "returned_units"
        ),
    )
    return per_code.select(
        "stock_code",
        F.col("sold_units").cast("bigint").alias("sold_units"),
        F.col("returned_units").cast("bigint").alias("returned_units"),
        ratio_rounded("returned_units", "sold_units", places=4, scale=1).alias("return_rate"),
    )


def net_revenue_by_customer(typed: DataFrame) -> DataFrame:
    """Per customer: gross sales, returns (as a positive amount) and net revenue."""
    lines = typed.where(
        F.coalesce(F.col("customer_id") != "", F.lit(False))
        & F.col("quantity").isNotNull()
        & (F.col("unit_price") > 0)
    ).select("customer_id", line_amount("quantity", "unit_price").alias("amount"))
    zero = F.lit(0).cast("decimal(38,2)")
    per_customer = lines.groupBy("customer_id").agg(
        F.coalesce(money_sum(F.when(F.col("amount") > 0, F.col("amount"))), zero).alias("gross"),
        F.coalesce(money_sum(F.when(F.col("amount") < 0, -F.col("amount"))), zero).alias("returns"),
    )
    return per_customer.select(
        "customer_id", "gross", "returns", (F.col("gross") - F.col("returns")).cast("decimal(38,2)").alias("net")
    )


def returns_without_sale(typed: DataFrame) -> DataFrame:
    """(customer, product) pairs returned on credit notes but never among that customer's sales."""
    credits = typed.where(
        is_credit_note("invoice_no")
        & (F.col("quantity") < 0)
        & F.coalesce(F.col("customer_id") != "", F.lit(False))
        & F.col("stock_code").isNotNull()
    )
    sold = typed.where(is_valid_sale()).select("customer_id", "stock_code").distinct()
    unmatched = credits.join(sold, ["customer_id", "stock_code"], "left_anti")
    return unmatched.groupBy("customer_id", "stock_code").agg(
        F.sum(-F.col("quantity")).alias("returned_units"),
        F.count_distinct("invoice_no").alias("credit_notes"),
    )


def _baskets(sales: DataFrame) -> DataFrame:
    """Distinct (invoice_no, stock_code) of sales with both present."""
    return (
        sales.where(F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull())
        .select("invoice_no", "stock_code")
        .distinct()
    )


def _pairs(baskets: DataFrame) -> DataFrame:
    """Unordered code pairs (code_a < code_b) with the number of baskets holding both."""
    a = baskets.select("invoice_no", F.col("stock_code").alias("code_a"))
    b = baskets.select("invoice_no", F.col("stock_code").alias("code_b"))
    return (
        a.join(b, "invoice_no")
        .where(F.col("code_a") < F.col("code_b"))
        .groupBy("code_a", "code_b")
        .agg(F.count(F.lit(1)).alias("invoices"))
    )


def product_pairs(sales: DataFrame, k: int = 100, seed_products: int = 200) -> DataFrame:
    """The k product pairs bought together on most invoices (exact, ties cut by code order).

    A pair's count never exceeds the basket count of either product. Pairs are
    counted among products with at least tau baskets; when the k-th pair count
    found is at least tau, no pair involving a rarer product can reach it and
    the answer is exact. Otherwise tau drops to that k-th count and the search
    repeats. Only scalars (tau, the k-th count) come back to the driver.
    """
    checkpoint_root(sales.sparkSession)
    baskets = _baskets(sales).checkpoint(eager=True)
    counts = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    seed = counts.orderBy(F.desc("n"), "stock_code").limit(seed_products).agg(F.min("n")).first()[0]
    tau = max(int(seed or 1), 1)
    order = [F.desc("invoices"), F.asc("code_a"), F.asc("code_b")]
    while True:
        candidates = counts.where(F.col("n") >= tau).select("stock_code")
        pairs = _pairs(baskets.join(candidates, "stock_code", "left_semi"))
        top = top_k(pairs, order, k).checkpoint(eager=True)
        stats = top.agg(F.count(F.lit(1)).alias("rows"), F.min("invoices").alias("kth")).first()
        kth = int(stats["kth"]) if stats["rows"] == k else 0
        if kth >= tau or tau <= 1:
            return top.orderBy(*order)
        tau = max(kth, 1)


def product_association_rules(
    sales: DataFrame, min_support: float = 0.01, min_confidence: float = 0.2
) -> DataFrame:
    """Rules A -> B between single products with support, confidence and lift.

    Only products whose own support reaches `min_support` can be in a rule
    whose joint support does, so pairs are formed among those alone.
    Thresholds are compared in exact integer arithmetic.
    """
    basket_items = _baskets(sales)
    # The number of baskets is a scalar subquery, evaluated once.
    baskets = (
        sales.where(F.col("invoice_no").isNotNull())
        .select("invoice_no")
        .distinct()
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    support = Fraction(str(min_support))
    confidence = Fraction(str(min_confidence))
    counts = basket_items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n"))
    frequent = counts.where(F.col("n") * support.denominator >= baskets * support.numerator)
    pairs = _pairs(basket_items.join(frequent.select("stock_code"), "stock_code", "left_semi"))
    both = pairs.select(
        F.col("code_a").alias("antecedent"), F.col("code_b").alias("consequent"), "invoices"
    ).unionByName(
        pairs.select(F.col("code_b").alias("antecedent"), F.col("code_a").alias("consequent"), "invoices")
    )
    fa = frequent.select(F.col("stock_code").alias("antecedent"), F.col("n").alias("n_a"))
    fb = frequent.select(F.col("stock_code").alias("consequent"), F.col("n").alias("n_b"))
    rules = both.join(fa, "antecedent").join(fb, "consequent").where(
        (F.col("invoices") * support.denominator >= baskets * support.numerator)
        & (F.col("invoices") * confidence.denominator >= F.col("n_a") * confidence.numerator)
    )
    conf = F.col("invoices").cast("double") / F.col("n_a").cast("double")
    return rules.select(
        "antecedent",
        "consequent",
        F.col("invoices").alias("pair_invoices"),
        (F.col("invoices").cast("double") / baskets.cast("double")).alias("support"),
        conf.alias("confidence"),
        (conf / (F.col("n_b").cast("double") / baskets.cast("double"))).alias("lift"),
    )


BASKET_SIZE_DISTRIBUTION_SQL = _S + """
SELECT basket_lines, count(*) AS invoices
FROM (SELECT invoice_no, count(*) AS basket_lines FROM sales GROUP BY invoice_no) GROUP BY 1
"""

INVOICE_VALUE_PERCENTILES_SQL = _S + """
, t AS (SELECT invoice_no, sum(line_amount) AS total FROM sales GROUP BY invoice_no),
o AS (SELECT total, row_number() OVER (ORDER BY total) AS pos, count(*) OVER () AS n FROM t)
SELECT (SELECT count(*) FROM t) AS invoices,
       CAST(max(total) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS DECIMAL(38,2)) AS p50,
       CAST(max(total) FILTER (WHERE pos = (90 * n + 99) // 100) AS DECIMAL(38,2)) AS p90,
       CAST(max(total) FILTER (WHERE pos = (99 * n + 99) // 100) AS DECIMAL(38,2)) AS p99
FROM o
"""

PRICE_POINTS_BY_PRODUCT_SQL = _S + """
SELECT stock_code, count(DISTINCT unit_price) AS price_points, min(unit_price) AS min_price,
       max(unit_price) AS max_price
FROM sales WHERE stock_code IS NOT NULL GROUP BY 1
"""

TOP_PRODUCTS_BY_REVENUE_SQL = _S + """
SELECT stock_code, description, CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units
FROM sales GROUP BY 1, 2
ORDER BY revenue DESC, stock_code ASC NULLS LAST, description ASC NULLS LAST LIMIT 10
"""

TOP_PRODUCTS_PER_COUNTRY_SQL = _S + """
SELECT country, stock_code, units, product_rank FROM (
  SELECT country, stock_code, CAST(sum(quantity) AS BIGINT) AS units,
         CAST(rank() OVER (PARTITION BY country ORDER BY sum(quantity) DESC) AS INTEGER) AS product_rank
  FROM sales GROUP BY 1, 2) WHERE product_rank <= 3
"""

PRODUCT_MONTHLY_UNITS_SQL = _S + """
SELECT stock_code, CAST(year(invoice_ts) AS INTEGER) AS year, CAST(month(invoice_ts) AS INTEGER) AS month,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT invoice_no) AS invoices
FROM sales WHERE invoice_ts IS NOT NULL AND stock_code IS NOT NULL GROUP BY 1, 2, 3
"""

NON_PRODUCT_REVENUE_SQL = _S + """
SELECT stock_code, count(*) AS lines, CAST(sum(line_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(round(100 * sum(line_amount) / (SELECT sum(line_amount) FROM sales), 4) AS DOUBLE) AS share_pct
FROM sales WHERE stock_code IS NOT NULL AND NOT regexp_matches(stock_code, '^[0-9]') GROUP BY 1
"""

PRODUCT_RETURNS_SQL = _S + """
SELECT stock_code, CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS sold_units,
       CAST(coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned_units,
       CASE WHEN coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) > 0 THEN
         CAST(round(CAST(coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS DECIMAL(38,0))
                    / sum(quantity) FILTER (WHERE quantity > 0), 4) AS DOUBLE) END AS return_rate
FROM typed WHERE stock_code IS NOT NULL AND quantity IS NOT NULL GROUP BY 1
"""

NET_REVENUE_BY_CUSTOMER_SQL = _S + """
, l AS (SELECT customer_id, CAST(round(CAST(quantity AS DECIMAL(20,0)) * unit_price, 2) AS DECIMAL(18,2)) AS a
        FROM typed WHERE customer_id <> '' AND quantity IS NOT NULL AND unit_price > 0)
SELECT customer_id, CAST(coalesce(sum(a) FILTER (WHERE a > 0), 0) AS DECIMAL(38,2)) AS gross,
       CAST(coalesce(-sum(a) FILTER (WHERE a < 0), 0) AS DECIMAL(38,2)) AS returns,
       CAST(coalesce(sum(a) FILTER (WHERE a > 0), 0) + coalesce(sum(a) FILTER (WHERE a < 0), 0)
            AS DECIMAL(38,2)) AS net
FROM l GROUP BY 1
"""

RETURNS_WITHOUT_SALE_SQL = _S + """
SELECT c.customer_id, c.stock_code, CAST(-sum(c.quantity) AS BIGINT) AS returned_units,
       count(DISTINCT c.invoice_no) AS credit_notes
FROM typed c
WHERE starts_with(c.invoice_no, 'C') AND c.quantity < 0 AND c.customer_id <> '' AND c.stock_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sales s WHERE s.customer_id = c.customer_id AND s.stock_code = c.stock_code)
GROUP BY 1, 2
"""

PRODUCT_PAIRS_SQL = _S + """
, b AS (SELECT DISTINCT invoice_no, stock_code FROM sales WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL)
SELECT x.stock_code AS code_a, y.stock_code AS code_b, count(*) AS invoices
FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.stock_code < y.stock_code
GROUP BY 1, 2 ORDER BY invoices DESC, code_a, code_b LIMIT 100
"""

PRODUCT_ASSOCIATION_RULES_SQL = _S + """
, b AS (SELECT DISTINCT invoice_no, stock_code FROM sales WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL),
n AS (SELECT count(DISTINCT invoice_no) AS N FROM sales),
c AS (SELECT stock_code, count(*) AS k FROM b GROUP BY 1),
p AS (SELECT x.stock_code AS antecedent, y.stock_code AS consequent, count(*) AS pair_invoices
      FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.stock_code <> y.stock_code GROUP BY 1, 2)
SELECT antecedent, consequent, pair_invoices, pair_invoices / N AS support,
       pair_invoices / ca.k AS confidence, (pair_invoices / ca.k) / (cb.k / N) AS lift
FROM p, n, c ca, c cb
WHERE ca.stock_code = antecedent AND cb.stock_code = consequent
  AND 100 * pair_invoices >= N AND 5 * pair_invoices >= ca.k
"""
