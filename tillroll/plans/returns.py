"""Match returned units to the purchases they most likely came from.

A return takes its units from the customer's latest purchase of the product
that still has some, then from the one before, like plates from a stack. All
lines of one moment count together, purchases first. Matching runs over rows in
order of time, one pair of customer and product after the other, and holds
only the purchases whose units are not all back yet.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import has_customer
from tillroll.operators.dealing import deal_out

PAIR = ("customer_id", "stock_code")
MATCHED_SCHEMA = (
    "customer_id string, stock_code string, happened_at timestamp_ntz, sold_units bigint, returned_units bigint, "
    "last_returned_at timestamp_ntz, uncovered_units bigint"
)
_BATCH_ROWS = 10_000


def _match(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Rows (customer, code, time, sold, returned) in order to rows of MATCHED_SCHEMA."""
    pair, open_purchases = None, []  # [time, sold, units left, time of the last return]
    for customer, code, at, sold, returned in rows:
        if (customer, code) != pair:
            for time, units, left, last in open_purchases:
                yield *pair, time, units, units - left, last, 0
            pair, open_purchases = (customer, code), []
        if sold:
            open_purchases.append([at, sold, sold, None])
        while returned and open_purchases:
            latest = open_purchases[-1]
            taken = min(returned, latest[2])
            returned -= taken
            latest[2] -= taken
            latest[3] = at
            if latest[2]:
                break
            open_purchases.pop()
            yield *pair, latest[0], latest[1], latest[1], at, 0
        if returned:
            yield *pair, at, 0, 0, None, returned
    for time, units, left, last in open_purchases:
        yield *pair, time, units, units - left, last, 0


def _match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    time = pa.timestamp("us")
    types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    names = [part.split()[0] for part in MATCHED_SCHEMA.split(", ")]

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.cast(pa.int64()).to_pylist() if c.type == time else c.to_pylist() for c in batch.columns))

    def made(held: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*held), types)]
        return pa.RecordBatch.from_arrays([c.cast(time) if n.endswith("_at") else c for c, n in zip(columns, names)], names)

    held: list[tuple] = []
    for row in _match(rows()):
        held.append(row)
        if len(held) == _BATCH_ROWS:
            yield made(held)
            held = []
    if held:
        yield made(held)


def match_returns(typed: DataFrame) -> DataFrame:
    """Purchases with the units that came back, and returns that no purchase covers.

    `typed` are conformed lines; those without a customer, code, quantity or
    time, or with a price that is not positive, take no part. A purchase is all
    units a customer bought of a code at one time, with returned_units and
    last_returned_at (null when nothing came back). Returned units beyond all
    earlier purchases make a row of their own with sold_units 0 and
    uncovered_units. Pairs without any return never leave Spark's own operators.
    """
    units = lambda condition: F.coalesce(F.sum(F.when(condition, F.abs("quantity"))), F.lit(0))
    # All that follows stays within a pair, so the lines are read and dealt out once.
    happened = deal_out(
        typed.where((F.col("unit_price") > 0) & has_customer("customer_id") & (F.col("quantity") != 0))
        .where(F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("invoice_ts").isNotNull())
        .select(*PAIR, "invoice_ts", "quantity"),
        *PAIR, rows=typed.count(),
    )
    moments = happened.groupBy(*PAIR, "invoice_ts").agg(
        units(F.col("quantity") > 0).alias("sold"), units(F.col("quantity") < 0).alias("returned")
    )
    returned = moments.where("returned > 0").select(*PAIR).distinct()
    kept = moments.join(returned, list(PAIR), "left_anti").select(
        *PAIR, F.col("invoice_ts").alias("happened_at"), F.col("sold").alias("sold_units"), F.lit(0).cast("long").alias("returned_units"),
        F.lit(None).cast("timestamp_ntz").alias("last_returned_at"), F.lit(0).cast("long").alias("uncovered_units"),
    )
    in_order = moments.join(returned, list(PAIR), "left_semi").sortWithinPartitions(*PAIR, "invoice_ts")
    return kept.unionByName(in_order.mapInArrow(_match_batches, MATCHED_SCHEMA))


def purchases(matched: DataFrame) -> DataFrame:
    """One row per purchase with the units returned from it."""
    return matched.where("sold_units > 0").select(
        *PAIR, F.col("happened_at").alias("purchased_at"), "sold_units", "returned_units", "last_returned_at"
    )


def uncovered_returns(matched: DataFrame) -> DataFrame:
    """Returned units that no earlier purchase covers, by customer, code and time of return."""
    return matched.where("uncovered_units > 0").select(*PAIR, F.col("happened_at").alias("returned_at"), "uncovered_units")
