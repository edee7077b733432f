"""Global positions and running totals without funnelling rows into one task.

A window with no partition key sends every row to a single task. For tables
that grow with the data (customers, invoices) the position of each row in a
total order is instead computed the way a distributed sort sees it: the rows
are range-partitioned and sorted, each keeps its index inside its sorted
partition, and a per-partition offset (one small row per partition) turns that
index into a global position. Running totals work the same way with
per-partition sums. The sorted table is checkpointed first so every later use
sees the same partitions and indexes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root

_PART = "_part"
_LOCAL = "_local"


def _sorted_with_index(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    checkpoint_root(df.sparkSession)
    row_id = F.monotonically_increasing_id()
    sorted_df = df.orderBy(*order).withColumn("_row_id", row_id)
    fixed = sorted_df.checkpoint(eager=True)
    return fixed.select(
        "*",
        F.shiftright("_row_id", 33).alias(_PART),
        (F.col("_row_id") - F.shiftleft(F.shiftright("_row_id", 33), 33)).alias(_LOCAL),
    ).drop("_row_id")


def with_global_position(
    df: DataFrame,
    order: Sequence[Column],
    position: str = "position",
    running: dict[str, str] | None = None,
) -> DataFrame:
    """Add `position` (1, 2, ... in the total `order`) and optional running sums.

    `running` maps an output name to a numeric column; the output holds the
    sum of that column over this row and all rows before it in the order.
    The order must be total (break ties on a key) for positions to be stable.
    """
    running = running or {}
    indexed = _sorted_with_index(df, order)
    per_part = indexed.groupBy(_PART).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_t_{o}") for o, c in running.items()]
    )
    # One row per partition of the sort: bounded by the partition count.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        _PART,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(f"_t_{o}").over(before), F.lit(0)).alias(f"_o_{o}") for o in running],
    )
    out = indexed.join(F.broadcast(offsets), _PART)
    out = out.withColumn(position, F.col("_offset") + F.col(_LOCAL) + 1)
    if running:
        # Rows of one sorted partition stay together; the sum runs inside it.
        within = Window.partitionBy(_PART).orderBy(_LOCAL).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        for o, c in running.items():
            out = out.withColumn(o, F.col(f"_o_{o}") + F.sum(c).over(within))
    drop = [_PART, _LOCAL, "_offset"] + [f"_o_{o}" for o in running]
    return out.drop(*drop)


def tile_of(position: Column | str, count: Column | str, tiles: int) -> Column:
    """The tile (1..tiles) of a 1-based position among `count` rows, as ``ntile`` assigns it.

    Tile sizes differ by at most one, the larger tiles first.
    """
    p = F.col(position) if isinstance(position, str) else position
    n = F.col(count) if isinstance(count, str) else count
    q = F.floor(n / tiles)
    r = n - q * tiles
    big = r * (q + 1)
    return F.when(p <= big, F.floor((p - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((p - big - 1) / q) + 1
    ).cast("int")
