"""Ordering operators: global top-k and top-n per group.

Both keep the work distributed. A global top-k is ``orderBy().limit()``, which
Catalyst plans as ``TakeOrderedAndProject``: every partition keeps its own k
best rows and only those reach the final merge. Top-n per group ranks first
and filters on the rank before any tie-breaking numbering, so Spark inserts a
``WindowGroupLimit`` on both sides of the shuffle and a hot group ships only
its n best rows per map partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows of df in the given total order; ties at the cut follow the order."""
    return df.orderBy(*order).limit(k)


def top_n_per_group(
    df: DataFrame,
    partition: Sequence[str],
    value: Column,
    n: int,
    tie_break: Sequence[Column],
    rank_name: str = "rank",
    position_name: str | None = None,
) -> DataFrame:
    """Rows whose rank within their group is at most n, keeping ties.

    rank is 1 plus the number of rows of the group ranked strictly before on
    `value` (an ordering column such as ``desc("revenue")``). When
    `position_name` is given, rows are also numbered 1, 2, ... within the group
    by `value` and then `tie_break`.
    """
    by_value = Window.partitionBy(*partition).orderBy(value)
    ranked = df.withColumn(rank_name, F.rank().over(by_value)).where(F.col(rank_name) <= n)
    if position_name is None:
        return ranked
    by_position = Window.partitionBy(*partition).orderBy(value, *tie_break)
    return ranked.withColumn(position_name, F.row_number().over(by_position))
