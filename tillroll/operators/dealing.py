"""Tasks whose number follows the table, for steps in which nearly every row is a group of its own.

Such groups cannot be thinned out before the shuffle, and Spark's number of
shuffle partitions is fixed, so what one task holds would grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def deal_out(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """`df` with rows of equal `keys` in one task and about ROWS_PER_TASK rows in each.

    `rows` is the size to plan for; without it the rows are counted, which for
    files takes only their metadata. Grouping by the keys and any further
    columns then needs no other shuffle.
    """
    tasks = -(-(df.count() if rows is None else rows) // ROWS_PER_TASK)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys)
