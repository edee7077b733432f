"""Intermediate tables in shared storage, and gapless numbers over them.

Executors may be lost at any time, so a result that several later steps read
is written once as Parquet under the session's checkpoint folder and read
back. Everything downstream then starts from files instead of a lineage that
would have to be recomputed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root

PART, AT = "_part", "_at"


def new_folder(df: DataFrame, name: str) -> str:
    """A path under the checkpoint folder that no other call has been given."""
    return f"{checkpoint_root(df.sparkSession)}/tillroll-llm/{name}-{uuid.uuid4().hex}"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a folder of its own in shared storage and read it back."""
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise_in_order(df: DataFrame, name: str) -> DataFrame:
    """As `materialise`, with each row's partition and place in it stored beside it.

    The two columns `_part` and `_at` are written with the rows, so every later
    read agrees on them however Spark splits the files.
    """
    placed = df.withColumn(PART, F.spark_partition_id()).withColumn(AT, F.monotonically_increasing_id())
    return materialise(placed, name)


def number_within(placed: DataFrame, keys: list[str], into: str) -> DataFrame:
    """Number the rows of each key from 0 without gaps, in stored order.

    Takes a table from `materialise_in_order`; the keys must not be null. Rows
    are ranked inside their own stored partition and moved up by the counts of
    the partitions before it, so a key that holds most of the table is still
    numbered by as many tasks as there are partitions.
    """
    before = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(PART, *keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(PART, *keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    rank = F.row_number().over(Window.partitionBy(PART, *keys).orderBy(AT)) - 1
    return (
        placed.withColumn("_rank", rank)
        .join(starts, [PART, *keys])
        .withColumn(into, (F.col("_start") + F.col("_rank")).cast("long"))
        .drop("_rank", "_start", PART, AT)
    )
