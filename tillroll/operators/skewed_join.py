"""A many-to-one join that spreads keys with very many rows over several tasks.

A plain shuffle join sends all rows of a key to one task, so an account with a
tenth of all invoices makes that task as long as the table grows. The one side
of such a join often knows how many rows each of its keys has on the other
side. Keys with more than their share are cut into parts by that measured
count: their many rows are dealt over the parts, and their single row is
repeated once for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICES = 200


def join_to_one(many: DataFrame, one: DataFrame, key: str, rows: str, slices: int = SLICES) -> DataFrame:
    """`many` with the columns of its key's row in `one`; rows without one are dropped.

    `one` has one row per key, and its column `rows` says how many rows of `many`
    carry the key; that column is not returned. A key with over 1 / `slices` of
    all rows is split. There are fewer than `slices` such keys however large
    the tables are, so their list is small enough to broadcast.
    """
    total = one.agg(F.sum(rows)).scalar()
    counted = one.withColumn("_parts", F.greatest(F.lit(1), F.ceil(F.col(rows) * slices / total)).cast("int"))
    heavy = counted.where("_parts > 1").select(key, "_parts")
    part = F.pmod(F.xxhash64(*many.columns), F.coalesce("_parts", F.lit(1)))
    dealt = many.join(F.broadcast(heavy), key, "left").withColumn("_part", part.cast("int")).drop("_parts")
    repeated = counted.withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts", rows)
    return dealt.join(repeated, [key, "_part"]).drop("_part")
