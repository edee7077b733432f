"""Activity sessions and gaps per key, split by day so a hot key never lands in one task.

A session is a maximal run of a key's event times in which each time follows
the previous one by at most `gap`. Ordering all of a key's times in one window
would give a very active key (one account can hold a large share of all
lines) to a single task. Instead the times are cut into sessions within each
(key, calendar day), which spreads a hot key over its days, and only the first
and last session of every active day take part in the step that joins
sessions across midnight. That step sees one row per (key, day), bounded by
the calendar whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.clock import micros_between

_MICROS_PER_DAY = 86_400_000_000.0


def _gap_micros(minutes: int) -> int:
    return minutes * 60_000_000


def _micros_between(start: Column, end: Column) -> Column:
    return micros_between(start, end)


def session_starts(times: DataFrame, key: str, ts: str, gap_minutes: int) -> DataFrame:
    """(key, ts, session_start) for the distinct non-NULL event times of each key."""
    gap = _gap_micros(gap_minutes)
    distinct = (
        times.where(F.col(ts).isNotNull())
        .select(key, ts)
        .distinct()
        .withColumn("_day", F.to_date(ts))
    )
    in_day = Window.partitionBy(key, "_day").orderBy(ts)
    opens = F.coalesce(_micros_between(F.lag(ts).over(in_day), F.col(ts)) > gap, F.lit(True))
    local = distinct.withColumn(
        "_local", F.sum(opens.cast("int")).over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_local_start", F.min(ts).over(Window.partitionBy(key, "_day", "_local")))
    sessions = local.groupBy(key, "_day", "_local_start").agg(F.max(ts).alias("_local_end"))
    days = sessions.groupBy(key, "_day").agg(
        F.min("_local_start").alias("_first"),
        F.max("_local_start").alias("_last"),
        F.max("_local_end").alias("_last_end"),
    )
    # One row per (key, active day): ordering a key's days is bounded by the calendar.
    by_day = Window.partitionBy(key).orderBy("_day")
    merges = F.coalesce(
        _micros_between(F.lag("_last_end").over(by_day), F.col("_first")) <= gap, F.lit(False)
    )
    days = days.withColumn("_merges", merges)
    # The session ending a day starts where its chain started: on an earlier day
    # only while every day in between was a single session joined at midnight.
    anchor = F.when(~(F.col("_merges") & (F.col("_first") == F.col("_last"))), F.col("_last"))
    days = days.withColumn(
        "_carry",
        F.last(anchor, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0)),
    )
    days = days.withColumn(
        "_first_start",
        F.when(F.col("_merges"), F.lag("_carry").over(by_day)).otherwise(F.col("_first")),
    )
    joined = local.join(days.select(key, "_day", "_first", "_first_start"), [key, "_day"])
    start = F.when(F.col("_local_start") == F.col("_first"), F.col("_first_start")).otherwise(
        F.col("_local_start")
    )
    return joined.select(key, ts, start.alias("session_start"))


def gap_stats(times: DataFrame, key: str, ts: str) -> DataFrame:
    """Per key with two or more distinct times: gap count, mean, min and max gap in days.

    Gaps inside a day come from a window per (key, day); gaps across days
    from one row per (key, active day). The mean is the whole span divided by
    the number of gaps, which is what the consecutive gaps add up to.
    """
    distinct = (
        times.where(F.col(ts).isNotNull())
        .select(key, ts)
        .distinct()
        .withColumn("_day", F.to_date(ts))
    )
    in_day = Window.partitionBy(key, "_day").orderBy(ts)
    inside = distinct.select(key, _micros_between(F.lag(ts).over(in_day), F.col(ts)).alias("_gap"))
    days = distinct.groupBy(key, "_day").agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last")
    )
    by_day = Window.partitionBy(key).orderBy("_day")
    across = days.select(key, _micros_between(F.lag("_last").over(by_day), F.col("_first")).alias("_gap"))
    gaps = inside.unionByName(across).where(F.col("_gap").isNotNull())
    stats = gaps.groupBy(key).agg(
        F.count(F.lit(1)).alias("gaps"),
        F.sum("_gap").alias("_span"),
        F.min("_gap").alias("_min"),
        F.max("_gap").alias("_max"),
    )
    return stats.select(
        key,
        "gaps",
        (F.col("_span") / F.col("gaps") / F.lit(_MICROS_PER_DAY)).alias("mean_gap_days"),
        (F.col("_min") / F.lit(_MICROS_PER_DAY)).alias("min_gap_days"),
        (F.col("_max") / F.lit(_MICROS_PER_DAY)).alias("max_gap_days"),
    )
