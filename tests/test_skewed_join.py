"""A many-to-one join over a made-up table in which one account holds most rows."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from tillroll.operators.skewed_join import join_to_one


def test_heavy_key_is_spread_over_tasks_and_no_row_is_lost(spark):
    rows = [(f"a{k}" if k % 3 == 0 else "hot", k) for k in range(9000)] + [(None, 1)]
    many = spark.createDataFrame(rows, "account string, invoice long")
    one = many.where("account IS NOT NULL").groupBy("account").agg(F.sum("invoice").alias("total"), F.count(F.lit(1)).alias("n"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = join_to_one(many, one, "account", "n").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    totals, tasks = defaultdict(int), defaultdict(lambda: defaultdict(int))
    for account, invoice in rows:
        totals[account] += invoice
    for r in found:
        tasks[r.account][r.task] += 1
    assert sorted((r.account, r.invoice, r.total) for r in found) == sorted((a, i, totals[a]) for a, i in rows if a)
    assert len(tasks["hot"]) == 8 and max(tasks["hot"].values()) < 2 * 6000 / 8
    assert all(len(t) == 1 for a, t in tasks.items() if a != "hot")


def test_empty_tables(spark):
    many = spark.createDataFrame([], "account string, invoice long")
    one = spark.createDataFrame([], "account string, total long, n long")
    joined = join_to_one(many, one, "account", "n")
    assert joined.columns == ["account", "invoice", "total"] and joined.count() == 0
