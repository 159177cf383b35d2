"""A hot duplicate ID (a third of the rows) is judged exactly without landing in one task."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlint.operators import validation as V
from ledgerlint.plans.presets import order_rules, rule_by_id
from ledgerlint.sources.feed import FEED_SCHEMA

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_id_is_split_and_exact(spark):
    n = 6000
    # Made-up feed: every third record repeats one hot ID, every fifth has none, the rest are unique.
    rows = []
    for i in range(n):
        if i % 3 == 0:
            oid = "ORD0000000007"
        elif i % 5 == 0:
            oid = None
        else:
            oid = f"ORD{100000 + i:010d}"
        rows.append((i + 2, dt.date(2026, 5, 7), "f", oid, "CUST00000001", "2026-05-01", "10.00", "Shipped", None))
    feed = spark.createDataFrame(rows, FEED_SCHEMA).repartition(8)
    previous = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        rule = rule_by_id("R05", order_rules())
        flagged = V.flag_rows(feed, [rule])
        hits = sorted(r["row_number"] for r in flagged.collect() if r[rule.flag_column])
        plan = flagged._jdf.queryExecution().executedPlan().toString()
        # Counting the flags keeps the lookup joins in the plan; the partition id is the join task's.
        per_task = (
            flagged.groupBy(F.spark_partition_id())
            .agg(F.count(F.lit(1)).alias("count"), F.count_if(F.col(rule.flag_column)).alias("hits"))
            .collect()
        )
    finally:
        for k, v in previous.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert hits == [i + 2 for i in range(3, n, 3)]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
    assert max(r["count"] for r in per_task) < n / 4
