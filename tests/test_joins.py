"""The hot-key lookup join equals a plain left join, whatever the key distribution."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlint.operators import joins
from ledgerlint.operators.joins import lookup_join

# Made-up keys: a few very hot ones, some cold ones, some absent from the lookup, and nulls.
KEYS = ["hot-a", "hot-b", "c1", "c2", "c3", "missing", "\u0000x", None]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    keys=st.lists(st.sampled_from(KEYS), min_size=0, max_size=60),
    hot_share=st.sampled_from([1, 2, 1000]),
)
def test_lookup_join_equals_left_join(spark, keys, hot_share):
    probe = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, k string")
    lookup = spark.createDataFrame(
        [("hot-a", 100, "A"), ("hot-b", 90, "B"), ("c1", 1, "one"), ("c2", 2, None), ("\u0000x", 1, "weird")],
        "key string, weight long, payload string",
    )
    got = lookup_join(probe, lookup, F.col("k"), "key", "weight", F.col("id"), hot_share=hot_share)
    expected = probe.join(lookup.drop("weight"), probe["k"] == lookup["key"], "left").select("id", "k", "payload")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_rows_are_not_sorted_to_join_a_large_lookup(spark, monkeypatch):
    monkeypatch.setattr(joins, "MANY_KEYS", 10, raising=False)
    probe = spark.range(2000).selectExpr("id", "CAST(id % 70 AS STRING) AS k")
    lookup = spark.range(50).selectExpr("CAST(id AS STRING) AS key", "2L AS weight", "id * 3 AS payload")
    joined = lookup_join(probe, lookup, F.col("k"), "key", "weight", F.col("id"), hot_share=1)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    expected = [(i, str(i % 70), i % 70 * 3 if i % 70 < 50 else None) for i in range(2000)]
    assert sorted(map(tuple, joined.collect())) == expected
