"""Joining a large table to a one-row-per-key lookup when a few keys are hot.

A lookup built by aggregating the same table on the join key keeps that
aggregate's partitioning, so the join adds no shuffle of its own and adaptive
execution has no exchange under the join to split: a key carried by a third of
the rows would land in one task. `lookup_join` removes the hot keys from that
path. Keys with at least one `HOT_SHARE`-th of all probe rows (so at most
`HOT_SHARE` of them) are joined by broadcast, which moves no probe rows;
the probe rows of those keys then take a per-row filler key for the remaining
join, so they spread evenly, and a guard keeps them from matching anything
there. Every other key joins as usual. A small lookup is broadcast or shuffled as
Spark decides; a large one is hashed part by part, so that the wider probe rows
need no sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.sources.storage import shared_dir

HOT_SHARE = 1000

# A lookup with more keys than this is too large to broadcast.
MANY_KEYS = 100_000
# Keys that a task can hold in a hash table, which can't be spilled to disk.
KEYS_PER_TASK = 1_000_000


def lookup_join(
    probe: DataFrame,
    lookup: DataFrame,
    probe_key: Column,
    lookup_key: str,
    weight: str,
    spread_by: Column,
    hot_share: int = HOT_SHARE,
) -> DataFrame:
    """Left-join `probe` to `lookup` (one row per string key), adding the lookup's other columns.

    The lookup is computed once and checkpointed. `weight` is a lookup column ranking keys by how many probe rows carry them;
    `spread_by` is a probe expression that differs between rows (a row key).
    """
    shared_dir(probe.sparkSession)
    lookup = lookup.checkpoint()
    size = lookup.agg(F.sum(weight).alias("total"), F.count(F.lit(1)).alias("keys")).first()
    payload = [c for c in lookup.columns if c not in (lookup_key, weight)]
    hot = (
        lookup.where(F.col(weight) * hot_share >= F.lit(size["total"]))
        .select(F.col(lookup_key).alias("_hot_key"), *[F.col(c).alias(f"_hot_{c}") for c in payload])
    )
    keyed = probe.select("*", probe_key.alias("_probe_key"), spread_by.cast("string").alias("_lookup_spread"))
    step = keyed.join(F.broadcast(hot), F.col("_probe_key") == F.col("_hot_key"), "left")
    is_hot = F.col("_hot_key").isNotNull()
    cold_key = F.when(is_hot, F.concat(F.lit("\u0000"), F.col("_lookup_spread"))).otherwise(F.col("_probe_key"))
    cold = lookup.select(F.col(lookup_key).alias("_cold_lookup"), *[F.col(c).alias(f"_cold_{c}") for c in payload])
    if MANY_KEYS < size["keys"] <= KEYS_PER_TASK * int(probe.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        cold = cold.hint("shuffle_hash")
    joined = step.join(cold, (cold_key == F.col("_cold_lookup")) & ~is_hot, "left")
    return joined.select(
        *[F.col(c) for c in probe.columns],
        *[F.coalesce(F.col(f"_hot_{c}"), F.col(f"_cold_{c}")).alias(c) for c in payload],
    )
