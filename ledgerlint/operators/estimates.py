"""Estimates: distinct counts, quantiles, sampled shares and top senders.

Sketch aggregates (HyperLogLog++, quantile summaries) combine map-side, so
their cost per group is a fixed-size buffer whatever the group's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, group: str, column: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(group, estimate) of distinct present values per group, from a HyperLogLog++ sketch."""
    return df.groupBy(group).agg(F.approx_count_distinct(F.col(column), rsd).alias("approx_distinct"))


def approx_quantiles(df: DataFrame, value: str, probabilities: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per probability p with an estimate whose rank error is at most N / accuracy."""
    sketch = df.agg(F.percentile_approx(value, list(probabilities), accuracy).alias("q"))
    entries = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("q").alias("estimate"))
    return sketch.select(F.inline(entries)).select(F.col("p"), F.col("estimate"))


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows kept with probability `fraction`, each decided by a seeded hash of its key.

    The decision depends only on (seed, key), never on partitioning or task
    retries, so the same seed always gives the same sample.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(scale))
    return df.where(draw < F.lit(int(round(fraction * scale))))


def failing_share(flagged: DataFrame, failed: Column) -> DataFrame:
    """One row: rows and the share of them that fail (null when there are none)."""
    return flagged.agg(F.count(F.lit(1)).alias("sample_rows"), F.count_if(failed).alias("_f")).select(
        "sample_rows", F.try_divide(F.col("_f").cast("double"), F.col("sample_rows")).alias("estimated_failed_share")
    )


def top_senders(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The k keys with the most rows (null keys ignored): top_rank, key, approx_rows.

    Counts are exact, so they are within any error bound. Counting is a
    map-side-combined aggregate and the top k are taken per partition before
    merging, so no step sorts every key.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("approx_rows"))
    top = counts.orderBy(F.desc("approx_rows"), F.asc(key)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("approx_rows"), F.asc(key)))
    return top.select(rank.cast("int").alias("top_rank"), key, "approx_rows")
