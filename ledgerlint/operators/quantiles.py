"""Quantiles per group: exact selection with bounded tasks, and sketches.

`exact_group_quantile` returns the exact ceil(p*k)-th smallest value of every
group without sorting a whole group in one task. A quantile sketch
(percentile_approx, map-side combined) brackets the answer per group; rows are
then counted below the bracket, and only the rows inside it - a small share of
a large group - are ranked. A group whose bracket fails its count check (the
sketch's rank guarantee makes this a safety net only) is ranked in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.operators.joins import lookup_join
from ledgerlint.sources.storage import shared_dir

SKETCH_ACCURACY = 10_000


def exact_group_quantile(
    df: DataFrame,
    group: str,
    value: str,
    p: float,
    output: str = "quantile",
    accuracy: int = SKETCH_ACCURACY,
    row_key: str | None = None,
) -> DataFrame:
    """(group, k, output): k values and their exact ceil(p*k)-th smallest per group.

    Null values are ignored; groups without values are absent. `group` is a text
    column; `row_key`, when given, tells rows apart so a hot group's rows spread
    over tasks when they meet the per-group figures.
    """
    spread = F.xxhash64(F.col(value), F.col(row_key)) if row_key else F.xxhash64(F.col(value))
    values = df.select(group, value, spread.alias("_spread")).where(F.col(value).isNotNull())
    margin = 2.0 / accuracy
    lo_p, hi_p = max(0.0, p - margin), min(1.0, p + margin)
    stats = values.groupBy(group).agg(
        F.count(F.lit(1)).alias("_k"),
        F.percentile_approx(value, [lo_p, hi_p], accuracy).alias("_b"),
    )
    shared_dir(df.sparkSession)
    # Per-group figures are small (one row per group) and used several times:
    # they are written once to the checkpoint folder.
    stats = stats.select(
        group,
        "_k",
        F.greatest(F.ceil(F.col("_k") * F.lit(p)), F.lit(1)).cast("long").alias("_t"),
        F.col("_b")[0].alias("_lo"),
        F.col("_b")[1].alias("_hi"),
    ).checkpoint()
    with_bracket = lookup_join(values, stats, F.col(group), group, "_k", F.col("_spread"))
    below = with_bracket.groupBy(group).agg(
        F.count_if(F.col(value) < F.col("_lo")).alias("_below"),
        F.count_if(F.col(value) <= F.col("_hi")).alias("_upto"),
    )
    bracket = (
        stats.join(below, group)
        .withColumn("_ok", (F.col("_below") < F.col("_t")) & (F.col("_t") <= F.col("_upto")))
        .checkpoint()
    )
    # Candidate values are counted per distinct value first, so ties (a hot
    # group repeating one amount) collapse map-side before any ranking.
    candidates = (
        lookup_join(values, bracket.select(group, "_k", "_ok", "_lo", "_hi"), F.col(group), group, "_k", F.col("_spread"))
        .where(~F.col("_ok") | ((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi"))))
        .groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("_c"))
        .join(bracket.select(group, "_k", "_t", "_ok", "_below"), group)
    )
    offset = F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0))
    running = F.sum("_c").over(
        Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = candidates.withColumn("_upto_here", offset + running)
    hit = (ranked["_upto_here"] >= ranked["_t"]) & (ranked["_upto_here"] - ranked["_c"] < ranked["_t"])
    return ranked.where(hit).select(group, F.col("_k").alias("k"), F.col(value).alias(output))


def robust_outliers(
    df: DataFrame, group: str, value: str, min_count: int = 20, threshold: float = 5.0
) -> DataFrame:
    """Rows whose value lies more than `threshold` median absolute deviations from
    their group's lower median, for groups with at least `min_count` values.

    Adds median_value and mad columns; groups whose mad is 0 flag nothing.
    """
    key = "row_number" if "row_number" in df.columns else None
    spread = F.xxhash64(F.col(value), F.col(key)) if key else F.xxhash64(F.col(value))
    medians = (
        exact_group_quantile(df, group, value, 0.5, "median_value", row_key=key).where(F.col("k") >= min_count).checkpoint()
    )
    deviations = (
        lookup_join(df, medians.select(group, "k", "median_value"), F.col(group), group, "k", spread)
        .where(F.col("median_value").isNotNull())
        .withColumn("_dev", F.abs(F.col(value) - F.col("median_value")))
        .checkpoint()
    )
    mads = exact_group_quantile(deviations, group, "_dev", 0.5, "mad", row_key=key).checkpoint()
    return (
        lookup_join(deviations, mads.select(group, "k", "mad"), F.col(group), group, "k", spread)
        .where((F.col("mad") > 0) & (F.col("_dev") > F.lit(threshold) * F.col("mad")))
        .drop("_dev")
    )
