"""Profiles and breakdowns of a flagged feed.

Every breakdown is a grouped aggregate with map-side combining, so a hot
customer or landing day is reduced to one partial row per task before the
shuffle. Rule-pair counts are one global aggregate over the flags, not a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.functions.parsing import as_date
from ledgerlint.functions.tokens import MISSING_TOKENS, is_missing_token
from ledgerlint.operators.rules import Rule
from ledgerlint.operators.validation import any_failed

ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_upper(col: Column) -> Column:
    """Upper-case ASCII letters only; every other character is left alone."""
    return F.translate(col, ASCII_LOWER, ASCII_UPPER)


def violations_by_day(flagged: DataFrame, rules: Sequence[Rule], day: str = "batch_date") -> DataFrame:
    """Per (day, rule): failed_count, batch_rows and failed_share, zeros included."""
    per_day = flagged.groupBy(day).agg(
        F.count(F.lit(1)).alias("batch_rows"),
        *[F.count_if(F.col(r.flag_column)).alias(r.flag_column) for r in rules],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(r.rule_id).alias("rule_id"),
                F.lit(r.rule_name).alias("rule_name"),
                F.col(r.flag_column).alias("failed_count"),
            )
            for r in rules
        ]
    )
    return per_day.select(day, "batch_rows", F.inline(entries)).select(
        day,
        "rule_id",
        "rule_name",
        "failed_count",
        "batch_rows",
        (F.col("failed_count") / F.col("batch_rows")).alias("failed_share"),
    )


def failures_by(flagged: DataFrame, rules: Sequence[Rule], key: str) -> DataFrame:
    """Per key value (null is one group): total_rows, failed_rows and failed_share."""
    return (
        flagged.groupBy(key)
        .agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(any_failed(rules)).alias("failed_rows"))
        .withColumn("failed_share", F.col("failed_rows") / F.col("total_rows"))
    )


def rule_cooccurrence(flagged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows failing both rules of each unordered pair, listing pairs seen at least once."""
    pairs = list(combinations(rules, 2))
    counts = flagged.agg(
        *[
            F.count_if(F.col(a.flag_column) & F.col(b.flag_column)).alias(f"{a.rule_id}|{b.rule_id}")
            for a, b in pairs
        ]
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(min(a.rule_id, b.rule_id)).alias("rule_a"),
                F.lit(max(a.rule_id, b.rule_id)).alias("rule_b"),
                F.col(f"`{a.rule_id}|{b.rule_id}`").alias("row_count"),
            )
            for a, b in pairs
        ]
    )
    return counts.select(F.inline(entries)).where(F.col("row_count") > 0)


def column_profile(df: DataFrame, columns: Sequence[str], tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Per text column: rows, real nulls, missing tokens, distinct values and lengths.

    The columns are stacked into (column_name, value) pairs and counted per
    distinct pair with map-side combining, so frequent values collapse early;
    a second small aggregate folds the pairs into one row per column.
    """
    stacked = df.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        )
    )
    per_value = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    is_token = F.coalesce(is_missing_token(F.col("value"), tokens), F.lit(False))
    real = F.col("value").isNotNull() & ~is_token
    length = F.when(real, F.length("value"))
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(is_token, F.col("n"))), F.lit(0)).alias("token_count"),
        F.count_if(real).alias("distinct_count"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    )
    return profile.select(
        "column_name",
        F.col("row_count").cast("long"),
        F.col("null_count").cast("long"),
        F.col("token_count").cast("long"),
        F.col("distinct_count").cast("long"),
        F.col("min_length").cast("int"),
        F.col("max_length").cast("int"),
    )


def value_profile(df: DataFrame, column: str, allowed: Sequence[str], strip: str = " \t\r\n") -> DataFrame:
    """Every distinct value (and null) with its frequency, whether it is allowed and
    the allowed value it most plausibly means.

    The plausible value is the allowed one equal to the value once `strip`
    characters are removed from both ends, ignoring ASCII case only.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    c = F.col(column)
    folded = ascii_upper(F.trim(c, F.lit(strip)))
    canonical = F.lit(None).cast("string")
    for value in reversed(list(allowed)):
        canonical = F.when(folded == F.lit(value.upper()), F.lit(value)).otherwise(canonical)
    return counts.select(
        column,
        "row_count",
        F.coalesce(c.isin(list(allowed)), F.lit(False)).alias("is_allowed"),
        F.when(c.isNotNull(), canonical).alias("canonical"),
    )


def late_arrivals(df: DataFrame, allowed_delay_days: int, date_column: str = "order_date") -> DataFrame:
    """Records whose parsed date lies more than the allowed delay before their landing day."""
    return (
        df.select("row_number", "batch_date", as_date(F.col(date_column)).alias("order_date"))
        .withColumn("days_late", F.datediff("batch_date", "order_date"))
        .where(F.col("days_late") > F.lit(allowed_delay_days))
        .select("row_number", "batch_date", "order_date", F.col("days_late").cast("int"))
    )


def unknown_references(df: DataFrame, column: str, master: DataFrame, master_column: str) -> DataFrame:
    """Rows whose present key is not held by the master table (byte for byte).

    The master is a dimension whose size does not grow with the feed; Spark
    broadcasts it when its measured size is under the broadcast threshold and
    falls back to a shuffle join (with skew splitting) otherwise.
    """
    keys = master.select(F.col(master_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    present = df.where(F.col(column).isNotNull()).select("row_number", column)
    return present.join(keys, column, "left_anti").select("row_number", column)


def quality_drift(flagged: DataFrame, rules: Sequence[Rule], window_days: int = 7) -> DataFrame:
    """Per landing day: failed share, mean share of the preceding days present, and drift.

    Days are few (one row per landing day after the aggregate), so the ordered
    window runs over a small frame.
    """
    per_day = flagged.groupBy("batch_date").agg(
        (F.count_if(any_failed(rules)) / F.count(F.lit(1))).alias("failed_share")
    )
    preceding = Window.orderBy("batch_date").rowsBetween(-window_days, -1)
    baseline = F.avg("failed_share").over(preceding)
    return per_day.select("batch_date", "failed_share", baseline.alias("baseline_share")).withColumn(
        "drift", F.col("failed_share") - F.col("baseline_share")
    )

