"""Quality metrics: run records, control totals, scorecards and trends."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.operators.combine import one_row
from ledgerlint.operators.rules import Rule
from ledgerlint.operators.totals import exact_totals
from ledgerlint.operators.validation import any_failed

RUN_COLUMNS = ("run_timestamp", "total_records", "valid_records", "failed_records", "data_quality_pct")


def quality_pct(valid: Column, total: Column) -> Column:
    """valid / total x 100, rounded half to even to one place; null when total is 0."""
    return F.bround(F.try_divide(valid * F.lit(100.0), total.cast("double")), 1)


def run_metrics(flagged: DataFrame, rules: Sequence[Rule], run_timestamp: dt.datetime) -> DataFrame:
    """One run-history row from a flagged frame whose row key is unique.

    failed_records counts records failing at least one rule, which equals the
    distinct row keys of the violation log.
    """
    failed = any_failed(rules)
    counts = flagged.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(~failed).alias("valid_records"),
        F.count_if(failed).alias("failed_records"),
    )
    return counts.select(
        F.lit(run_timestamp).cast("timestamp").alias("run_timestamp"),
        "total_records",
        "valid_records",
        "failed_records",
        quality_pct(F.col("valid_records"), F.col("total_records")).alias("data_quality_pct"),
    )


def run_record(counts: DataFrame, run_timestamp: dt.datetime, batch_date: dt.date | None = None) -> DataFrame:
    """A run-history row from a one-row frame of total/valid/failed counts.

    batch_date is the batch validated, or null for a run over a whole feed.
    """
    return counts.select(
        F.lit(run_timestamp).cast("timestamp").alias("run_timestamp"),
        F.lit(batch_date).cast("date").alias("batch_date"),
        F.col("total_records").cast("long"),
        F.col("valid_records").cast("long"),
        F.col("failed_records").cast("long"),
        quality_pct(F.col("valid_records"), F.col("total_records")).alias("data_quality_pct"),
    )


def table_counts(tables: Mapping[str, DataFrame], label: str = "table_name") -> DataFrame:
    """Row count of each table: (label, row_count), one small aggregate per table."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
        for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def control_totals(flagged: DataFrame, rules: Sequence[Rule], amount: str = "amount") -> DataFrame:
    """Source, valid and log row counts beside source and valid amount totals, from a flagged frame.

    Every (record, rule) pair that fails is a log row. Amounts are text; what isn't a number adds 0. Totals are exact, rounded half
    up to 2 places only at the end, 0 when empty, and null if they have more than
    36 digits before the point.
    """
    failed, sides = any_failed(rules), ("source_total", "valid_total")
    of_record = F.when(failed, F.array(F.lit("source_total"))).otherwise(F.array(*map(F.lit, sides)))
    totals = exact_totals(flagged.select(F.explode(of_record).alias("side"), F.col(amount).alias("amount")), "amount", ["side"])
    counted = one_row(
        flagged.agg(
            F.count(F.lit(1)).alias("source_count"),
            F.count_if(~failed).alias("valid_count"),
            reduce(Column.__add__, [F.count_if(rule.flag_column) for rule in rules]).alias("failed_log_rows"),
        ),
        totals.agg(*[F.coalesce(F.max(F.when(F.col("side") == side, F.col("total"))), F.lit("0.00")).alias(side) for side in sides]),
    )
    return counted.select("source_count", "valid_count", "failed_log_rows", *[F.col(side).try_cast("decimal(38,2)").alias(side) for side in sides])


def quality_scorecard(flagged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Run totals, duplicate and missing-value counts and the rules that failed.

    duplicate_count sums the Uniqueness rules, missing_value_count the
    Completeness rules (a row missing two fields counts twice), and
    failed_rules lists the names of rules with a failure, in suite order.
    """
    failed = any_failed(rules)
    counts = flagged.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(~failed).alias("valid_records"),
        F.count_if(failed).alias("failed_records"),
        *[F.count_if(F.col(r.flag_column)).alias(r.flag_column) for r in rules],
    )

    def dimension_total(dimension: str) -> Column:
        cols = [F.col(r.flag_column) for r in rules if r.dimension == dimension]
        return reduce(lambda a, b: a + b, cols, F.lit(0).cast("long"))

    failed_rules = F.array_compact(
        F.array(*[F.when(F.col(r.flag_column) > 0, F.lit(r.rule_name)) for r in rules])
    )
    return counts.select(
        "total_records",
        "valid_records",
        "failed_records",
        quality_pct(F.col("valid_records"), F.col("total_records")).alias("data_quality_pct"),
        dimension_total("Uniqueness").alias("duplicate_count"),
        dimension_total("Completeness").alias("missing_value_count"),
        failed_rules.alias("failed_rules"),
    )


def quality_trend(runs: DataFrame) -> DataFrame:
    """Quality per distinct run with the change since the previous run.

    The run history holds one row per run, a table that grows by a handful of
    rows a day, so a single ordered window over it is cheap.
    """
    distinct_runs = runs.select("run_timestamp", "batch_date", "data_quality_pct").distinct()
    previous = F.lag("data_quality_pct").over(Window.orderBy("run_timestamp"))
    return distinct_runs.select(
        "run_timestamp",
        "batch_date",
        "data_quality_pct",
        F.round(F.col("data_quality_pct") - previous, 1).alias("change_pct"),
    )


def run_history_consistency(runs: DataFrame, pct_tolerance: float = 0.05) -> DataFrame:
    """One row per (distinct run, problem) for runs whose record breaks a law.

    Problems: COUNTS_DO_NOT_ADD_UP, PCT_MISMATCH and MISSING_BATCH.
    """
    cols = ["run_timestamp", "batch_date", "total_records", "valid_records", "failed_records", "data_quality_pct"]
    distinct_runs = runs.select(*cols).distinct()
    total, valid, failed, pct = (F.col(c) for c in ("total_records", "valid_records", "failed_records", "data_quality_pct"))
    exact_pct = valid * F.lit(100.0) / total
    pct_bad = F.when(
        total > 0, pct.isNull() | (F.abs(pct - exact_pct) > F.lit(pct_tolerance))
    ).otherwise((total == 0) & pct.isNotNull())
    problems = F.array_compact(
        F.array(
            F.when(F.coalesce(valid + failed != total, F.lit(False)), F.lit("COUNTS_DO_NOT_ADD_UP")),
            F.when(F.coalesce(pct_bad, F.lit(False)), F.lit("PCT_MISMATCH")),
            F.when(F.col("batch_date").isNull(), F.lit("MISSING_BATCH")),
        )
    )
    return distinct_runs.select(*cols, F.explode(problems).alias("problem"))
