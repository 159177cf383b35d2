"""The reconciliation checks for many batches at once: each check is one grouped pass, however many batches there are."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.operators.checks import totals_agree
from ledgerlint.operators.totals import exact_totals


def batch_counts(raw: DataFrame, clean: DataFrame, failed: DataFrame, by: str = "batch_date", key: str = "row_number") -> DataFrame:
    """Raw rows, clean rows and distinct failed records of each batch: total_records, valid_records, failed_records."""
    sides = {"total_records": raw.select(by), "valid_records": clean.select(by), "failed_records": failed.select(by, key).distinct().select(by)}
    rows = reduce(DataFrame.unionByName, [df.withColumn("side", F.lit(side)) for side, df in sides.items()])
    return rows.groupBy(by).agg(*[F.count_if(F.col("side") == side).alias(side) for side in sides])


def failing_checks(
    raw: DataFrame, clean: DataFrame, failed: DataFrame, summary: DataFrame, row_offences: Mapping[str, Column], by: str = "batch_date", key: str = "row_number", unique: str = "order_id"
) -> DataFrame:
    """One row for each of the nine checks that a batch fails: the batch, check_name, expected and actual.

    A batch that passes them all has no row. `by` is never null. Names and
    verdicts are those of the checks over whole tables; `row_offences` are the
    conditions for clean rows.
    """

    def differing(name: str, rows: DataFrame, expected: Column, actual: Column) -> DataFrame:
        return rows.select(by, F.lit(name).alias("check_name"), expected.cast("double").alias("expected"), actual.cast("double").alias("actual"))

    def offending(name: str, rows: DataFrame) -> DataFrame:
        return differing(name, rows.groupBy(by).agg(F.count("*").alias("n")), F.lit(0), F.col("n"))

    accounted = F.col("valid_records") + F.col("failed_records")
    counts = batch_counts(raw, clean, failed, by, key).where(F.col("total_records") != accounted)

    per_record = failed.groupBy(by, key).agg(F.any_value("amount").alias("amount"))
    amounts = [df.select(by, F.lit(side).alias("side"), "amount") for side, df in (("expected", raw), ("actual", clean), ("actual", per_record))]
    side = lambda name: F.coalesce(F.max(F.when(F.col("side") == name, F.col("total"))), F.lit("0.00")).alias(name)
    totals = exact_totals(reduce(DataFrame.unionByName, amounts), "amount", [by, "side"]).groupBy(by).agg(side("expected"), side("actual"))

    logged = failed.groupBy(by, "rule_name").agg(F.count("*").alias("log_rows"))
    unlike = summary.join(logged, [by, "rule_name"], "left").where(F.col("failed_count") != F.coalesce("log_rows", F.lit(0)))

    offences = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(f"`{name}`").alias("n")) for name in row_offences])
    rows = clean.groupBy(by).agg(*[F.count_if(F.coalesce(fails, F.lit(False))).alias(name) for name, fails in row_offences.items()])
    row_checks = rows.select(by, F.inline(offences)).where("n > 0").select(by, "check_name", F.lit(0.0).alias("expected"), F.col("n").cast("double").alias("actual"))

    return reduce(
        DataFrame.unionByName,
        [
            differing("record_count_reconciliation", counts, F.col("total_records"), accounted),
            differing("amount_total_reconciliation", totals.where(~totals_agree(F.col("expected"), F.col("actual"))), F.col("expected"), F.col("actual")),
            offending("failed_by_rule_matches_summary", unlike),
            offending("no_duplicate_ids_in_clean", clean.groupBy(by, unique).count().where("count > 1")),
            row_checks,
            offending("failed_rows_exist_in_raw", failed.select(by, key).join(raw.select(by, key).distinct(), [by, key], "left_anti")),
        ],
    )
