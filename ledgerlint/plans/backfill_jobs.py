"""Rebuild the run history: validate every landed batch on its own and keep its quality tables as a version."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.functions.parsing import as_date, as_number
from ledgerlint.operators import validation as V
from ledgerlint.operators.batch_checks import batch_counts, failing_checks
from ledgerlint.operators.checks import clean_row_offences
from ledgerlint.operators.metrics import quality_pct
from ledgerlint.operators.rules import within
from ledgerlint.plans.feed_queries import VALID_ORDER_COLUMNS, feed
from ledgerlint.plans.feed_sql import flagged_feed_sql
from ledgerlint.plans.jobs import RAW_TABLE_COLUMNS, VIOLATION_LOG_SCHEMA
from ledgerlint.plans.presets import AS_OF_DATE, ORDER_FIELDS, VALID_STATUSES, order_rules
from ledgerlint.sources import versions
from ledgerlint.sources.feed import FEED_SCHEMA
from ledgerlint.sources.storage import new_work_dir

#: The tables of a version.
SCHEMAS = {
    "orders_raw": FEED_SCHEMA,
    "orders_clean": FEED_SCHEMA.replace("row_number BIGINT, ", ""),
    "failed_records": f"batch_date DATE, {VIOLATION_LOG_SCHEMA}",
    "validation_summary": "batch_date DATE, rule_id STRING, rule_name STRING, dimension STRING, failed_count BIGINT",
}
RUN_COLUMNS = ("batch_date", "total_records", "valid_records", "failed_records", "data_quality_pct", "checks_passed")
#: Batches that are validated together. A run that was stopped repeats at most so many.
TOGETHER = 125


def validate_batches(spark: SparkSession, records: DataFrame, store_root: str, days: Sequence[dt.date]) -> None:
    """Validate the given batches, each on its own, and publish their versions and run records together.

    All batches go through the same few passes. `batch_date` is never null.
    """
    edition = versions.new_edition(store_root)
    rules = [within(rule, "batch_date") for rule in order_rules()]
    flagged = V.flag_rows(records.where(F.col("batch_date").isin(list(days))), rules)
    # Each day's rows lie together, so that its tables have few files; a large day is spread over several tasks.
    versions.write_batches({"flagged": flagged.hint("rebalance", "batch_date")}, edition)
    flagged = spark.read.schema(flagged.schema).parquet(f"{edition}/flagged")
    counts = flagged.groupBy("batch_date").agg(*[F.count_if(rule.flag_column).alias(rule.flag_column) for rule in rules])
    per_rule = [F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.rule_name).alias("rule_name"), F.lit(r.dimension).alias("dimension"), F.col(r.flag_column).alias("failed_count")) for r in rules]
    versions.write_batches(
        {
            "orders_raw": flagged.select(*RAW_TABLE_COLUMNS),
            "orders_clean": V.valid_rows(flagged, rules, VALID_ORDER_COLUMNS),
            "failed_records": V.violations(flagged, rules, ("batch_date", *ORDER_FIELDS)),
            "validation_summary": counts.select("batch_date", F.inline(F.array(*per_rule))).coalesce(1),
        },
        edition,
    )
    raw, clean, failed, summary = (versions.read_edition(spark, edition, name, schema) for name, schema in SCHEMAS.items())
    offences = clean_row_offences(ORDER_FIELDS, as_number(F.col("amount")), as_date(F.col("order_date")), AS_OF_DATE, "status", VALID_STATUSES)
    failing = failing_checks(raw, clean, failed, summary, offences).select("batch_date", F.lit(False).alias("passed")).distinct()
    runs = batch_counts(raw, clean, failed).join(failing, "batch_date", "left")
    runs = runs.withColumns({"data_quality_pct": quality_pct(F.col("valid_records"), F.col("total_records")), "checks_passed": F.coalesce("passed", F.lit(True))})
    versions.publish(spark, runs.select(*RUN_COLUMNS), store_root, edition)


def backfill(spark: SparkSession, records: DataFrame, store_root: str, together: int = TOGETHER) -> DataFrame:
    """Validate every batch that has no version yet, oldest first, and return the run record of each batch's version."""
    done = versions.published(spark, store_root)
    days = records.select("batch_date").distinct()
    pending = sorted(row["batch_date"] for row in (days if done is None else days.join(done, "batch_date", "left_anti")).collect())
    for start in range(0, len(pending), together):
        validate_batches(spark, records, store_root, pending[start : start + together])
    return run_history(spark, store_root)


def run_history(spark: SparkSession, store_root: str) -> DataFrame:
    """The run record of each batch's current version."""
    entries = versions.published(spark, store_root)
    if entries is None:
        return spark.createDataFrame([], "batch_date date, total_records long, valid_records long, failed_records long, data_quality_pct double, checks_passed boolean")
    return entries.select(*RUN_COLUMNS)


def backfill_quality_runs(spark: SparkSession, tables: str) -> DataFrame:
    """The run record of every landed batch of the feed, each validated on its own."""
    return backfill(spark, feed(spark, tables), new_work_dir(spark, "quality-versions"))


# Of the nine checks, valid orders can only fail those for missing and repeated IDs: an order without an ID breaks no rule.
BACKFILL_QUALITY_RUNS_SQL = (
    flagged_feed_sql(duplicates_within_batch=True)
    + """
SELECT batch_date, count(*) AS total_records, count(*) FILTER (NOT failed) AS valid_records, count(*) FILTER (failed) AS failed_records,
       round_even(100.0::DOUBLE * count(*) FILTER (NOT failed) / count(*), 1) AS data_quality_pct,
       count(*) FILTER (NOT failed AND order_id IS NULL) = 0 AS checks_passed
FROM flagged_any GROUP BY batch_date
"""
)
