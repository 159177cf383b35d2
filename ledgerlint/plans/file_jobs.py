"""Validate landed CSV files, each by its own header and on its own."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.operators import validation as V
from ledgerlint.operators.rules import Rule, within
from ledgerlint.plans.presets import ORDER_FIELDS, order_rules
from ledgerlint.sources.csv_texts import parse_csv_texts
from ledgerlint.sources.feed import table_path
from ledgerlint.sources.storage import new_work_dir, read_table, replace_table


@dataclass
class StoredFiles:
    """Paths of the outputs of validating files."""

    records: str
    valid: str
    log: str
    summary: str
    quarantine: str


def _per_file(rows: DataFrame, file_key: str, name: str, counted: str = "row_number") -> DataFrame:
    return rows.groupBy(F.col(file_key).alias("file")).agg(F.count_distinct(counted).alias("n")).select("file", F.lit(name).alias("part"), "n")


def file_record_counts(spark: SparkSession, stored: StoredFiles, file_key: str) -> DataFrame:
    """Per file: records read, valid, failed (each once) and quarantined, counted in the stored tables."""
    tables = {"total": stored.records, "valid": stored.valid, "failed": stored.log, "quarantined": stored.quarantine}
    counts = None
    for part, path in tables.items():
        rows = _per_file(read_table(spark, path), file_key, part)
        counts = rows if counts is None else counts.unionByName(rows)
    return counts.groupBy("file").agg(*[F.coalesce(F.sum(F.when(F.col("part") == part, F.col("n"))), F.lit(0)).alias(f"{part}_records") for part in tables])


def validate_files(spark: SparkSession, files: DataFrame, out_root: str, file_key: str = "file_id", rules: Sequence[Rule] | None = None) -> StoredFiles:
    """Validate the CSV files in `files` (`file_key` and content) and store the results under `out_root`.

    Written are the records as read, the valid ones with their further columns,
    the violation log, the summary with a row for every rule, and a quarantine of
    records with too many fields. Duplicate IDs count within a file only. The job
    fails unless each file's records are the valid, failed and quarantined ones.
    """
    stored = StoredFiles(*[f"{out_root.rstrip('/')}/{name}" for name in ("records", "orders_valid", "failed_records", "validation_summary", "quarantine")])
    replace_table(parse_csv_texts(files.select(file_key, "content"), ORDER_FIELDS), stored.records)
    records = read_table(spark, stored.records)
    replace_table(records.where("unreadable is not null").select(file_key, "row_number", "unreadable"), stored.quarantine)

    rules = [within(rule, file_key) for rule in (rules or order_rules())]
    readable = records.where("unreadable is null").drop("unreadable")
    result = V.validate(readable, rules, [file_key, *ORDER_FIELDS], readable.columns)
    replace_table(result.valid, stored.valid)
    replace_table(result.log.select(file_key, "row_number", "rule_id", "rule_name", "dimension", *ORDER_FIELDS), stored.log)
    replace_table(result.summary, stored.summary)
    result.release()

    wrong = file_record_counts(spark, stored, file_key).where("total_records != valid_records + failed_records + quarantined_records").first()
    if wrong:
        raise V.ConservationError(f"record counts do not add up: {wrong.asDict()}")
    return stored


def validate_order_files(spark: SparkSession, tables: str) -> DataFrame:
    """Validate every delivered CSV file and return the violation log."""
    files = spark.read.parquet(table_path(tables, "order_files"))
    return read_table(spark, validate_files(spark, files, new_work_dir(spark, "validate-files")).log)
