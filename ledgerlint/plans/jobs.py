"""Batch jobs: validate and store, land and publish batches, load and reconcile
the quality store, run the daily flow, export the log and merge clean orders.

Every job writes through Spark and is safe to rerun: each output is replaced as
a whole (a table, a day's folder or a run's folder), so a restart after a stop
at any step repeats the finished steps with identical results. The run history
gains one folder per completed run. A run has an ID of its own; restarting it
with the same ID replaces its record instead of adding a second one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.functions.parsing import as_date, as_number
from ledgerlint.operators import checks as C
from ledgerlint.operators import metrics as M
from ledgerlint.operators import validation as V
from ledgerlint.operators.numbering import number_within
from ledgerlint.operators.rules import Rule, within
from ledgerlint.operators.sql_checks import run_sql_checks
from ledgerlint.plans.feed_queries import VALID_ORDER_COLUMNS, feed
from ledgerlint.plans.feed_sql import FLAGGED_FEED_SQL, flagged_feed_sql
from ledgerlint.plans.presets import AS_OF_DATE, ORDER_FIELDS, VALID_STATUSES, order_rules
from ledgerlint.plans.report_queries import REPORT_RUN_TIME
from ledgerlint.sources import landing
from ledgerlint.sources.csv_files import read_typed_csv, write_csv
from ledgerlint.sources.feed import FEED_COLUMNS, apply_missing_tokens, table_path
from ledgerlint.sources.storage import new_work_dir, read_table, replace_table, replace_tables

# Day landed by the landing query when none is given.
DEFAULT_LANDING_DAY = dt.date(2026, 5, 7)

# Typed schema of an exported violation log.
VIOLATION_LOG_SCHEMA = (
    "row_number BIGINT, rule_id STRING, rule_name STRING, dimension STRING, order_id STRING, "
    "customer_id STRING, order_date STRING, amount STRING, status STRING"
)

RAW_TABLE_COLUMNS = ("row_number", *VALID_ORDER_COLUMNS)
QUALITY_TABLES = ("orders_raw", "orders_clean", "failed_records", "validation_summary")


@dataclass
class StoredValidation:
    """Paths of a stored validation and its conserved counts."""

    valid_path: str
    log_path: str
    summary_path: str
    counts: dict


def validate_and_store(
    spark: SparkSession,
    records: DataFrame,
    out_root: str,
    rules: Sequence[Rule] | None = None,
    population: DataFrame | None = None,
    names: tuple[str, str, str] = ("orders_valid", "failed_records", "validation_summary"),
    valid_columns: Sequence[str] = VALID_ORDER_COLUMNS,
) -> StoredValidation:
    """Validate records (fields as read), write valid rows, log and summary, then
    check that total = valid + distinct failed records on what was written."""
    rules = list(rules or order_rules())
    result = V.validate(records, rules, ORDER_FIELDS, valid_columns, population=population)
    valid_path, log_path, summary_path = (f"{out_root.rstrip('/')}/{n}" for n in names)
    replace_table(result.valid, valid_path)
    replace_table(result.log, log_path)
    replace_table(result.summary, summary_path)
    result.release()
    counts = V.assert_conserved(records, read_table(spark, valid_path), read_table(spark, log_path))
    return StoredValidation(valid_path, log_path, summary_path, counts)


def validate_order_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the whole feed, store the three outputs and return the stored summary."""
    stored = validate_and_store(spark, feed(spark, tables), new_work_dir(spark, "validate-feed"))
    return read_table(spark, stored.summary_path)


def validate_latest_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Validate only the newest batch (duplicates judged within it) and return its summary."""
    records = feed(spark, tables)
    day = landing.latest_day(records)
    batch = records.where(F.col("batch_date") == F.lit(day))
    stored = validate_and_store(spark, batch, new_work_dir(spark, "validate-latest"))
    summary = read_table(spark, stored.summary_path)
    return summary.select(F.lit(day).alias("batch_date"), *summary.columns)


def land_order_batch(spark: SparkSession, tables: str, day: dt.date = DEFAULT_LANDING_DAY) -> DataFrame:
    """Land one day's raw records (tokens kept as received) and read the partition back."""
    raw = spark.read.parquet(table_path(tables, "order_feed")).select(*FEED_COLUMNS)
    root = new_work_dir(spark, "landing")
    landing.land_batch(raw.where(F.col("batch_date") == F.lit(day)), root, day)
    return landing.read_landed(spark, root, day).select(*FEED_COLUMNS)


def publish_batch(spark: SparkSession, records: DataFrame, root: str, day: dt.date) -> DataFrame:
    """Validate one day's records alone and publish log, valid rows and summary for it.

    Returns the row count of each output as read back.
    """
    batch = records.where(F.col("batch_date") == F.lit(day))
    stored = validate_and_store(spark, batch, f"{root.rstrip('/')}/staging/date={day.isoformat()}")
    outputs = {
        "failed_records": read_table(spark, stored.log_path),
        "orders_valid": read_table(spark, stored.valid_path),
        "validation_summary": read_table(spark, stored.summary_path),
    }
    paths = landing.publish_results(outputs, root, day)
    return M.table_counts({name: read_table(spark, path) for name, path in paths.items()}, label="output_name")


def publish_batch_results(spark: SparkSession, tables: str, day: dt.date | None = None) -> DataFrame:
    """Publish the newest (or given) batch's validation outputs under results/date=D."""
    records = feed(spark, tables)
    day = day or landing.latest_day(records)
    return publish_batch(spark, records, new_work_dir(spark, "publish"), day)


def list_landed_batches(spark: SparkSession, tables: str) -> DataFrame:
    """One row per landed object named by the feed, with its day and record count."""
    return landing.batch_inventory(spark.read.parquet(table_path(tables, "order_feed")))


def run_token(run_timestamp: dt.datetime, day: dt.date | None = None, run_id: str | None = None) -> str:
    """Folder name of one run's history record: its UTC time, its batch day if any, and its ID (a new one if not given)."""
    stamp = run_timestamp.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    return "_".join([stamp, *([day.isoformat()] if day else []), run_id or uuid.uuid4().hex[:12]])


def append_run(run_row: DataFrame, store_root: str, token: str) -> str:
    """Add one run record to the store's history, creating the history if absent.

    The record lives in its own folder named by `token`; writing the same run
    again replaces that folder instead of adding a second record.
    """
    path = f"{store_root.rstrip('/')}/validation_runs/run={token}"
    replace_table(run_row, path)
    return path


RUN_HISTORY_COLUMNS = (
    "run_timestamp",
    "batch_date",
    "total_records",
    "valid_records",
    "failed_records",
    "data_quality_pct",
)


def read_runs(spark: SparkSession, store_root: str) -> DataFrame:
    """The store's run history, one row per recorded run."""
    return read_table(spark, f"{store_root.rstrip('/')}/validation_runs").select(*RUN_HISTORY_COLUMNS)


def import_run_history(history: DataFrame, store_root: str, token: str = "imported") -> str:
    """Put run records kept elsewhere into the store's history, as they are."""
    return append_run(history.select(*RUN_HISTORY_COLUMNS), store_root, token)


def replace_quality_tables(spark: SparkSession, records: DataFrame, stored: StoredValidation, store_root: str) -> None:
    """Replace orders_raw, orders_clean, failed_records and validation_summary."""
    replace_tables(
        {
            "orders_raw": records.select(*RAW_TABLE_COLUMNS),
            "orders_clean": read_table(spark, stored.valid_path),
            "failed_records": read_table(spark, stored.log_path),
            "validation_summary": read_table(spark, stored.summary_path),
        },
        store_root,
    )


def load_quality_tables_job(
    spark: SparkSession,
    records: DataFrame,
    store_root: str,
    run_timestamp: dt.datetime,
    batch_day: dt.date | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Validate records, replace the four quality tables, then append the run record.

    The run record is written last, after the four tables. To restart a run that
    may have finished, pass the `run_id` it had. Returns the row count
    of each table after the load.
    """
    root = store_root.rstrip("/")
    token = run_token(run_timestamp, batch_day, run_id)
    stored = validate_and_store(spark, records, f"{root}/staging/{token}")
    replace_quality_tables(spark, records, stored, root)
    counts = spark.createDataFrame([stored.counts]).select("total_records", "valid_records", "failed_records")
    append_run(M.run_record(counts, run_timestamp, batch_day), root, token)
    tables = {name: read_table(spark, f"{root}/{name}") for name in QUALITY_TABLES}
    tables["validation_runs"] = read_runs(spark, root)
    return M.table_counts(tables)


def quality_store_checks(spark: SparkSession, store_root: str, as_of: dt.date = AS_OF_DATE) -> list[DataFrame]:
    """The nine checks over a stored quality store, clean fields parsed from text."""
    root = store_root.rstrip("/")
    raw, clean, failed, summary = (read_table(spark, f"{root}/{n}") for n in QUALITY_TABLES)
    amount = F.col("amount")
    return [
        C.check_counts(raw, clean, failed),
        C.check_totals(raw, clean, failed),
        C.check_summary(summary, failed),
        C.check_unique(clean, ["order_id"]),
        C.check_clean_rows(
            clean,
            ORDER_FIELDS,
            F.when(amount.isNotNull(), F.coalesce(as_number(amount), F.lit(0.0))),
            as_date(F.col("order_date")),
            as_of,
            "status",
            VALID_STATUSES,
        ),
        C.check_references(failed, raw, "row_number"),
    ]


def reconcile_quality_store(spark: SparkSession, store_root: str, sql_checks: Sequence[str] = ()) -> DataFrame:
    """All nine checks over the stored quality tables, then those of the given SQL texts, every row returned.

    The texts can read the tables by name: orders_raw, orders_clean,
    failed_records and validation_summary.
    """
    results = [*quality_store_checks(spark, store_root)]
    if sql_checks:
        tables = {name: read_table(spark, f"{store_root.rstrip('/')}/{name}") for name in QUALITY_TABLES}
        results += [run_sql_checks(spark, text, tables) for text in sql_checks]
    return C.run_checks(spark, results)


def reconcile_quality_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Load the feed's validation into a fresh quality store and run the nine checks on it."""
    store = new_work_dir(spark, "quality-store")
    load_quality_tables_job(spark, feed(spark, tables), store, REPORT_RUN_TIME)
    return reconcile_quality_store(spark, store)


def reconcile_job(spark: SparkSession, store_root: str, sql_checks: Sequence[str] = ()) -> int:
    """Exit status of reconciling a quality store: 0 when every check passes, else 1."""
    results = reconcile_quality_store(spark, store_root, sql_checks).cache()
    results.show(truncate=False)
    status = 0 if C.all_passed(results) else 1
    results.unpersist()
    return status


def daily_quality_run_job(
    spark: SparkSession,
    raw_feed: DataFrame,
    root: str,
    day: dt.date,
    run_timestamp: dt.datetime,
    run_id: str | None = None,
) -> DataFrame:
    """Land day D, validate it alone, publish, replace the quality tables, record the
    run and reconcile; returns one row with the run's counts and the check verdict.

    `root` holds landing/, store/ (the quality tables and run history) and the
    published results. Every step replaces its own output, so the job can be
    restarted from the top after a stop at any step, with the same `run_id`.
    """
    base = root.rstrip("/")
    landing.land_batch(raw_feed.where(F.col("batch_date") == F.lit(day)), f"{base}/landing", day)
    landed = apply_missing_tokens(landing.read_landed(spark, f"{base}/landing", day).select(*FEED_COLUMNS))
    store = f"{base}/store"
    token = run_token(run_timestamp, day, run_id)
    stored = validate_and_store(spark, landed, f"{store}/staging/{token}")
    outputs = {
        "failed_records": read_table(spark, stored.log_path),
        "orders_valid": read_table(spark, stored.valid_path),
        "validation_summary": read_table(spark, stored.summary_path),
    }
    landing.publish_results(outputs, f"{base}/landing", day)
    replace_quality_tables(spark, landed, stored, store)
    counts = spark.createDataFrame([stored.counts]).select("total_records", "valid_records", "failed_records")
    append_run(M.run_record(counts, run_timestamp, day), store, token)
    passed = C.all_passed(reconcile_quality_store(spark, store))
    return read_table(spark, f"{store}/validation_runs/run={token}").select(
        F.col("batch_date"),
        "total_records",
        "valid_records",
        "failed_records",
        "data_quality_pct",
        F.lit(passed).alias("checks_passed"),
    )


def export_violations(spark: SparkSession, log: DataFrame, path: str) -> DataFrame:
    """Write the violation log as headed CSV in record and rule order (replacing older output) and read it back typed."""
    write_csv(log.orderBy("row_number", "rule_id"), path)
    return read_typed_csv(spark, path, VIOLATION_LOG_SCHEMA)


def export_violations_csv(spark: SparkSession, tables: str) -> DataFrame:
    """The feed's violation log exported to CSV and read back with an explicit schema."""
    log = V.violations(V.flag_rows(feed(spark, tables), order_rules()), order_rules(), ORDER_FIELDS)
    return export_violations(spark, log, new_work_dir(spark, "violations-csv"))


def number_feed_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Each record's line number in its landed file: position in the file plus two."""
    raw = spark.read.parquet(table_path(tables, "order_feed")).select("row_number", "source_file")
    return number_within(raw, "source_file", "row_number", start=2).select("row_number", "source_file", "line_number")


def batch_valid_rows(records: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Rows that pass every rule when each batch is validated alone."""
    scoped = [within(r, "batch_date") for r in (rules or order_rules())]
    return records.transform(lambda df: V.flag_rows(df, scoped)).where(~V.any_failed(scoped))


def latest_by_key(rows: DataFrame, key: str = "order_id", version: str = "batch_date", merge: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest `version` (a merge of batches in date order).

    Of rows with the same version, the one with the greatest `merge` wins, if that column is named.
    """
    payload = [c for c in rows.columns if c not in (key, version, merge)]
    order = F.struct(version, merge) if merge else F.col(version)
    winner = F.max_by(F.struct(*[F.col(c) for c in payload], F.col(version)), order)
    return rows.groupBy(key).agg(winner.alias("w")).select(key, "w.*")


CLEAN_ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "amount", "status", "batch_date", "row_number")


def merge_clean_batches(
    spark: SparkSession,
    records: DataFrame,
    target_root: str,
    days: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Merge the valid rows of the given batches (default: every batch not yet merged)
    into the keyed target, newer batches replacing older rows.

    The target is kept as snapshots: merging writes snapshot n+1 from snapshot n
    and the new batches, then adds a record of the merged days. Nothing written
    earlier is changed, so after a stop at any step the last complete snapshot
    still counts. A row only replaces one from the same or an older day. So
    merging a day again changes nothing, unless its rows have been corrected.
    """
    root = target_root.rstrip("/")
    manifest_path = f"{root}/merged_days"
    try:
        merged = read_table(spark, manifest_path).collect()
    except AnalysisException:
        merged = []
    done = {r["batch_date"] for r in merged}
    current = max((r["snapshot"] for r in merged), default=0)
    all_days = [r["batch_date"] for r in records.select("batch_date").distinct().collect()]
    pending = sorted(days if days is not None else [d for d in all_days if d not in done])
    if not pending:
        return read_table(spark, f"{root}/snapshot={current}") if current else spark.createDataFrame([], records.schema)
    batch = records.where(F.col("batch_date").isin(pending))
    fresh = batch_valid_rows(batch).where(F.col("order_id").isNotNull()).select(*CLEAN_ORDER_COLUMNS)
    rows = fresh.withColumn("merge", F.lit(1))
    if current:
        rows = rows.unionByName(read_table(spark, f"{root}/snapshot={current}").withColumn("merge", F.lit(0)))
    merged_rows = latest_by_key(rows, merge="merge").select(*CLEAN_ORDER_COLUMNS)
    replace_table(merged_rows, f"{root}/snapshot={current + 1}")
    manifest = spark.createDataFrame([(d, current + 1) for d in pending], "batch_date DATE, snapshot INT")
    replace_table(manifest.coalesce(1), f"{manifest_path}/merge={current + 1}")
    return read_table(spark, f"{root}/snapshot={current + 1}")


def upsert_clean_orders(spark: SparkSession, tables: str) -> DataFrame:
    """The keyed target after merging every batch's valid orders in date order.

    All pending batches are merged in one pass, which equals merging them one
    by one in date order: each order ID keeps the valid row of its latest
    batch, with every batch validated on its own.
    """
    return merge_clean_batches(spark, feed(spark, tables), new_work_dir(spark, "clean-orders"))


VALIDATE_ORDER_FEED_SQL = (
    FLAGGED_FEED_SQL
    + """
SELECT r.rule_id, r.rule_name, r.dimension, CAST(count(l.row_number) AS BIGINT) AS failed_count
FROM rules r LEFT JOIN log l USING (rule_id)
GROUP BY ALL
"""
)

_LATEST_BATCH = "(SELECT * FROM order_feed WHERE batch_date = (SELECT max(batch_date) FROM order_feed))"

VALIDATE_LATEST_BATCH_SQL = (
    flagged_feed_sql(_LATEST_BATCH)
    + """
SELECT (SELECT max(batch_date) FROM order_feed) AS batch_date, r.rule_id, r.rule_name, r.dimension,
       CAST(count(l.row_number) AS BIGINT) AS failed_count
FROM rules r LEFT JOIN log l USING (rule_id)
GROUP BY ALL
"""
)

LAND_ORDER_BATCH_SQL = """
SELECT row_number, batch_date, source_file, order_id, customer_id, order_date, amount, status, note
FROM order_feed WHERE batch_date = DATE '2026-05-07'
"""

PUBLISH_BATCH_RESULTS_SQL = (
    flagged_feed_sql(_LATEST_BATCH)
    + """
SELECT 'failed_records' AS output_name, CAST(count(*) AS BIGINT) AS row_count FROM log
UNION ALL SELECT 'orders_valid', CAST(count(*) AS BIGINT) FROM valid
UNION ALL SELECT 'validation_summary', CAST(count(*) AS BIGINT) FROM rules
"""
)

LIST_LANDED_BATCHES_SQL = """
SELECT source_file, CAST(regexp_extract(source_file, 'date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS batch_date,
       CAST(count(*) AS BIGINT) AS record_count
FROM order_feed GROUP BY source_file
"""

EXPORT_VIOLATIONS_CSV_SQL = FLAGGED_FEED_SQL + "SELECT * FROM log\n"

NUMBER_FEED_ROWS_SQL = """
SELECT row_number, source_file,
       CAST(row_number() OVER (PARTITION BY source_file ORDER BY row_number) + 1 AS BIGINT) AS line_number
FROM order_feed
"""

UPSERT_CLEAN_ORDERS_SQL = (
    flagged_feed_sql(duplicates_within_batch=True)
    + """
SELECT order_id, w.customer_id, w.order_date, w.amount, w.status, w.batch_date, w.row_number
FROM (SELECT order_id, arg_max({'customer_id': customer_id, 'order_date': order_date, 'amount': amount,
                                 'status': status, 'batch_date': batch_date, 'row_number': row_number},
                                batch_date) AS w
      FROM valid WHERE order_id IS NOT NULL GROUP BY order_id)
"""
)
