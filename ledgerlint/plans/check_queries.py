"""Reconciliation of the downstream order store against the raw feed.

The nine checks compare the feed (raw), the order store (clean) and the
feed's violation log and rule summary. Each named query returns one check
row; `reconcile_store_against_feed` returns all nine, and
`reconcile_store_job` also sets a failing status when any check fails.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.operators import checks as C
from ledgerlint.operators import sql_checks
from ledgerlint.operators import validation as V
from ledgerlint.plans.feed_queries import VALID_ORDER_COLUMNS, feed, flagged_feed
from ledgerlint.plans.feed_sql import FLAGGED_FEED_SQL
from ledgerlint.plans.presets import AS_OF_DATE, ORDER_FIELDS, VALID_STATUSES, order_rules
from ledgerlint.sources.feed import table_path
from ledgerlint.sources.storage import new_work_dir, read_table, replace_table

# SQL checks of the store against the customers, the feed and its validation.
STORE_CHECKS = Path(__file__).with_name("store_checks.sql")


def order_store(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "order_store"))


def _log(spark: SparkSession, tables: str, flagged: DataFrame | None = None) -> DataFrame:
    flagged = flagged_feed(spark, tables) if flagged is None else flagged
    return V.violations(flagged, order_rules(), ORDER_FIELDS)


def check_record_counts(spark: SparkSession, tables: str, flagged: DataFrame | None = None) -> DataFrame:
    """Feed records = store rows + distinct failed records."""
    return C.check_counts(feed(spark, tables), order_store(spark, tables), _log(spark, tables, flagged))


def check_amount_totals(spark: SparkSession, tables: str, flagged: DataFrame | None = None) -> DataFrame:
    """Feed amount total = store total + failed records' total, within one cent."""
    return C.check_totals(feed(spark, tables), order_store(spark, tables), _log(spark, tables, flagged))


def check_summary_matches_log(spark: SparkSession, tables: str, flagged: DataFrame | None = None) -> DataFrame:
    """Every rule's summary count equals its violation-log row count."""
    flagged = flagged_feed(spark, tables) if flagged is None else flagged
    rules = order_rules()
    return C.check_summary(V.rule_summary(flagged, rules), V.violations(flagged, rules, ORDER_FIELDS))


def check_unique_store_ids(spark: SparkSession, tables: str) -> DataFrame:
    """No order ID repeats in the store (repeated keys are counted)."""
    return C.check_unique(order_store(spark, tables), ["order_id"])


def check_store_not_null(spark: SparkSession, tables: str) -> DataFrame:
    """No store row has a null in the five order fields (rows are counted)."""
    return C.check_not_null(order_store(spark, tables), ORDER_FIELDS)


def check_store_positive_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Every store amount is greater than zero."""
    return C.check_positive(order_store(spark, tables), F.col("amount"))


def check_store_not_future(spark: SparkSession, tables: str) -> DataFrame:
    """No store order is dated after the cutoff."""
    return C.check_not_after(order_store(spark, tables), F.col("order_date"), AS_OF_DATE)


def check_store_statuses(spark: SparkSession, tables: str) -> DataFrame:
    """Store statuses are allowed values; nulls are ignored."""
    return C.check_domain(order_store(spark, tables), "status", VALID_STATUSES)


def check_log_rows_in_raw(spark: SparkSession, tables: str, flagged: DataFrame | None = None) -> DataFrame:
    """Every violation-log row points at an existing feed record."""
    return C.check_references(_log(spark, tables, flagged), feed(spark, tables), "row_number")


def store_checks(spark: SparkSession, tables: str, flagged: DataFrame | None = None) -> list[DataFrame]:
    """The nine checks; `flagged` (the flagged feed, or its failing records) may be shared, for example stored."""
    return [
        check_record_counts(spark, tables, flagged),
        check_amount_totals(spark, tables, flagged),
        check_summary_matches_log(spark, tables, flagged),
        check_unique_store_ids(spark, tables),
        C.check_clean_rows(order_store(spark, tables), ORDER_FIELDS, F.col("amount"), F.col("order_date"), AS_OF_DATE, "status", VALID_STATUSES),
        check_log_rows_in_raw(spark, tables, flagged),
    ]


def sql_check_tables(spark: SparkSession, tables: str, flagged: DataFrame) -> dict[str, DataFrame]:
    """What SQL checks can read: the feed, the store and the customers as stored, and the results of validating the feed."""
    stored = {name: table_path(tables, name) for name in ("order_feed", "order_store", "customer_ref")}
    return {
        **{name: spark.read.parquet(path) for name, path in stored.items()},
        "violation_log": _log(spark, tables, flagged),
        "valid_orders": V.valid_rows(flagged, order_rules(), VALID_ORDER_COLUMNS),
        "rule_summary": V.rule_summary(flagged, order_rules()),
    }


def run_sql_checks(spark: SparkSession, tables: str, text: str | None = None) -> DataFrame:
    """Run each query of a text of SQL checks; by default that of `store_checks.sql`, beside this module."""
    text = STORE_CHECKS.read_text(encoding="utf-8") if text is None else text
    return sql_checks.run_sql_checks(spark, text, sql_check_tables(spark, tables, flagged_feed(spark, tables)))


def run_sql_checks_job(spark: SparkSession, tables: str, text: str | None = None) -> int:
    """Run a text of SQL checks, show every result, and return the exit status: 0 if all pass, else 1."""
    return _shown(run_sql_checks(spark, tables, text))


def _shown(results: DataFrame) -> int:
    results = results.cache()
    results.show(results.count(), truncate=False)
    status = 0 if C.all_passed(results) else 1
    results.unpersist()
    return status


def reconcile_store_against_feed(spark: SparkSession, tables: str, texts: Sequence[str] = (), flagged: DataFrame | None = None) -> DataFrame:
    """All nine checks of the store against the feed, then those of the given SQL texts.

    The failing records, which are all that the log and the summary need, are
    stored once for the checks that read them.
    """
    flagged = flagged_feed(spark, tables) if flagged is None else flagged
    failing = f"{new_work_dir(spark, 'store-checks')}/failing"
    replace_table(flagged.where(V.any_failed(order_rules())).select("row_number", *ORDER_FIELDS, *[r.flag_column for r in order_rules()]), failing)
    views = sql_check_tables(spark, tables, flagged) if texts else {}
    return C.run_checks(spark, [*store_checks(spark, tables, read_table(spark, failing)), *[sql_checks.run_sql_checks(spark, text, views) for text in texts]])


def reconcile_store_job(spark: SparkSession, tables: str, texts: Sequence[str] = ()) -> int:
    """Run every check, show them, and return the exit status: 0 if all pass, else 1.

    The flagged feed is computed once and kept (memory, then disk) for the
    checks that read the log; lost blocks are recomputed from the lineage.
    """
    flagged = flagged_feed(spark, tables).persist(StorageLevel.MEMORY_AND_DISK)
    status = _shown(reconcile_store_against_feed(spark, tables, texts, flagged))
    flagged.unpersist()
    return status


def _offender_sql(name: str, condition_from: str) -> str:
    return (
        FLAGGED_FEED_SQL
        + f"""
, offenders AS ({condition_from})
SELECT '{name}' AS check_name, CAST(0 AS DOUBLE) AS expected, CAST(n AS DOUBLE) AS actual,
       CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS result
FROM (SELECT count(*) AS n FROM offenders)
"""
    )


CHECK_UNIQUE_STORE_IDS_SQL = _offender_sql(
    "no_duplicate_ids_in_clean",
    "SELECT order_id FROM order_store GROUP BY order_id HAVING count(*) > 1",
)

CHECK_STORE_NOT_NULL_SQL = _offender_sql(
    "no_nulls_in_clean",
    """SELECT 1 FROM order_store WHERE order_id IS NULL OR customer_id IS NULL OR order_date IS NULL
       OR amount IS NULL OR status IS NULL""",
)

CHECK_STORE_POSITIVE_AMOUNTS_SQL = _offender_sql(
    "no_non_positive_amounts_in_clean", "SELECT 1 FROM order_store WHERE amount <= 0"
)

CHECK_STORE_NOT_FUTURE_SQL = _offender_sql(
    "no_future_dates_in_clean", "SELECT 1 FROM order_store WHERE order_date > DATE '2026-09-01'"
)

CHECK_STORE_STATUSES_SQL = _offender_sql(
    "only_valid_statuses_in_clean",
    "SELECT 1 FROM order_store WHERE status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')",
)

CHECK_LOG_ROWS_IN_RAW_SQL = _offender_sql(
    "failed_rows_exist_in_raw",
    "SELECT 1 FROM log l WHERE NOT EXISTS (SELECT 1 FROM order_feed o WHERE o.row_number = l.row_number)",
)

RUN_SQL_CHECKS_SQL = (
    FLAGGED_FEED_SQL
    + """
, figures AS (
  SELECT 'stored_customers_exist' AS check_name, count(*) AS n FROM order_store s ANTI JOIN customer_ref c USING (customer_id)
  WHERE s.customer_id IS NOT NULL
  UNION ALL
  SELECT 'batches_are_loaded', count(DISTINCT batch_date) FROM order_feed ANTI JOIN order_store USING (batch_date)
  UNION ALL
  SELECT 'failed_orders_not_stored', count(DISTINCT s.order_id)
  FROM order_store s SEMI JOIN log USING (order_id) ANTI JOIN valid USING (order_id)
)
SELECT check_name, CAST(0 AS DOUBLE) AS expected, CAST(n AS DOUBLE) AS actual, CASE n WHEN 0 THEN 'PASS' ELSE 'FAIL' END AS result
FROM figures
"""
)
