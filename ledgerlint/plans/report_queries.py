"""Quality reports over the feed, its answer key, the run history and the customer master."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.operators import metrics as M
from ledgerlint.operators import profiling as P
from ledgerlint.operators import scoring as S
from ledgerlint.operators import validation as V
from ledgerlint.functions.parsing import full_match
from ledgerlint.operators.rules import RowRule, matches, not_null
from ledgerlint.plans.feed_queries import feed, flagged_feed
from ledgerlint.plans.feed_sql import FLAGGED_FEED_SQL
from ledgerlint.plans.presets import FEED_TEXT_FIELDS, ORDER_FIELDS, VALID_STATUSES, order_rules
from ledgerlint.sources.feed import table_path
from ledgerlint.sources.storage import shared_dir

# Run time stamped on a run record when the caller gives none: the day after
# the cutoff, so that reruns over the same tables give identical outputs.
REPORT_RUN_TIME = dt.datetime(2026, 9, 2, tzinfo=dt.timezone.utc)

# A record landing more than this many days after its order date arrived late.
DEFAULT_ALLOWED_DELAY_DAYS = 7


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def run_metrics(spark: SparkSession, tables: str, run_timestamp: dt.datetime = REPORT_RUN_TIME) -> DataFrame:
    """One run-history row for validating the whole feed."""
    return M.run_metrics(flagged_feed(spark, tables), order_rules(), run_timestamp)


def control_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Source, valid and log row counts beside source and valid amount totals."""
    return M.control_totals(flagged_feed(spark, tables), order_rules())


def quality_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Run totals, duplicate and missing-value counts and the rules that failed."""
    return M.quality_scorecard(flagged_feed(spark, tables), order_rules())


def quality_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Quality per recorded run with the change since the previous run."""
    return M.quality_trend(_table(spark, tables, "validation_runs"))


def run_history_consistency(spark: SparkSession, tables: str) -> DataFrame:
    """Recorded runs whose counts or percentage break the laws of a run record."""
    return M.run_history_consistency(_table(spark, tables, "validation_runs"))


def _log(spark: SparkSession, tables: str) -> DataFrame:
    return V.violations(flagged_feed(spark, tables), order_rules(), ORDER_FIELDS)


def score_against_defect_key(spark: SparkSession, tables: str, report: bool = True) -> DataFrame:
    """Expected against found violations per rule, with an overall verdict.

    With `report`, the numbers of missed defects and false alarms (duplicates
    excluded) are counted and printed too; they do not change the verdict.
    """
    key = _table(spark, tables, "defect_key")
    log = _log(spark, tables)
    if report:
        shared_dir(spark)
        # The log feeds both the report and the score; it is written once to the checkpoint folder.
        log = log.select("row_number", "rule_name").checkpoint()
        counts = S.mismatch_counts(key, log).first()
        print(f"missed defects: {counts['missed_defects']}, false alarms: {counts['false_alarms']}")
    return S.score_rules(spark, key, log, order_rules())


def missed_defects(spark: SparkSession, tables: str) -> DataFrame:
    """Planted (record, defect) pairs that the validation did not report."""
    return S.missed_defects(_table(spark, tables, "defect_key"), _log(spark, tables))


def false_alarms(spark: SparkSession, tables: str) -> DataFrame:
    """Reported (record, rule) pairs that were not planted."""
    return S.false_alarms(_table(spark, tables, "defect_key"), _log(spark, tables))


def violations_by_batch_date(spark: SparkSession, tables: str) -> DataFrame:
    """Failures per landing day and rule with each rule's share of the day's records."""
    return P.violations_by_day(flagged_feed(spark, tables), order_rules())


def violations_by_customer(spark: SparkSession, tables: str) -> DataFrame:
    """Records sent and records failing at least one rule, per customer."""
    return P.failures_by(flagged_feed(spark, tables), order_rules(), "customer_id")


def column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Nulls, missing tokens, distinct values and lengths per raw text column."""
    return P.column_profile(_table(spark, tables, "order_feed"), FEED_TEXT_FIELDS)


def status_value_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Every status value seen with its frequency and the allowed value it means."""
    return P.value_profile(feed(spark, tables), "status", VALID_STATUSES)


def rule_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    """Rows failing both rules, per unordered pair of rules."""
    return P.rule_cooccurrence(flagged_feed(spark, tables), order_rules())


def batch_quality_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Each day's failed share against the mean of the up to seven preceding days."""
    return P.quality_drift(flagged_feed(spark, tables), order_rules())


def late_arriving_orders(
    spark: SparkSession, tables: str, allowed_delay_days: int = DEFAULT_ALLOWED_DELAY_DAYS
) -> DataFrame:
    """Records that landed more than the allowed delay after their order date."""
    return P.late_arrivals(feed(spark, tables), allowed_delay_days)


def orders_without_customer(spark: SparkSession, tables: str) -> DataFrame:
    """Records naming a customer the customer master does not hold."""
    return P.unknown_references(feed(spark, tables), "customer_id", _table(spark, tables, "customer_ref"), "customer_id")


def customer_rules() -> list[RowRule]:
    """A small suite for the customer master, in the same declarative form as the order rules."""
    blank = r"[ \t\r\n]*"
    return [
        RowRule(
            "CR01",
            "NULL_CUSTOMER_NAME",
            "Completeness",
            F.col("customer_name").isNull() | F.col("customer_name").rlike(r"\A" + blank + r"\z"),
        ),
        not_null("CR02", "NULL_SEGMENT", "Completeness", "segment"),
        matches("CR03", "INVALID_CUSTOMER_ID", "Validity", "customer_id", "CUST[0-9]{8}"),
        RowRule(
            "CR04", "INVALID_COUNTRY", "Validity", F.col("country").isNull() | ~full_match(F.col("country"), "[A-Z]{2}")
        ),
        RowRule(
            "CR05",
            "PADDED_NAME",
            "Consistency",
            F.col("customer_name").isNotNull()
            & ~F.col("customer_name").rlike(r"\A" + blank + r"\z")
            & F.col("customer_name").rlike(r"\A[ \t\r\n]|[ \t\r\n]\z"),
        ),
    ]


def validate_customer_ref(spark: SparkSession, tables: str) -> DataFrame:
    """Failures per customer-master rule, zeros included."""
    rules = customer_rules()
    flagged = V.flag_rows(_table(spark, tables, "customer_ref"), rules)
    return V.rule_summary(flagged, rules)


RUN_METRICS_SQL = (
    FLAGGED_FEED_SQL
    + """
SELECT TIMESTAMPTZ '2026-09-02 00:00:00+00' AS run_timestamp,
       CAST(count(*) AS BIGINT) AS total_records,
       CAST(count(*) FILTER (WHERE NOT failed) AS BIGINT) AS valid_records,
       CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed_records,
       CAST(round_even(count(*) FILTER (WHERE NOT failed) * 100.0 / nullif(count(*), 0), 1) AS DOUBLE)
         AS data_quality_pct
FROM flagged_any
"""
)

CONTROL_TOTALS_SQL = (
    FLAGGED_FEED_SQL
    + """
SELECT CAST((SELECT count(*) FROM flagged_any) AS BIGINT) AS source_count,
       CAST((SELECT count(*) FROM valid) AS BIGINT) AS valid_count,
       CAST((SELECT count(*) FROM log) AS BIGINT) AS failed_log_rows,
       CAST(round((SELECT coalesce(sum(amount_decimal), 0) FROM flagged_any), 2) AS DECIMAL(38, 2)) AS source_total,
       CAST(round((SELECT coalesce(sum(amount_decimal), 0) FROM valid), 2) AS DECIMAL(38, 2)) AS valid_total
"""
)

QUALITY_SCORECARD_SQL = (
    FLAGGED_FEED_SQL
    + """
, per_rule AS (SELECT r.rule_id, r.rule_name, r.dimension, count(h.row_number) AS n
               FROM rules r LEFT JOIN hits h USING (rule_id) GROUP BY ALL)
SELECT CAST((SELECT count(*) FROM flagged_any) AS BIGINT) AS total_records,
       CAST((SELECT count(*) FROM valid) AS BIGINT) AS valid_records,
       CAST((SELECT count(*) FROM flagged_any WHERE failed) AS BIGINT) AS failed_records,
       CAST(round_even((SELECT count(*) FROM valid) * 100.0 / nullif((SELECT count(*) FROM flagged_any), 0), 1)
            AS DOUBLE) AS data_quality_pct,
       CAST((SELECT sum(n) FROM per_rule WHERE dimension = 'Uniqueness') AS BIGINT) AS duplicate_count,
       CAST((SELECT sum(n) FROM per_rule WHERE dimension = 'Completeness') AS BIGINT) AS missing_value_count,
       coalesce((SELECT list(rule_name ORDER BY rule_id) FROM per_rule WHERE n > 0), []) AS failed_rules
"""
)

QUALITY_TREND_SQL = """
WITH runs AS (SELECT DISTINCT run_timestamp, batch_date, data_quality_pct FROM validation_runs)
SELECT run_timestamp, batch_date, data_quality_pct,
       round(data_quality_pct - lag(data_quality_pct) OVER (ORDER BY run_timestamp), 1) AS change_pct
FROM runs
"""

RUN_HISTORY_CONSISTENCY_SQL = """
WITH runs AS (SELECT DISTINCT * FROM validation_runs)
SELECT runs.*, 'COUNTS_DO_NOT_ADD_UP' AS problem FROM runs WHERE valid_records + failed_records <> total_records
UNION ALL
SELECT runs.*, 'PCT_MISMATCH' FROM runs
WHERE (total_records > 0 AND (data_quality_pct IS NULL
       OR abs(data_quality_pct - valid_records * 100.0 / total_records) > 0.05))
   OR (total_records = 0 AND data_quality_pct IS NOT NULL)
UNION ALL
SELECT runs.*, 'MISSING_BATCH' FROM runs WHERE batch_date IS NULL
"""

SCORE_AGAINST_DEFECT_KEY_SQL = (
    FLAGGED_FEED_SQL
    + """
, e AS (SELECT defect_type AS rule_name, count(*) AS expected FROM defect_key GROUP BY ALL),
  f AS (SELECT rule_name, count(*) AS found FROM log GROUP BY ALL),
  s AS (SELECT r.rule_id, r.rule_name, CAST(coalesce(expected, 0) AS BIGINT) AS expected,
               CAST(coalesce(found, 0) AS BIGINT) AS found
        FROM rules r LEFT JOIN e USING (rule_name) LEFT JOIN f USING (rule_name))
SELECT *, CASE WHEN expected = found THEN 'PASS' ELSE 'FAIL' END AS result,
       bool_and(expected = found) OVER () AS all_match
FROM s
"""
)

MISSED_DEFECTS_SQL = (
    FLAGGED_FEED_SQL
    + """
SELECT DISTINCT row_number, defect_type FROM defect_key WHERE defect_type <> 'DUPLICATE_ORDER_ID'
EXCEPT
SELECT row_number, rule_name FROM log WHERE rule_name <> 'DUPLICATE_ORDER_ID'
"""
)

FALSE_ALARMS_SQL = (
    FLAGGED_FEED_SQL
    + """
SELECT DISTINCT row_number, rule_name FROM log WHERE rule_name <> 'DUPLICATE_ORDER_ID'
EXCEPT
SELECT row_number, defect_type FROM defect_key WHERE defect_type <> 'DUPLICATE_ORDER_ID'
"""
)

VIOLATIONS_BY_BATCH_DATE_SQL = (
    FLAGGED_FEED_SQL
    + """
, days AS (SELECT batch_date, count(*) AS batch_rows FROM feed GROUP BY ALL),
  c AS (SELECT batch_date, rule_id, count(*) AS n FROM hits GROUP BY ALL)
SELECT d.batch_date, r.rule_id, r.rule_name, CAST(coalesce(c.n, 0) AS BIGINT) AS failed_count,
       CAST(d.batch_rows AS BIGINT) AS batch_rows, coalesce(c.n, 0) / d.batch_rows AS failed_share
FROM days d CROSS JOIN rules r LEFT JOIN c ON c.batch_date = d.batch_date AND c.rule_id = r.rule_id
"""
)

VIOLATIONS_BY_CUSTOMER_SQL = (
    FLAGGED_FEED_SQL
    + """
SELECT customer_id, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed_rows,
       count(*) FILTER (WHERE failed) / count(*) AS failed_share
FROM flagged_any GROUP BY customer_id
"""
)

_TOKENS_LIST = FLAGGED_FEED_SQL[FLAGGED_FEED_SQL.index("IN (") + 4 : FLAGGED_FEED_SQL.index(") THEN NULL")]

COLUMN_PROFILE_SQL = (
    """
WITH stacked AS (
  SELECT column_name, value FROM order_feed
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_id, customer_id, order_date, amount, status, note))
)
SELECT column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE value IN ("""
    + _TOKENS_LIST
    + """)) AS BIGINT) AS token_count,
       CAST(count(DISTINCT value) FILTER (WHERE value NOT IN ("""
    + _TOKENS_LIST
    + """)) AS BIGINT) AS distinct_count,
       CAST(min(length(value)) FILTER (WHERE value NOT IN ("""
    + _TOKENS_LIST
    + """)) AS INTEGER) AS min_length,
       CAST(max(length(value)) FILTER (WHERE value NOT IN ("""
    + _TOKENS_LIST
    + """)) AS INTEGER) AS max_length
FROM stacked GROUP BY column_name
"""
)

STATUS_VALUE_PROFILE_SQL = (
    FLAGGED_FEED_SQL
    + """
SELECT status, CAST(count(*) AS BIGINT) AS row_count,
       coalesce(status IN ('Pending', 'Shipped', 'Delivered', 'Cancelled'), false) AS is_allowed,
       CASE translate(trim(status, chr(32)||chr(9)||chr(13)||chr(10)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
         WHEN 'PENDING' THEN 'Pending' WHEN 'SHIPPED' THEN 'Shipped'
         WHEN 'DELIVERED' THEN 'Delivered' WHEN 'CANCELLED' THEN 'Cancelled' END AS canonical
FROM feed GROUP BY status
"""
)

RULE_COOCCURRENCE_SQL = (
    FLAGGED_FEED_SQL
    + """
SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, CAST(count(*) AS BIGINT) AS row_count
FROM hits a JOIN hits b ON a.row_number = b.row_number AND a.rule_id < b.rule_id
GROUP BY ALL
"""
)

BATCH_QUALITY_DRIFT_SQL = (
    FLAGGED_FEED_SQL
    + """
, d AS (SELECT batch_date, count(*) FILTER (WHERE failed) / count(*) AS failed_share FROM flagged_any GROUP BY ALL),
  b AS (SELECT batch_date, failed_share,
               avg(failed_share) OVER (ORDER BY batch_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline_share
        FROM d)
SELECT batch_date, failed_share, baseline_share, failed_share - baseline_share AS drift FROM b
"""
)

LATE_ARRIVING_ORDERS_SQL = (
    FLAGGED_FEED_SQL
    + """
SELECT row_number, batch_date, date_value AS order_date, CAST(batch_date - date_value AS INTEGER) AS days_late
FROM parsed WHERE date_value IS NOT NULL AND batch_date - date_value > 7
"""
)

ORDERS_WITHOUT_CUSTOMER_SQL = (
    FLAGGED_FEED_SQL
    + """
SELECT row_number, customer_id FROM feed f
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_ref c WHERE c.customer_id = f.customer_id)
"""
)

VALIDATE_CUSTOMER_REF_SQL = """
WITH f AS (
  SELECT
    customer_name IS NULL OR regexp_full_match(customer_name, '[ \t\r\n]*') AS cr01,
    segment IS NULL AS cr02,
    NOT coalesce(regexp_full_match(customer_id, 'CUST[0-9]{8}'), false) AND customer_id IS NOT NULL AS cr03,
    country IS NULL OR NOT regexp_full_match(country, '[A-Z]{2}') AS cr04,
    customer_name IS NOT NULL AND NOT regexp_full_match(customer_name, '[ \t\r\n]*')
      AND regexp_matches(customer_name, '^[ \t\r\n]|[ \t\r\n]$') AS cr05
  FROM customer_ref
)
SELECT * FROM (VALUES
  ('CR01', 'NULL_CUSTOMER_NAME', 'Completeness', (SELECT CAST(count(*) FILTER (WHERE cr01) AS BIGINT) FROM f)),
  ('CR02', 'NULL_SEGMENT', 'Completeness', (SELECT CAST(count(*) FILTER (WHERE cr02) AS BIGINT) FROM f)),
  ('CR03', 'INVALID_CUSTOMER_ID', 'Validity', (SELECT CAST(count(*) FILTER (WHERE cr03) AS BIGINT) FROM f)),
  ('CR04', 'INVALID_COUNTRY', 'Validity', (SELECT CAST(count(*) FILTER (WHERE cr04) AS BIGINT) FROM f)),
  ('CR05', 'PADDED_NAME', 'Consistency', (SELECT CAST(count(*) FILTER (WHERE cr05) AS BIGINT) FROM f))
) AS t(rule_id, rule_name, dimension, failed_count)
"""



def violations_by_source_file(spark: SparkSession, tables: str) -> DataFrame:
    """Records and failing records per landed file, to pinpoint a bad delivery."""
    by_file = P.failures_by(flagged_feed(spark, tables), order_rules(), "source_file")
    return by_file.select("source_file", "total_rows", "failed_rows", "failed_share")


VIOLATIONS_BY_SOURCE_FILE_SQL = (
    FLAGGED_FEED_SQL
    + """
SELECT source_file, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed_rows,
       count(*) FILTER (WHERE failed) / count(*) AS failed_share
FROM flagged_any GROUP BY source_file
"""
)
