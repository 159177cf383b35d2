"""Plain SQL statements of the feed's validation, for cross-checking the Spark jobs.

They run on any SQL engine with regexp_full_match, try_strptime and try_cast
(DuckDB among them) over views named after the tables. They restate the rules
independently of the DataFrame code, so a test can compare the two results.
`FLAGGED_FEED_SQL` is a WITH-clause prefix; each statement appends its SELECT.
"""

from __future__ import annotations

from ledgerlint.functions.tokens import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_WS = "chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)"
_NUMBER = r"[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*"


def _as_read(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END AS {col}"


def flagged_feed_sql(
    source: str = "order_feed",
    duplicates_within_batch: bool = False,
    id_pattern: str = "ORD[0-9]{10}",
    as_of: str = "2026-09-01",
) -> str:
    """WITH-clause prefix: the feed as read, parsed values, the ten flags and the split.

    `source` is a table name or a parenthesised SELECT; with
    `duplicates_within_batch`, R05 compares records of the same batch_date only.
    """
    scope = "batch_date, " if duplicates_within_batch else ""
    on = " AND p.batch_date = f.first_batch" if duplicates_within_batch else ""
    first_batch = "batch_date AS first_batch, " if duplicates_within_batch else ""
    return (
        """
WITH feed AS (
  SELECT row_number, batch_date, source_file, """
    + ", ".join(_as_read(c) for c in ("order_id", "customer_id", "order_date", "amount", "status", "note"))
    + """
  FROM """
        + source
        + """
),
parsed AS (
  SELECT *,
    coalesce(regexp_full_match(order_id, '"""
        + id_pattern
        + """'), false) AS id_ok,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS date_value,
    CASE WHEN regexp_full_match(amount, '"""
    + _NUMBER
    + """')
          AND isfinite(try_cast(trim(amount, """
    + _WS
    + """) AS DOUBLE))
         THEN try_cast(trim(amount, """
    + _WS
    + """) AS DOUBLE) END AS amount_value,
    CASE WHEN regexp_full_match(amount, '"""
    + _NUMBER
    + """')
          AND isfinite(try_cast(trim(amount, """
    + _WS
    + """) AS DOUBLE))
         THEN try_cast(trim(amount, """
    + _WS
    + """) AS DECIMAL(38, 8)) END AS amount_decimal
  FROM feed
),
firsts AS (
  SELECT """
        + first_batch
        + """order_id AS first_id, min(row_number) AS first_row FROM parsed WHERE id_ok
  GROUP BY """
        + scope
        + """order_id
),
flagged AS (
  SELECT p.*,
    p.order_date IS NULL AS r01_null_order_date,
    p.customer_id IS NULL AS r02_null_customer_id,
    p.amount IS NULL AS r03_null_amount,
    (p.order_id IS NOT NULL AND NOT p.id_ok) AS r04_invalid_order_id,
    coalesce(p.id_ok AND p.row_number > f.first_row, false) AS r05_duplicate_order_id,
    (p.order_date IS NOT NULL AND p.date_value IS NULL) AS r06_invalid_date,
    coalesce(p.date_value > DATE '"""
        + as_of
        + """', false) AS r07_future_date,
    coalesce(p.amount_value <= 0, false) AS r08_negative_amount,
    (p.amount IS NOT NULL AND p.amount_value IS NULL) AS r09_amount_not_numeric,
    (p.status IS NULL OR p.status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')) AS r10_invalid_status
  FROM parsed p LEFT JOIN firsts f ON p.order_id = f.first_id"""
        + on
        + """
),
flagged_any AS (
  SELECT *, (r01_null_order_date OR r02_null_customer_id OR r03_null_amount OR r04_invalid_order_id
             OR r05_duplicate_order_id OR r06_invalid_date OR r07_future_date OR r08_negative_amount
             OR r09_amount_not_numeric OR r10_invalid_status) AS failed
  FROM flagged
),
rules(rule_id, rule_name, dimension) AS (
  VALUES ('R01', 'NULL_ORDER_DATE', 'Completeness'), ('R02', 'NULL_CUSTOMER_ID', 'Completeness'),
         ('R03', 'NULL_AMOUNT', 'Completeness'), ('R04', 'INVALID_ORDER_ID', 'Validity'),
         ('R05', 'DUPLICATE_ORDER_ID', 'Uniqueness'), ('R06', 'INVALID_DATE', 'Validity'),
         ('R07', 'FUTURE_DATE', 'Validity'), ('R08', 'NEGATIVE_AMOUNT', 'Accuracy'),
         ('R09', 'AMOUNT_NOT_NUMERIC', 'Consistency'), ('R10', 'INVALID_STATUS', 'Validity')
),
hits AS (
  SELECT row_number, batch_date, customer_id, order_id, order_date, amount, status, amount_decimal, rule_id
  FROM flagged
  UNPIVOT (hit FOR rule_col IN (r01_null_order_date, r02_null_customer_id, r03_null_amount,
           r04_invalid_order_id, r05_duplicate_order_id, r06_invalid_date, r07_future_date,
           r08_negative_amount, r09_amount_not_numeric, r10_invalid_status))
  CROSS JOIN LATERAL (SELECT upper(substr(rule_col, 1, 3)) AS rule_id)
  WHERE hit
),
log AS (
  SELECT h.row_number, h.rule_id, r.rule_name, r.dimension,
         h.order_id, h.customer_id, h.order_date, h.amount, h.status
  FROM hits h JOIN rules r USING (rule_id)
),
valid AS (
  SELECT * FROM flagged_any WHERE NOT failed
)
"""
    )


# The IDs of the rules that a flagged record fails, as a list.
FAILED_RULES_SQL = """list_filter([
  CASE WHEN r01_null_order_date THEN 'R01' END, CASE WHEN r02_null_customer_id THEN 'R02' END, CASE WHEN r03_null_amount THEN 'R03' END,
  CASE WHEN r04_invalid_order_id THEN 'R04' END, CASE WHEN r05_duplicate_order_id THEN 'R05' END, CASE WHEN r06_invalid_date THEN 'R06' END,
  CASE WHEN r07_future_date THEN 'R07' END, CASE WHEN r08_negative_amount THEN 'R08' END, CASE WHEN r09_amount_not_numeric THEN 'R09' END,
  CASE WHEN r10_invalid_status THEN 'R10' END], lambda r: r IS NOT NULL)"""

# The whole feed as read, its parsed values and the ten rule flags.
FLAGGED_FEED_SQL = flagged_feed_sql()

RULE_SUMMARY_SQL = (
    FLAGGED_FEED_SQL
    + """
SELECT r.rule_id, r.rule_name, r.dimension, CAST(count(l.row_number) AS BIGINT) AS failed_count
FROM rules r LEFT JOIN log l USING (rule_id)
GROUP BY r.rule_id, r.rule_name, r.dimension
"""
)

VIOLATION_LOG_SQL = FLAGGED_FEED_SQL + "SELECT * FROM log\n"

VALID_ORDERS_SQL = (
    FLAGGED_FEED_SQL
    + "SELECT batch_date, source_file, order_id, customer_id, order_date, amount, status, note FROM valid\n"
)

FLAG_FEED_ROWS_SQL = (
    FLAGGED_FEED_SQL
    + """
SELECT row_number, r01_null_order_date, r02_null_customer_id, r03_null_amount, r04_invalid_order_id,
       r05_duplicate_order_id, r06_invalid_date, r07_future_date, r08_negative_amount,
       r09_amount_not_numeric, r10_invalid_status
FROM flagged
"""
)

READ_RAW_ORDERS_SQL = FLAGGED_FEED_SQL + (
    "SELECT row_number, batch_date, source_file, order_id, customer_id, order_date, amount, status, note FROM feed\n"
)


def rule_hits_sql(rule_id: str) -> str:
    """The violation-log rows of one rule."""
    return FLAGGED_FEED_SQL + f"SELECT * FROM log WHERE rule_id = '{rule_id}'\n"


RULE_NULL_ORDER_DATE_SQL = rule_hits_sql("R01")
RULE_NULL_CUSTOMER_ID_SQL = rule_hits_sql("R02")
RULE_NULL_AMOUNT_SQL = rule_hits_sql("R03")
RULE_INVALID_ORDER_ID_SQL = rule_hits_sql("R04")
RULE_DUPLICATE_ORDER_ID_SQL = rule_hits_sql("R05")
RULE_INVALID_DATE_SQL = rule_hits_sql("R06")
RULE_FUTURE_DATE_SQL = rule_hits_sql("R07")
RULE_NEGATIVE_AMOUNT_SQL = rule_hits_sql("R08")
RULE_AMOUNT_NOT_NUMERIC_SQL = rule_hits_sql("R09")
RULE_INVALID_STATUS_SQL = rule_hits_sql("R10")
