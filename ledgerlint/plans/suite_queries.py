"""Changing the order rules with open eyes: what a new suite would do, and which rules the feed itself suggests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.operators.rules import Rule, not_above, within
from ledgerlint.operators.suites import compare_suites, propose_rules
from ledgerlint.plans.feed_queries import feed
from ledgerlint.plans.feed_sql import FAILED_RULES_SQL, FLAGGED_FEED_SQL, flagged_feed_sql
from ledgerlint.plans.presets import FEED_TEXT_FIELDS, order_rules
from ledgerlint.sources.storage import new_work_dir, read_table, replace_table

#: Amounts above this are suspected of typing errors under the planned suite.
HIGHEST_AMOUNT = 5000


def planned_rules() -> list[Rule]:
    """The order rules with duplicates judged within a landing day, and with a highest amount."""
    return [*(within(rule, "batch_date") for rule in order_rules()), not_above("R11", "AMOUNT_TOO_HIGH", "Accuracy", "amount", HIGHEST_AMOUNT)]


def compare_rule_suites(spark: SparkSession, tables: str, old: Sequence[Rule] | None = None, new: Sequence[Rule] | None = None) -> DataFrame:
    """Every feed record that would fail other rules under `new` (the planned rules) than under `old` (the order rules)."""
    return compare_suites(feed(spark, tables), order_rules() if old is None else old, planned_rules() if new is None else new)


def propose_rule_suite(spark: SparkSession, tables: str) -> DataFrame:
    """Rules that nearly all values of the feed's text fields keep, stored and read back.

    `suites.proposed_suite` turns the stored rows into rules for a validation.
    """
    path = new_work_dir(spark, "proposed-rules")
    replace_table(propose_rules(feed(spark, tables), FEED_TEXT_FIELDS), path)
    return read_table(spark, path)


COMPARE_RULE_SUITES_SQL = f"""
SELECT row_number, o.failed_rules AS old_rules, n.failed_rules AS new_rules,
       CASE WHEN len(n.failed_rules) = 0 THEN 'NOW_VALID' WHEN len(o.failed_rules) = 0 THEN 'NOW_FAILED' ELSE 'OTHER_RULES' END AS change
FROM ({FLAGGED_FEED_SQL} SELECT row_number, {FAILED_RULES_SQL} AS failed_rules FROM flagged) o
JOIN ({flagged_feed_sql(duplicates_within_batch=True)}
      SELECT row_number, {FAILED_RULES_SQL} || CASE WHEN amount_value > {HIGHEST_AMOUNT} THEN ['R11'] ELSE [] END AS failed_rules FROM flagged) n
USING (row_number)
WHERE o.failed_rules <> n.failed_rules
"""

PROPOSE_RULE_SUITE_SQL = (
    FLAGGED_FEED_SQL
    + """
, cells AS (
  SELECT column_name, value FROM (SELECT row_number, order_id, customer_id, order_date, amount, status, note FROM feed)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (order_id, customer_id, order_date, amount, status, note))
),
present AS (
  SELECT column_name, value, regexp_replace(regexp_replace(regexp_replace(value, '[a-z]', 'a', 'g'), '[A-Z]', 'A', 'g'), '[0-9]', '9', 'g') AS shape,
         count(*) OVER (PARTITION BY column_name) AS size, count(*) OVER (PARTITION BY column_name, value) AS copies
  FROM cells WHERE value IS NOT NULL
),
shapes AS (
  SELECT column_name, shape FROM present GROUP BY column_name, shape
  QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, encode(shape)) = 1
),
dates AS (SELECT DISTINCT order_date AS value FROM parsed WHERE date_value IS NOT NULL),
amounts AS (SELECT DISTINCT amount AS value FROM parsed WHERE amount_value > 0),
proposed AS (
  SELECT column_name, 'NOT_NULL' AS rule, [] AS detail, count(*) AS checked_count, count(*) - count(value) AS failed_count FROM cells GROUP BY ALL
  UNION ALL SELECT column_name, 'UNIQUE', [], count(*), count(*) - count(DISTINCT value) FROM present GROUP BY ALL
  UNION ALL SELECT column_name, 'FORMAT', [s.shape], count(*), count(*) FILTER (p.shape <> s.shape) FROM present p JOIN shapes s USING (column_name) GROUP BY ALL
  UNION ALL SELECT column_name, 'ONE_OF', list_sort(list(DISTINCT value) FILTER (copies * 100 >= size)), count(*), count(*) FILTER (copies * 100 < size) FROM present GROUP BY ALL
  UNION ALL SELECT column_name, 'VALID_DATE', [], count(*), count(*) FILTER (value NOT IN (FROM dates)) FROM present WHERE column_name = 'order_date' GROUP BY ALL
  UNION ALL SELECT column_name, 'POSITIVE', [], count(*), count(*) FILTER (value NOT IN (FROM amounts)) FROM present WHERE column_name = 'amount' GROUP BY ALL
)
SELECT column_name, rule, detail, checked_count, failed_count FROM proposed WHERE failed_count * 20 <= checked_count
"""
)
