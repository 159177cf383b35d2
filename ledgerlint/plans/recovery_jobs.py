"""Give failed orders a way back: repair their spelling, validate them again and release each lost order once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.operators import validation as V
from ledgerlint.operators.rules import RowRule
from ledgerlint.operators.suites import LOWER, UPPER, failed_rule_ids
from ledgerlint.plans.feed_queries import VALID_ORDER_COLUMNS, feed
from ledgerlint.plans.feed_sql import FAILED_RULES_SQL, FLAGGED_FEED_SQL
from ledgerlint.plans.presets import ORDER_FIELDS, VALID_STATUSES, order_rules
from ledgerlint.sources.storage import new_work_dir, read_table, replace_table

#: White space that a repair removes at both ends.
PADDING = " \t\r\n"


def repaired_id(order_id: Column) -> Column:
    """The ID without white space at its ends, its ASCII letters in upper case."""
    return F.translate(F.trim(order_id, F.lit(PADDING)), LOWER, UPPER)


def repaired_status(status: Column, allowed: Sequence[str] = VALID_STATUSES) -> Column:
    """The allowed status that the text equals but for padding and ASCII case, else the text without padding."""
    bare = F.trim(status, F.lit(PADDING))
    same = [F.when(F.translate(bare, UPPER, LOWER) == F.translate(F.lit(s), UPPER, LOWER), F.lit(s)) for s in allowed]
    return F.coalesce(*same, bare)


def release_once(judged: DataFrame) -> DataFrame:
    """Repaired records whose order is neither valid already nor released by an earlier record.

    `judged` has `row_number`, `order_id`, `valid` and `candidate`. Each ID is
    one aggregate row with its first candidate, combined before the shuffle,
    so an ID that many records share burdens no task.
    """
    record = F.struct("row_number", *[c for c in judged.columns if c not in ("row_number", "valid", "candidate")])
    named = (
        judged.where("order_id is not null and (valid or candidate)")
        .groupBy("order_id").agg(F.max("valid").alias("held"), F.min_by(record, F.when(F.col("candidate"), F.col("row_number"))).alias("record"))
        .where("not held").select("record.*")
    )
    return named.unionByName(judged.where("order_id is null and candidate").drop("valid", "candidate"))


def recover_orders(spark: SparkSession, records: DataFrame, out_root: str) -> dict[str, str]:
    """Write the recovered records, all clean orders (valid and recovered) and the records that stay failed.

    Returns the paths of `recovered`, `orders_clean` and `quarantine`. Clean
    orders carry repaired values, the quarantine holds its records as read.
    """
    paths = {name: f"{out_root.rstrip('/')}/{name}" for name in ("judged", "recovered", "orders_clean", "quarantine")}
    rules = order_rules()
    row_rules = [rule for rule in rules if isinstance(rule, RowRule)]
    flagged = V.flag_rows(records, rules)
    first = flagged.select(
        "row_number", *VALID_ORDER_COLUMNS,
        failed_rule_ids((rule.rule_id, rule.flag_column) for rule in rules).alias("failed_rules"),
        F.struct("order_id", "status").alias("as_read"),
    )
    valid = F.size("failed_rules") == 0
    repaired = first.withColumns({
        "order_id": F.when(valid, F.col("order_id")).otherwise(repaired_id(F.col("order_id"))),
        "status": F.when(valid, F.col("status")).otherwise(repaired_status(F.col("status"))),
    })
    again = V.flag_rows(repaired, row_rules)
    replace_table(again.select(*repaired.columns, valid.alias("valid"), (~valid & ~V.any_failed(row_rules)).alias("candidate")), paths["judged"])
    judged = read_table(spark, paths["judged"])
    replace_table(release_once(judged), paths["recovered"])
    recovered = read_table(spark, paths["recovered"])
    clean = ("row_number", *VALID_ORDER_COLUMNS)
    replace_table(judged.where("valid").select(*clean).unionByName(recovered.select(*clean)), paths["orders_clean"])
    failed = judged.where("not valid").join(recovered.select("row_number"), "row_number", "left_anti")
    replace_table(failed.withColumns({"order_id": F.col("as_read.order_id"), "status": F.col("as_read.status")}).select(*clean, "failed_rules"), paths["quarantine"])
    return paths


def recover_failed_orders(spark: SparkSession, tables: str) -> DataFrame:
    """The feed's failed records that a repair of ID and status brings back, with the rules they had failed."""
    paths = recover_orders(spark, feed(spark, tables), new_work_dir(spark, "recovery"))
    return read_table(spark, paths["recovered"]).select("row_number", "failed_rules", *ORDER_FIELDS)


RECOVER_FAILED_ORDERS_SQL = (
    FLAGGED_FEED_SQL
    + f"""
, bare AS (
  SELECT * REPLACE (upper(trim(order_id, ' ' || chr(9) || chr(10) || chr(13))) AS order_id, trim(status, ' ' || chr(9) || chr(10) || chr(13)) AS status),
         {FAILED_RULES_SQL} AS failed_rules
  FROM flagged_any WHERE failed
),
candidates AS (
  SELECT b.* REPLACE (s.status AS status)
  FROM bare b JOIN (VALUES ('Pending'), ('Shipped'), ('Delivered'), ('Cancelled')) s(status) ON regexp_full_match(b.status, s.status, 'i')
  WHERE (order_id IS NULL OR regexp_full_match(order_id, 'ORD[0-9]{{10}}'))
    AND len(list_filter(failed_rules, lambda r: r NOT IN ('R04', 'R05', 'R10'))) = 0
)
SELECT row_number, failed_rules, order_id, customer_id, order_date, amount, status FROM candidates c
WHERE order_id IS NULL
   OR (order_id NOT IN (SELECT order_id FROM valid WHERE order_id IS NOT NULL)
       AND row_number = (SELECT min(row_number) FROM candidates d WHERE d.order_id = c.order_id))
"""
)
