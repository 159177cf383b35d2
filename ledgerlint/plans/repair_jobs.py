"""Repair the downstream order store from the feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.functions.parsing import ASCII_SPACE, as_date
from ledgerlint.operators.repair import apply_repair, plan_repair
from ledgerlint.plans.check_queries import order_store
from ledgerlint.plans.feed_queries import valid_orders
from ledgerlint.plans.feed_sql import FLAGGED_FEED_SQL
from ledgerlint.sources.storage import new_work_dir, read_table, replace_table

STORED_VALUES = ("customer_id", "order_date", "amount", "status", "batch_date")
AMOUNT_TYPE = "decimal(12,2)"


def typed_orders(valid: DataFrame) -> DataFrame:
    """Valid orders that have an ID, in the store's types. `amount` is null where it doesn't fit; `amount_text` is as read.

    An amount is rounded half up to two places, once and from its text.
    """
    amount = F.trim("amount", F.lit(ASCII_SPACE)).try_cast(AMOUNT_TYPE)
    return valid.where("order_id is not null").select("order_id", "customer_id", as_date(F.col("order_date")).alias("order_date"), amount.alias("amount"), "status", "batch_date", F.col("amount").alias("amount_text"))


def repair_store(spark: SparkSession, valid: DataFrame, store: DataFrame, out_root: str, repaired_at: dt.datetime) -> dict[str, str]:
    """Write the changes that the store needs, the repaired store, and the orders whose amount the store can't hold.

    Returns the paths of `changes`, `order_store` and `quarantine`. Rows that are
    right already stay unchanged; all others are loaded at `repaired_at`.
    """
    paths = {name: f"{out_root.rstrip('/')}/{name}" for name in ("wanted", "changes", "order_store", "quarantine")}
    replace_table(typed_orders(valid), paths["wanted"])
    wanted = read_table(spark, paths["wanted"])
    replace_table(wanted.where("amount is null").drop("amount"), paths["quarantine"])
    fitting = wanted.where("amount is not null").select("order_id", *STORED_VALUES)
    replace_table(plan_repair(store, fitting, "order_id", STORED_VALUES), paths["changes"])
    replace_table(apply_repair(store, read_table(spark, paths["changes"]), "order_id", STORED_VALUES, {"loaded_at": repaired_at}), paths["order_store"])
    return paths


def repair_order_store(spark: SparkSession, tables: str, repaired_at: dt.datetime | None = None) -> DataFrame:
    """Repair a copy of the order store and return the changes that it needed."""
    repaired_at = repaired_at or dt.datetime.now(dt.timezone.utc)
    paths = repair_store(spark, valid_orders(spark, tables), order_store(spark, tables), new_work_dir(spark, "repair-store"), repaired_at)
    return read_table(spark, paths["changes"])


REPAIR_ORDER_STORE_SQL = (
    FLAGGED_FEED_SQL
    + """
, typed AS (
  SELECT order_id, customer_id, try_strptime(order_date, '%Y-%m-%d')::DATE AS order_date,
         try_cast(trim(amount, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS DECIMAL(12,2)) AS amount, status, batch_date
  FROM valid WHERE order_id IS NOT NULL
),
wanted AS (SELECT * FROM typed WHERE amount IS NOT NULL),
held AS (
  SELECT order_id, count(*) AS n, any_value(struct_pack(c := customer_id, d := order_date, a := amount, s := status, b := batch_date)) AS v
  FROM order_store GROUP BY order_id
)
SELECT coalesce(w.order_id, h.order_id) AS order_id,
       CASE WHEN h.order_id IS NULL THEN 'INSERT' WHEN w.order_id IS NULL THEN 'DELETE' ELSE 'REPLACE' END AS action,
       CAST(coalesce(h.n, 0) AS BIGINT) AS store_rows, w.customer_id, w.order_date, w.amount, w.status, w.batch_date
FROM wanted w FULL JOIN held h USING (order_id)
WHERE w.order_id IS NULL OR h.order_id IS NULL OR h.n > 1
   OR h.v IS DISTINCT FROM struct_pack(c := w.customer_id, d := w.order_date, a := w.amount, s := w.status, b := w.batch_date)
"""
)
