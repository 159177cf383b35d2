"""Measure the order rules against defects planted into the feed's own valid rows.

The valid, ID-carrying records of the feed are a clean table. Defects of the
ten kinds are planted into them in the suite's usual proportions, the damaged
table is validated, and each rule's findings are scored against the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.functions.parsing import ASCII_SPACE
from ledgerlint.operators import scoring as S
from ledgerlint.operators import seeding as G
from ledgerlint.operators import validation as V
from ledgerlint.plans.feed_queries import flagged_feed
from ledgerlint.plans.presets import AS_OF_DATE, ORDER_FIELDS, order_rules
from ledgerlint.sources.storage import new_work_dir, read_table, replace_table

# Planted defects per 2,000 records, by type: 8% of records in all, one defect each.
DEFECTS_PER_2000 = {
    "NULL_ORDER_DATE": 10,
    "NULL_CUSTOMER_ID": 10,
    "NULL_AMOUNT": 10,
    "INVALID_ORDER_ID": 20,
    "DUPLICATE_ORDER_ID": 20,
    "INVALID_DATE": 25,
    "FUTURE_DATE": 15,
    "NEGATIVE_AMOUNT": 25,
    "AMOUNT_NOT_NUMERIC": 10,
    "INVALID_STATUS": 15,
}

DEFAULT_SEED = 42


def order_defect_recipes(seed: int, as_of: dt.date = AS_OF_DATE, days_ahead: int = 365) -> dict:
    """Column and damaged value per defect type. Most values are a record's own, damaged as in transfer or typing.

    Future dates lie up to `days_ahead` days after the cutoff.
    """
    future = F.date_add(F.lit(as_of), G.seeded_between(seed, F.col("row_number"), "future", 1, days_ahead))
    return {
        "NULL_ORDER_DATE": ("order_date", F.lit(None).cast("string")),
        "NULL_CUSTOMER_ID": ("customer_id", F.lit(None).cast("string")),
        "NULL_AMOUNT": ("amount", F.lit(None).cast("string")),
        "INVALID_ORDER_ID": ("order_id", F.expr("left(order_id, length(order_id) - 1)")),
        "DUPLICATE_ORDER_ID": ("order_id", F.col("donor_order_id")),
        "INVALID_DATE": ("order_date", F.concat(F.left("order_date", F.lit(4)), F.lit("-02-30"))),
        "FUTURE_DATE": ("order_date", F.date_format(future, "yyyy-MM-dd")),
        "NEGATIVE_AMOUNT": ("amount", F.concat(F.lit("-"), F.trim("amount", F.lit(ASCII_SPACE + "+")))),
        "AMOUNT_NOT_NUMERIC": ("amount", F.concat("amount", F.lit(" EUR"))),
        "INVALID_STATUS": ("status", F.lower("status")),
    }


def quotas_for(rows: int) -> dict[str, int]:
    """Defects per type for a table of `rows` records, in the usual proportions."""
    return {name: rows * per // 2000 for name, per in DEFECTS_PER_2000.items()}


def plant_order_defects(clean: DataFrame, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """(damaged records, answer key) for a clean table of order records with row numbers."""
    quotas = quotas_for(clean.count())
    dup = quotas["DUPLICATE_ORDER_ID"]
    plan = G.plan_defects(clean, quotas, seed, donors=dup).persist()
    donors = G.pair_donors(plan, "DUPLICATE_ORDER_ID", quotas).join(
        clean.select(F.col("row_number").alias("donor_key"), F.col("order_id").alias("donor_order_id")), "donor_key"
    )
    planned = plan.where(F.col("defect_type").isNotNull()).select("row_number", "defect_type").join(
        donors.select("row_number", "donor_order_id"), "row_number", "left"
    )
    damaged = G.apply_defects(
        clean.join(planned.select("row_number", "donor_order_id"), "row_number", "left"),
        planned.select("row_number", "defect_type"),
        order_defect_recipes(seed),
    ).drop("donor_order_id")
    return damaged, planned.select("row_number", "defect_type")


def planted_defect_recall(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per rule: defects planted into the feed's valid rows against violations found.

    The valid rows and the damaged ones are read several times each, so both are
    stored first. Otherwise every pass would judge the whole feed again.
    """
    rules, folder = order_rules(), new_work_dir(spark, "planted-defects")
    flagged = flagged_feed(spark, tables)
    clean = flagged.where(~V.any_failed(rules) & F.col("order_id").isNotNull()).select("row_number", "batch_date", *ORDER_FIELDS)
    replace_table(clean, f"{folder}/clean")
    damaged, key = plant_order_defects(read_table(spark, f"{folder}/clean"), seed)
    replace_table(damaged, f"{folder}/damaged")
    damaged = read_table(spark, f"{folder}/damaged")
    log = V.violations(V.flag_rows(damaged, rules), rules, ORDER_FIELDS)
    return S.score_rules(spark, key, log, rules)
