"""Named queries over an order feed: the rules, the flags and the split outputs.

Each function takes a SparkSession and the folder that holds the tables
(`<folder>/order_feed.parquet`, ...) and returns a lazy DataFrame; nothing is
collected. The ten `rule_*` queries each evaluate only their own rule, so the
nine row-level ones are a single filtered scan and only R05 shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.operators import validation as V
from ledgerlint.plans.presets import ORDER_FIELDS, order_rules, rule_by_id
from ledgerlint.sources.feed import read_feed, table_path

# Columns of a valid order as published: every feed column but the row number.
VALID_ORDER_COLUMNS = ("batch_date", "source_file", "order_id", "customer_id", "order_date", "amount", "status", "note")


def feed(spark: SparkSession, tables: str) -> DataFrame:
    """The order feed with every field as read."""
    return read_feed(spark, table_path(tables, "order_feed"))


def flagged_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The feed as read with the ten rule flags, R05 across the whole feed."""
    return V.flag_rows(feed(spark, tables), order_rules())


def read_raw_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Every feed record with missing-value tokens turned into nulls, nothing else changed."""
    return feed(spark, tables)


def flag_feed_rows(spark: SparkSession, tables: str) -> DataFrame:
    """row_number and one never-null boolean per rule for every record."""
    return flagged_feed(spark, tables).select("row_number", *[r.flag_column for r in order_rules()])


def violation_log(spark: SparkSession, tables: str) -> DataFrame:
    """Every failed (record, rule) pair with the rule's metadata and the fields as read."""
    return V.violations(flagged_feed(spark, tables), order_rules(), ORDER_FIELDS)


def valid_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Records that fail none of the ten rules, unchanged, without the row number."""
    return V.valid_rows(flagged_feed(spark, tables), order_rules(), VALID_ORDER_COLUMNS)


def rule_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Failing-record count per rule over the whole feed, all ten rules listed."""
    return V.rule_summary(flagged_feed(spark, tables), order_rules())


def _single_rule(spark: SparkSession, tables: str, rule_id: str) -> DataFrame:
    rule = rule_by_id(rule_id)
    return V.rule_hits(V.flag_rows(feed(spark, tables), [rule]), rule, ORDER_FIELDS)


def rule_null_order_date(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose order date is missing (R01)."""
    return _single_rule(spark, tables, "R01")


def rule_null_customer_id(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose customer ID is missing (R02)."""
    return _single_rule(spark, tables, "R02")


def rule_null_amount(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose amount is missing (R03)."""
    return _single_rule(spark, tables, "R03")


def rule_invalid_order_id(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose order ID is present but not well formed (R04)."""
    return _single_rule(spark, tables, "R04")


def rule_duplicate_order_id(spark: SparkSession, tables: str) -> DataFrame:
    """Records repeating a well-formed order ID already carried by an earlier record (R05)."""
    return _single_rule(spark, tables, "R05")


def rule_invalid_date(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose order date is present but not a real year-month-day date (R06)."""
    return _single_rule(spark, tables, "R06")


def rule_future_date(spark: SparkSession, tables: str) -> DataFrame:
    """Records dated strictly after the cutoff (R07)."""
    return _single_rule(spark, tables, "R07")


def rule_negative_amount(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose amount is a number not greater than zero (R08)."""
    return _single_rule(spark, tables, "R08")


def rule_amount_not_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose amount is present but not a number (R09)."""
    return _single_rule(spark, tables, "R09")


def rule_invalid_status(spark: SparkSession, tables: str) -> DataFrame:
    """Records whose status is not one of the allowed values (R10)."""
    return _single_rule(spark, tables, "R10")

