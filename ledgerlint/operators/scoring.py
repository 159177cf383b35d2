"""Scoring a rule suite against an answer key of planted defects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.operators.rules import Rule


def rules_frame(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """The suite's metadata as a small frame, one row per rule."""
    return spark.createDataFrame(
        [(r.rule_id, r.rule_name, r.dimension, i) for i, r in enumerate(rules)],
        "rule_id STRING, rule_name STRING, dimension STRING, position INT",
    )


def score_rules(spark: SparkSession, key: DataFrame, log: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Expected (key rows) against found (log rows) per rule, with an overall verdict.

    Repeated key rows count every time. A rule absent on one side counts 0.
    all_match is true on every row when all rules say PASS.
    """
    expected = key.groupBy(F.col("defect_type").alias("rule_name")).agg(F.count(F.lit(1)).alias("expected"))
    found = log.groupBy("rule_name").agg(F.count(F.lit(1)).alias("found"))
    scored = (
        rules_frame(spark, rules)
        .join(expected, "rule_name", "left")
        .join(found, "rule_name", "left")
        .select(
            "rule_id",
            "rule_name",
            F.coalesce("expected", F.lit(0)).cast("long").alias("expected"),
            F.coalesce("found", F.lit(0)).cast("long").alias("found"),
        )
        .withColumn("result", F.when(F.col("expected") == F.col("found"), "PASS").otherwise("FAIL"))
    )
    # One row per rule: a window over the whole (tiny) frame gives the verdict.
    everything = Window.partitionBy(F.lit(1))
    return scored.withColumn("all_match", F.bool_and(F.col("result") == "PASS").over(everything))


def key_pairs(key: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """Distinct (row_number, defect_type) planted, without the excluded types."""
    return key.select("row_number", "defect_type").where(~F.col("defect_type").isin(list(exclude))).distinct()


def found_pairs(log: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """Distinct (row_number, rule_name) reported, without the excluded rules."""
    return log.select("row_number", "rule_name").where(~F.col("rule_name").isin(list(exclude))).distinct()


def missed_defects(key: DataFrame, log: DataFrame, exclude: Sequence[str] = ("DUPLICATE_ORDER_ID",)) -> DataFrame:
    """Planted (record, defect) pairs the validation did not report."""
    found = found_pairs(log, exclude).withColumnRenamed("rule_name", "defect_type")
    return key_pairs(key, exclude).join(found, ["row_number", "defect_type"], "left_anti")


def false_alarms(key: DataFrame, log: DataFrame, exclude: Sequence[str] = ("DUPLICATE_ORDER_ID",)) -> DataFrame:
    """Reported (record, rule) pairs that were not planted."""
    planted = key_pairs(key, exclude).withColumnRenamed("defect_type", "rule_name")
    return found_pairs(log, exclude).join(planted, ["row_number", "rule_name"], "left_anti")


def mismatch_counts(key: DataFrame, log: DataFrame, exclude: Sequence[str] = ("DUPLICATE_ORDER_ID",)) -> DataFrame:
    """One row: missed_defects and false_alarms, the sizes of the two differences."""
    from ledgerlint.operators.combine import one_row

    return one_row(
        missed_defects(key, log, exclude).agg(F.count(F.lit(1)).alias("missed_defects")),
        false_alarms(key, log, exclude).agg(F.count(F.lit(1)).alias("false_alarms")),
    )
