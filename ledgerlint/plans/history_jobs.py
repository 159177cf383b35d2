"""Keep every version of an order that a merge of clean batches has made.

A version is written once, into the folder of the batch that brought it, and
never changed. When it ended follows from the next version of the same order,
so a batch can be merged late or again without touching the others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.plans.feed_queries import feed
from ledgerlint.plans.feed_sql import flagged_feed_sql
from ledgerlint.plans.jobs import CLEAN_ORDER_COLUMNS, batch_valid_rows, merge_clean_batches
from ledgerlint.sources.storage import new_work_dir, read_table

VERSION_COLUMNS = ("order_id", "valid_from", "valid_to", "customer_id", "order_date", "amount", "status", "row_number")


class HistoryError(AssertionError):
    """Raised when the last versions differ from the result of one merge of all batches."""


def add_versions(spark: SparkSession, records: DataFrame, history: str, days: Sequence[dt.date] | None = None) -> None:
    """Write the versions that the given batches bring (default: those without a folder yet).

    Every batch is validated on its own. Its folder is replaced as a whole, so
    merging it again changes nothing unless its records have been corrected.
    """
    if days is None:
        try:
            done = read_table(spark, history).select(F.col("valid_from").alias("batch_date")).distinct()
            records = records.join(done, "batch_date", "left_anti")
        except AnalysisException:
            pass  # no batch has been merged yet
    else:
        records = records.where(F.col("batch_date").isin(list(days)))
    versions = batch_valid_rows(records).where("order_id is not null").select(*CLEAN_ORDER_COLUMNS).withColumnRenamed("batch_date", "valid_from")
    versions.repartition("valid_from", F.pmod(F.hash("order_id"), F.lit(8))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("valid_from").parquet(history)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """Every version with the batch that ended it; null for the last of each order."""
    versions = read_table(spark, history).withColumn("valid_from", F.col("valid_from").cast("date"))
    after = Window.partitionBy("order_id").orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(after)).select(*VERSION_COLUMNS)


def orders_as_of(spark: SparkSession, history: str, day: dt.date) -> DataFrame:
    """The target as it stood after the batch of `day`."""
    return read_history(spark, history).where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))


def assert_last_versions(spark: SparkSession, history: str, target: DataFrame) -> None:
    """Fail unless the last versions are exactly the rows of `target`, a merge of all batches."""
    last = read_history(spark, history).where("valid_to is null").withColumnRenamed("valid_from", "batch_date").select(*CLEAN_ORDER_COLUMNS)
    sides = last.withColumn("n", F.lit(1)).unionByName(target.select(*CLEAN_ORDER_COLUMNS).withColumn("n", F.lit(-1)))
    wrong = sides.groupBy(*CLEAN_ORDER_COLUMNS).agg(F.sum("n").alias("n")).where("n != 0").first()
    if wrong:
        raise HistoryError(f"the last versions differ from one merge of all batches, for example in {wrong.asDict()}")


def upsert_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of every order, after checking the last ones against one merge of all batches."""
    root = new_work_dir(spark, "order-history")
    add_versions(spark, feed(spark, tables), f"{root}/versions")
    assert_last_versions(spark, f"{root}/versions", merge_clean_batches(spark, feed(spark, tables), f"{root}/merged"))
    return read_history(spark, f"{root}/versions")


UPSERT_HISTORY_SQL = (
    flagged_feed_sql(duplicates_within_batch=True)
    + """
SELECT order_id, batch_date AS valid_from, lead(batch_date) OVER (PARTITION BY order_id ORDER BY batch_date) AS valid_to,
       customer_id, order_date, amount, status, row_number
FROM valid WHERE order_id IS NOT NULL
"""
)
