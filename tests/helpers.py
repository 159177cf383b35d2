"""Builders for small feeds made up in the tests (records damaged on purpose are invented too)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.sources.feed import FEED_SCHEMA, apply_missing_tokens


def make_feed(spark: SparkSession, *changes: dict, first_row: int = 2, day: dt.date = dt.date(2026, 5, 7)) -> DataFrame:
    """A feed as read, with one record for each of `changes` (one record, if there is none), numbered from `first_row`.

    A record passes every rule but for the fields that its change names.
    """
    sound = spark.range(first_row, first_row + max(1, len(changes))).selectExpr(
        "id AS row_number", f"DATE '{day}' AS batch_date", f"'raw/orders/date={day}/orders_made_up.csv' AS source_file",
        "'ORD0000004711' AS order_id", "'CUST00000815' AS customer_id", "'2026-05-04' AS order_date", "'73.20' AS amount", "'Delivered' AS status", "CAST(NULL AS STRING) AS note",
    )
    rows = [record.asDict() | change for record, change in zip(sound.collect(), changes or [{}], strict=True)]
    return apply_missing_tokens(spark.createDataFrame([tuple(row[name] for name in sound.columns) for row in rows], FEED_SCHEMA))
