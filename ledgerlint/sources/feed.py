"""Reading an order feed with every field as text.

A feed record keeps its fields exactly as received. The only change made on
read is that a field whose whole text is a missing-value token becomes null;
white space, case, Unicode and long or multi-line text pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlint.functions.tokens import MISSING_TOKENS, as_read_sql

# Columns of a feed record, in order: key and landing metadata, then the text fields.
FEED_COLUMNS = (
    "row_number",
    "batch_date",
    "source_file",
    "order_id",
    "customer_id",
    "order_date",
    "amount",
    "status",
    "note",
)
FEED_TEXT_COLUMNS = ("order_id", "customer_id", "order_date", "amount", "status", "note")

FEED_SCHEMA = (
    "row_number BIGINT, batch_date DATE, source_file STRING, order_id STRING, customer_id STRING, "
    "order_date STRING, amount STRING, status STRING, note STRING"
)


def table_path(root: str, name: str) -> str:
    """Path of a table stored as `<name>.parquet` under `root`."""
    return f"{root.rstrip('/')}/{name}.parquet"


def apply_missing_tokens(
    df: DataFrame,
    columns: Sequence[str] = FEED_TEXT_COLUMNS,
    tokens: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Turn exact missing-value tokens into nulls in the given text columns."""
    return df.withColumns({c: as_read_sql(c, tokens) for c in columns if c in df.columns})


def read_feed(spark: SparkSession, path: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """The feed at `path` (Parquet) with the text fields as read.

    The text fields are cast to STRING so the all-text schema holds even if a
    writer stored a typed column; the row count never changes.
    """
    df = spark.read.parquet(path)
    df = df.select(*[c for c in FEED_COLUMNS if c in df.columns])
    return apply_missing_tokens(df, tokens=tokens)
