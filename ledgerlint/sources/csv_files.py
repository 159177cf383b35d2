"""Headed CSV exchange files: read raw text, write and read back typed tables.

Null is written as an empty field and text with a delimiter, quote, tab or line
break is quoted with inner quotes doubled; every field is quoted so that the
rule holds whatever the text. Empty text and null both read back as null, so
CSV is not lossless for tables that keep the two apart; the landing area
therefore stores raw batches as Parquet. Nothing is trimmed on either side. Reading a file
that may hold line breaks inside quotes needs `multiLine`, which reads each
file in one task, so large exchanges should be written as many files.

Fields are matched by the names in the header, whatever their order. A record
with fewer fields than the header ends in nulls; one with more fails the read.
All files read together must have the same header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlint.functions.tokens import MISSING_TOKENS, as_read
from ledgerlint.sources.storage import shared_dir

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV file set at `path`, replacing older output there."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def _read_by_header(spark: SparkSession, path: str, columns: Sequence[str], multi_line: bool = True) -> DataFrame:
    """Every field as text under its name in the header: `columns` first, then the others."""
    options = dict(_READ_OPTIONS, multiLine="true" if multi_line else "false")
    header = spark.read.options(**options).csv(path).columns or list(columns)
    missing = [c for c in columns if c not in header]
    if missing:
        raise ValueError(f"the header of {path} has no column {', '.join(missing)}")
    schema = StructType([StructField(c, StringType()) for c in [*header, "_beyond_header"]])
    df = spark.read.options(**options).schema(schema).csv(path)
    too_long = F.raise_error(F.lit("a CSV record has more fields than the header"))
    ordered = [*columns, *[c for c in header if c not in columns]]
    return df.select(*[F.when(F.col("_beyond_header").isNull(), F.col(f"`{c}`")).otherwise(too_long).alias(c) for c in ordered], "_metadata")


def read_typed_csv(
    spark: SparkSession, path: str, schema: str | StructType, rename: dict[str, str] | None = None
) -> DataFrame:
    """Read a headed CSV with an explicit schema; empty text fields become null.

    `rename` maps column names of the file to the names wanted.
    """
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    df = _read_by_header(spark, path, [f.name for f in fields])
    df = df.select(*[F.when(F.col(f.name) != F.lit(""), F.col(f.name)).cast(f.dataType).alias(f.name) for f in fields])
    return df.withColumnsRenamed(rename) if rename else df


def read_raw_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    tokens: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Read a headed CSV with every field as text and missing-value tokens as null.

    `columns` must be in the header; further columns of the file follow them.
    """
    df = _read_by_header(spark, path, columns).drop("_metadata")
    return df.select(*[as_read(F.col(f"`{c}`"), tokens).alias(c) for c in df.columns])


def read_raw_csv_numbered(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    tokens: tuple[str, ...] = MISSING_TOKENS,
    start: int = 2,
    multi_line: bool = False,
) -> DataFrame:
    """Read headed CSV text files as `read_raw_csv` does, numbering each record by its
    position in its file: `row_number` = start + records before it in the same file,
    and `file_path` = the file it came from.

    Files are read in splits. Every record is tagged with its file, its split's
    start offset and a monotonically increasing id, which is consecutive within a
    split. The tagged scan is checkpointed so that counting and numbering see the
    same ids. Per-split counts (a small aggregate) give each split's running
    offset within its file. Blank lines are skipped, so numbers stay dense.
    With `multi_line`, quoted line breaks are kept and each file is one split.
    """
    shared_dir(spark)
    raw = _read_by_header(spark, path, columns, multi_line)
    kept = [c for c in raw.columns if c not in ("_metadata", "row_number", "file_path")]
    tagged = raw.select(
        *[F.col(f"`{c}`") for c in kept],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
    ).checkpoint()
    splits = tagged.groupBy("_file", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_split", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    numbered = tagged.join(offsets, ["_file", "_split"]).select(
        (F.lit(start) + F.col("_off") + F.col("_id") - F.col("_first")).alias("row_number"),
        F.col("_file").alias("file_path"),
        *[as_read(F.col(f"`{c}`"), tokens).alias(c) for c in kept],
    )
    return numbered
