"""Checks that users write in SQL: a text of queries, each of which gives one row.

A row is read by position: the check's name, the expected and the actual figure,
and the result, 'PASS' or anything else.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.operators.checks import CHECK_COLUMNS, run_checks

# What may hold a semicolon without ending a query: quoted text, quoted names and comments.
_PARTS = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/|;""", re.DOTALL)
_COMMENTS = re.compile(r"--[^\n]*|/\*.*?\*/", re.DOTALL)


def split_queries(text: str) -> list[str]:
    """The queries of a text, which are separated by semicolons. Parts with nothing but comments are left out."""
    ends = [part.start() for part in _PARTS.finditer(text) if part.group() == ";"]
    parts = [text[start:end].strip() for start, end in zip([0, *[e + 1 for e in ends]], [*ends, len(text)], strict=True)]
    return [part for part in parts if _COMMENTS.sub("", part).strip()]


def _one_row(frame: DataFrame, number: int) -> DataFrame:
    """The query's row in check form. A query with no row or several fails; it has the first name that it gives, or its number."""
    named = frame.toDF(*CHECK_COLUMNS)
    row = F.struct(*[F.col(c) for c in CHECK_COLUMNS])
    only = named.agg(F.count("*").alias("n"), F.first(row).alias("row"))
    return only.select(
        F.coalesce(F.col("row.check_name").cast("string"), F.lit(f"query {number}")).alias("check_name"),
        F.when(F.col("n") == 1, F.col("row.expected").cast("double")).alias("expected"),
        F.when(F.col("n") == 1, F.col("row.actual").cast("double")).alias("actual"),
        F.when(F.col("n") == 1, F.col("row.result").cast("string")).otherwise("FAIL").alias("result"),
    )


def run_sql_checks(spark: SparkSession, text: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per query of `text`, failed or not. The queries can read `tables` by name.

    The names are those of temporary views, and only while this function runs.
    Views that the session had under the same names are put back.
    """
    queries = split_queries(text)
    before = {view.name: spark.table(view.name) for view in spark.catalog.listTables() if view.isTemporary and view.name in tables}
    try:
        for name, table in tables.items():
            table.createOrReplaceTempView(name)
        checks = []
        for number, query in enumerate(queries, 1):
            frame = spark.sql(query)
            if len(frame.columns) != len(CHECK_COLUMNS):
                raise ValueError(f"query {number} gives {len(frame.columns)} columns instead of {', '.join(CHECK_COLUMNS)}: {query[:200]}")
            checks.append(_one_row(frame, number))
        return run_checks(spark, checks)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, table in before.items():
            table.createOrReplaceTempView(name)
