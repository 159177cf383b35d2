"""Reconciliation checks.

Each check returns one row `(check_name, expected, actual, result)` with
`result` 'PASS' or 'FAIL'. Checks read stored tables only, never rule flags, so
they test the validator's outputs independently of the code that made them.
Every check is a single map-side-combined aggregate; none collects data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.operators.combine import one_row
from ledgerlint.operators.totals import exact_totals

CHECK_COLUMNS = ("check_name", "expected", "actual", "result")
CHECK_SCHEMA = "check_name STRING, expected DOUBLE, actual DOUBLE, result STRING"


def _verdict(name: str | Column, frame: DataFrame, expected: Column, actual: Column, passed: Column) -> DataFrame:
    return frame.select(
        (F.lit(name) if isinstance(name, str) else name).alias("check_name"),
        expected.cast("double").alias("expected"),
        actual.cast("double").alias("actual"),
        F.when(F.coalesce(passed, F.lit(False)), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("result"),
    )


def offender_check(name: str, offenders: DataFrame) -> DataFrame:
    """A check whose `actual` is a count of offenders and which passes at 0."""
    counted = offenders.agg(F.count(F.lit(1)).alias("n"))
    return _verdict(name, counted, F.lit(0), F.col("n"), F.col("n") == 0)


def row_checks(df: DataFrame, offends: Mapping[str, Column]) -> DataFrame:
    """A check for each name, counting the rows for which its condition is true. One pass over `df` serves them all."""
    counts = df.agg(*[F.count_if(F.coalesce(condition, F.lit(False))).alias(name) for name, condition in offends.items()])
    rows = counts.select(F.inline(F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(f"`{name}`").alias("n")) for name in offends])))
    return _verdict(F.col("check_name"), rows, F.lit(0), F.col("n"), F.col("n") == 0)


def check_counts(
    raw: DataFrame,
    clean: DataFrame,
    failed: DataFrame,
    key: str = "row_number",
    name: str = "record_count_reconciliation",
) -> DataFrame:
    """Raw rows = clean rows + distinct failed records."""
    sides = one_row(
        raw.agg(F.count(F.lit(1)).alias("e")),
        clean.agg(F.count(F.lit(1)).alias("c")),
        failed.agg(F.count_distinct(key).alias("f")),
    )
    actual = F.col("c") + F.col("f")
    return _verdict(name, sides, F.col("e"), actual, F.col("e") == actual)


def check_totals(
    raw: DataFrame,
    clean: DataFrame,
    failed: DataFrame,
    key: str = "row_number",
    tolerance: float = 0.01,
    name: str = "amount_total_reconciliation",
) -> DataFrame:
    """Raw total = clean total + failed total, each failed record counted once.

    Each input has its amounts in `amount`, as text or decimals; what isn't a
    number adds 0. The failed side is reduced to one amount per `key` first,
    because a record failing several rules appears several times in a violation
    log. Sums are exact and rounded half up to 2 places at the end. The check
    passes when the two sides differ by strictly less than `tolerance`; totals of
    more than 36 digits must be equal.
    """
    per_record = failed.groupBy(key).agg(F.any_value("amount").alias("amount"))
    sides = {"expected": [raw], "actual": [clean, per_record]}
    rows = [df.select(F.lit(side).alias("side"), F.col("amount").cast("string").alias("amount")) for side, frames in sides.items() for df in frames]
    totals = exact_totals(reduce(DataFrame.unionByName, rows), "amount", ["side"])
    both = totals.agg(*[F.coalesce(F.max(F.when(F.col("side") == side, F.col("total"))), F.lit("0.00")).alias(side) for side in sides])
    return _verdict(name, both, F.col("expected"), F.col("actual"), totals_agree(F.col("expected"), F.col("actual"), tolerance))


def totals_agree(expected: Column, actual: Column, tolerance: float = 0.01) -> Column:
    """Whether two exact totals, held as text, differ by strictly less than `tolerance`."""
    apart = F.try_subtract(expected.try_cast("decimal(38,2)"), actual.try_cast("decimal(38,2)"))
    return (expected == actual) | F.coalesce(F.abs(apart) < F.lit(tolerance), F.lit(False))


def check_summary(
    summary: DataFrame,
    failed: DataFrame,
    name: str = "failed_by_rule_matches_summary",
) -> DataFrame:
    """Summary rules whose count differs from the log's row count for that rule.

    A rule found only in the log is not counted, as a left join from the summary.
    """
    counts = failed.groupBy("rule_name").agg(F.count(F.lit(1)).alias("log_rows"))
    joined = summary.join(counts, "rule_name", "left")
    return row_checks(joined, {name: F.col("failed_count") != F.coalesce(F.col("log_rows"), F.lit(0))})


def check_unique(df: DataFrame, keys: Sequence[str], name: str = "no_duplicate_ids_in_clean") -> DataFrame:
    """Number of key values carried by more than one row; nulls form one group."""
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return offender_check(name, repeated)


def any_null(columns: Sequence[str]) -> Column:
    """A null in any of the columns."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def outside_domain(column: str, values: Sequence[str]) -> Column:
    """The value is present and not one of `values` (byte for byte)."""
    c = F.col(column)
    return c.isNotNull() & ~c.isin(list(values))


def check_not_null(df: DataFrame, columns: Sequence[str], name: str = "no_nulls_in_clean") -> DataFrame:
    """Rows with a null in any of `columns` (rows, not cells)."""
    return row_checks(df, {name: any_null(columns)})


def check_positive(df: DataFrame, value: Column, name: str = "no_non_positive_amounts_in_clean") -> DataFrame:
    """Rows whose value is at most 0; a null value is ignored."""
    return row_checks(df, {name: value <= F.lit(0)})


def check_not_after(df: DataFrame, value: Column, as_of: dt.date, name: str = "no_future_dates_in_clean") -> DataFrame:
    """Rows whose date is strictly after `as_of`; a null date is ignored."""
    return row_checks(df, {name: value > F.lit(as_of)})


def check_domain(
    df: DataFrame, column: str, values: Sequence[str], name: str = "only_valid_statuses_in_clean"
) -> DataFrame:
    """Rows whose value is present and not one of `values` (byte for byte)."""
    return row_checks(df, {name: outside_domain(column, values)})


def check_clean_rows(df: DataFrame, columns: Sequence[str], amount: Column, date: Column, as_of: dt.date, status: str, statuses: Sequence[str]) -> DataFrame:
    """The four checks that look at one row at a time, in one pass: nulls, amounts, dates and statuses."""
    return row_checks(df, clean_row_offences(columns, amount, date, as_of, status, statuses))


def clean_row_offences(columns: Sequence[str], amount: Column, date: Column, as_of: dt.date, status: str, statuses: Sequence[str]) -> dict[str, Column]:
    """Names of the checks that look at one row at a time, each with its condition for an offending row."""
    return {
        "no_nulls_in_clean": any_null(columns),
        "no_non_positive_amounts_in_clean": amount <= F.lit(0),
        "no_future_dates_in_clean": date > F.lit(as_of),
        "only_valid_statuses_in_clean": outside_domain(status, statuses),
    }


def check_references(
    child: DataFrame, parent: DataFrame, key: str, name: str = "failed_rows_exist_in_raw"
) -> DataFrame:
    """Child rows whose key matches no parent row; a null key counts."""
    parent_keys = parent.select(key).where(F.col(key).isNotNull()).distinct()
    return offender_check(name, child.select(key).join(parent_keys, key, "left_anti"))


def run_checks(spark: SparkSession, checks: Sequence[DataFrame]) -> DataFrame:
    """All checks as one frame. Nothing stops at a failing check: every row comes back."""
    frames = []
    for frame in checks:
        frames.append(
            frame.select(
                F.col("check_name").cast("string"),
                F.col("expected").cast("double"),
                F.col("actual").cast("double"),
                F.col("result").cast("string"),
            )
        )
    if not frames:
        return spark.createDataFrame([], CHECK_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b), frames)


def all_passed(results: DataFrame) -> bool:
    """True when every check says 'PASS', and not null or anything else (one tiny aggregate is collected)."""
    row = results.agg(F.coalesce(F.bool_and(F.col("result").eqNullSafe("PASS")), F.lit(True)).alias("ok")).first()
    return bool(row["ok"])


class ChecksFailed(RuntimeError):
    """Raised by jobs whose reconciliation found a failing check."""
