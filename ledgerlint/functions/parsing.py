"""Strict text parsers for dates and numbers, built on Spark's try_ functions.

Spark's own casts are lenient in ways that would misfile rows: `try_cast` to
double accepts 'inf', '1d' and '0x1p3', and one to date accepts a year alone or
text after the day. Each parser therefore checks the shape of the whole text
with an anchored pattern first and only then converts, so a value either parses
exactly or becomes null. Nothing here raises, whatever the session's ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"

# A year-month-day date: four ASCII digits, a one- or two-digit month and day.
DATE_SHAPE = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"

# A plain decimal number with optional sign, exponent and surrounding ASCII space.
NUMBER_SHAPE = r"[ \t\n\x0B\f\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0B\f\r]*"


def full_match(col: Column, pattern: str) -> Column:
    """True when the whole text matches `pattern`; false (never null) otherwise.

    The pattern is anchored with \\A and \\z, so a trailing newline cannot slip
    through as it would with `$`.
    """
    return F.coalesce(col.rlike(r"\A(?:" + pattern + r")\z"), F.lit(False))


def is_date_text(col: Column) -> Column:
    return full_match(col, DATE_SHAPE)


def as_date(col: Column) -> Column:
    """The text as a DATE when it is a real year-month-day date, else null."""
    return F.when(is_date_text(col), col.try_cast("date"))


def is_number_text(col: Column) -> Column:
    return full_match(col, NUMBER_SHAPE)


def as_number(col: Column) -> Column:
    """The text as a finite DOUBLE when it is a plain decimal number, else null."""
    value = col.try_cast("double")
    # NaN compares above every number in Spark, so this also drops NaN.
    return F.when(is_number_text(col), F.when(F.abs(value) < F.lit(float("inf")), value))
