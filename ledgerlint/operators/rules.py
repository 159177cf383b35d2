"""Declarative row-level rules.

A rule names a way a record can fail and a boolean expression that is true for
failing records. Most rules look at one record at a time (`RowRule`). A
keep-first uniqueness rule (`KeepFirstRule`) compares records with each other:
it fails every record whose key was already carried by a record that comes
earlier in a given order. The builders below bind the common shapes; any
boolean Column or SQL expression string can be turned into a rule as well.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlint.functions.parsing import as_date, as_number, full_match


@dataclass(frozen=True, eq=False)
class Rule:
    """Metadata shared by all rules."""

    rule_id: str
    rule_name: str
    dimension: str

    @property
    def flag_column(self) -> str:
        """Name of the boolean column that holds this rule's verdict."""
        return f"{self.rule_id}_{self.rule_name}".lower()


@dataclass(frozen=True, eq=False)
class RowRule(Rule):
    """A rule decided by one record alone; `fails` is true for a failing record."""

    fails: Column


@dataclass(frozen=True, eq=False)
class KeepFirstRule(Rule):
    """Fails a record whose key an earlier record already carries.

    Only records where `eligible` holds take part; the first of them (smallest
    `order_by`) passes even when it fails other rules, and every later copy fails.
    With `scope`, only records equal in those columns are compared.
    """

    key: str
    order_by: str
    eligible: Column
    scope: tuple[str, ...] = ()


def within(rule: Rule, *scope: str) -> Rule:
    """The same rule with keep-first comparisons confined to records equal in `scope`."""
    if isinstance(rule, KeepFirstRule):
        return replace(rule, scope=tuple(scope))
    return rule


def rule_from_sql(rule_id: str, rule_name: str, dimension: str, sql: str) -> RowRule:
    """A row rule from a SQL boolean expression that is true for failing rows."""
    return RowRule(rule_id, rule_name, dimension, F.expr(sql))


def not_null(rule_id: str, rule_name: str, dimension: str, column: str) -> RowRule:
    """Fails when the field is missing."""
    return RowRule(rule_id, rule_name, dimension, F.col(column).isNull())


def matches(rule_id: str, rule_name: str, dimension: str, column: str, pattern: str) -> RowRule:
    """Fails when the field is present and its whole text does not match `pattern`."""
    c = F.col(column)
    return RowRule(rule_id, rule_name, dimension, c.isNotNull() & ~full_match(c, pattern))


def keep_first_unique(
    rule_id: str,
    rule_name: str,
    dimension: str,
    column: str,
    eligible_pattern: str | None = None,
    order_by: str = "row_number",
) -> KeepFirstRule:
    """Fails later copies of a key; with a pattern, only well-formed keys count."""
    c = F.col(column)
    eligible = full_match(c, eligible_pattern) if eligible_pattern else c.isNotNull()
    return KeepFirstRule(rule_id, rule_name, dimension, column, order_by, eligible)


def valid_date(rule_id: str, rule_name: str, dimension: str, column: str) -> RowRule:
    """Fails when the field is present and is not a real year-month-day date."""
    c = F.col(column)
    return RowRule(rule_id, rule_name, dimension, c.isNotNull() & as_date(c).isNull())


def not_after(rule_id: str, rule_name: str, dimension: str, column: str, as_of: dt.date) -> RowRule:
    """Fails when the parsed date is strictly after a fixed cutoff date."""
    return RowRule(rule_id, rule_name, dimension, as_date(F.col(column)) > F.lit(as_of))


def positive(rule_id: str, rule_name: str, dimension: str, column: str) -> RowRule:
    """Fails when the field is a number that is zero or less."""
    return RowRule(rule_id, rule_name, dimension, as_number(F.col(column)) <= F.lit(0.0))


def numeric(rule_id: str, rule_name: str, dimension: str, column: str) -> RowRule:
    """Fails when the field is present and is not a plain finite number."""
    c = F.col(column)
    return RowRule(rule_id, rule_name, dimension, c.isNotNull() & as_number(c).isNull())


def one_of(rule_id: str, rule_name: str, dimension: str, column: str, values: Sequence[str]) -> RowRule:
    """Fails when the field is missing or not exactly one of `values`."""
    c = F.col(column)
    return RowRule(rule_id, rule_name, dimension, c.isNull() | ~c.isin(list(values)))


def not_above(rule_id: str, rule_name: str, dimension: str, column: str, limit: float) -> RowRule:
    """Fails when the field is a number greater than `limit`."""
    return RowRule(rule_id, rule_name, dimension, as_number(F.col(column)) > F.lit(float(limit)))
