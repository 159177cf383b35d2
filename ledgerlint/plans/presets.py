"""The orders preset: the ten order rules and the constants they share.

The rule IDs, names, dimensions, cutoff and allowed statuses below are the
suite's published definition; reports and downstream checks key on them.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache

from ledgerlint.operators.rules import (
    Rule,
    keep_first_unique,
    matches,
    not_after,
    not_null,
    numeric,
    one_of,
    positive,
    valid_date,
)

# Orders dated strictly after this day are future-dated.
AS_OF_DATE = dt.date(2026, 9, 1)

# The four allowed order statuses, compared byte for byte.
VALID_STATUSES = ("Pending", "Shipped", "Delivered", "Cancelled")

# Digits after the 'ORD' prefix of a well-formed order ID.
ORDER_ID_DIGITS = 10

# The five order fields carried into the violation log.
ORDER_FIELDS = ("order_id", "customer_id", "order_date", "amount", "status")

# Every text field of a feed record.
FEED_TEXT_FIELDS = ("order_id", "customer_id", "order_date", "amount", "status", "note")


def order_id_pattern(digits: int = ORDER_ID_DIGITS) -> str:
    """'ORD' followed by exactly `digits` ASCII digits."""
    return "ORD[0-9]{%d}" % digits


@lru_cache(maxsize=16)
def _order_rules(as_of: dt.date, id_digits: int, statuses: tuple[str, ...]) -> tuple[Rule, ...]:
    return tuple(_build_order_rules(as_of, id_digits, statuses))


def order_rules(
    as_of: dt.date = AS_OF_DATE,
    id_digits: int = ORDER_ID_DIGITS,
    statuses: tuple[str, ...] = VALID_STATUSES,
) -> list[Rule]:
    """The ten order rules R01-R10, in suite order (built once per set of parameters)."""
    return list(_order_rules(as_of, id_digits, tuple(statuses)))


def _build_order_rules(as_of: dt.date, id_digits: int, statuses: tuple[str, ...]) -> list[Rule]:
    pattern = order_id_pattern(id_digits)
    return [
        not_null("R01", "NULL_ORDER_DATE", "Completeness", "order_date"),
        not_null("R02", "NULL_CUSTOMER_ID", "Completeness", "customer_id"),
        not_null("R03", "NULL_AMOUNT", "Completeness", "amount"),
        matches("R04", "INVALID_ORDER_ID", "Validity", "order_id", pattern),
        keep_first_unique("R05", "DUPLICATE_ORDER_ID", "Uniqueness", "order_id", pattern),
        valid_date("R06", "INVALID_DATE", "Validity", "order_date"),
        not_after("R07", "FUTURE_DATE", "Validity", "order_date", as_of),
        positive("R08", "NEGATIVE_AMOUNT", "Accuracy", "amount"),
        numeric("R09", "AMOUNT_NOT_NUMERIC", "Consistency", "amount"),
        one_of("R10", "INVALID_STATUS", "Validity", "status", statuses),
    ]


def rule_by_id(rule_id: str, rules: list[Rule] | None = None) -> Rule:
    for rule in rules or order_rules():
        if rule.rule_id == rule_id:
            return rule
    raise KeyError(rule_id)
