"""Properties of validation on random feeds, against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlint.functions.tokens import MISSING_TOKENS
from ledgerlint.operators import validation as V
from ledgerlint.plans.feed_queries import VALID_ORDER_COLUMNS
from ledgerlint.plans.presets import ORDER_FIELDS, order_rules
from ledgerlint.sources.feed import FEED_SCHEMA, apply_missing_tokens

# Field values for made-up records: well-formed ones, tokens and deliberately damaged text.
IDS = ["ORD0000000001", "ORD0000000002", "ORD0000000003", "ORD-XYZ", "ord0000000001", "ORD0000000001\n", "NA", "", None]
CUSTOMERS = ["CUST00000001", " ", "null", None, "CUST00000007"]
DATES = ["2026-03-01", "2026-3-1", "2026-09-01", "2026-09-02", "9999-12-31", "2026-02-30", "not_a_date", "NaN", None]
AMOUNTS = ["100.50", "0", "-0.01", "1250e-2", " 12.50", "abc", "inf", "1,000.00", "0x1p3", "None", "1e999", None]
STATUSES = ["Shipped", "Pending", "shipped", "Cancelled\t", "???", "NULL", None]

ID_OK = re.compile(r"ORD[0-9]{10}")
NUMBER = re.compile(r"[ \t\n\x0b\x0c\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0b\x0c\r]*")
DATE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def as_read(value):
    return None if value in MISSING_TOKENS else value


def parse_number(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    value = float(text.strip(" \t\n\x0b\x0c\r"))
    return value if math.isfinite(value) else None


def parse_date(text):
    match = DATE.fullmatch(text) if text is not None else None
    if not match:
        return None
    try:
        return dt.date(*map(int, match.groups()))
    except ValueError:
        return None


def expected_flags(rows):
    """Rule flags per row number, computed one record at a time in plain Python."""
    firsts = {}
    for rn, oid, *_ in sorted(rows):
        if oid is not None and ID_OK.fullmatch(oid):
            firsts.setdefault(oid, rn)
    out = {}
    for rn, oid, cust, date, amount, status in rows:
        d, x = parse_date(date), parse_number(amount)
        ok_id = oid is not None and ID_OK.fullmatch(oid) is not None
        out[rn] = (
            date is None,
            cust is None,
            amount is None,
            oid is not None and not ok_id,
            ok_id and rn > firsts[oid],
            date is not None and d is None,
            d is not None and d > dt.date(2026, 9, 1),
            x is not None and x <= 0,
            amount is not None and x is None,
            status not in ("Pending", "Shipped", "Delivered", "Cancelled"),
        )
    return out


records = st.lists(
    st.tuples(
        st.sampled_from(IDS), st.sampled_from(CUSTOMERS), st.sampled_from(DATES), st.sampled_from(AMOUNTS), st.sampled_from(STATUSES)
    ),
    min_size=0,
    max_size=25,
)


def build(spark, rows, order):
    data = [
        (order[i], dt.date(2026, 5, 7), "raw/orders/date=2026-05-07/f.csv", *fields, None) for i, fields in enumerate(rows)
    ]
    return apply_missing_tokens(spark.createDataFrame(data, FEED_SCHEMA))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records, shuffle=st.randoms(use_true_random=False), parts=st.integers(min_value=1, max_value=5))
def test_flags_match_plain_python_and_counts_are_conserved(spark, rows, shuffle, parts):
    order = list(range(2, len(rows) + 2))
    shuffle.shuffle(order)
    feed = build(spark, rows, order).repartition(parts)
    rules = order_rules()
    flagged = V.flag_rows(feed, rules).collect()
    got = {r["row_number"]: tuple(r[rule.flag_column] for rule in rules) for r in flagged}
    read_rows = [(order[i], *(as_read(v) for v in fields)) for i, fields in enumerate(rows)]
    assert got == expected_flags(read_rows)

    result = V.validate(feed, rules, ORDER_FIELDS, VALID_ORDER_COLUMNS, persist=False)
    counts = V.assert_conserved(feed, result.valid, result.log)
    assert counts["total_records"] == len(rows)
    assert sum(r["failed_count"] for r in result.summary.collect()) == result.log.count()

    # Valid rows, numbered again, fail nothing.
    again = result.valid.withColumn("row_number", F.monotonically_increasing_id())
    assert V.flag_rows(again, rules).where(V.any_failed(rules)).count() == 0
