"""Every check passes on consistent outputs and fails on the input tampered for it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlint.functions import as_date, as_number
from ledgerlint.operators import checks as C
from ledgerlint.operators import validation as V
from ledgerlint.plans.feed_queries import VALID_ORDER_COLUMNS
from ledgerlint.plans.presets import AS_OF_DATE, ORDER_FIELDS, VALID_STATUSES, order_rules

from .helpers import make_feed


@pytest.fixture(scope="module")
def outputs(spark):
    # Made-up records: two clean, four damaged on purpose.
    raw = make_feed(
        spark,
        {"order_id": "ORD0000000001"},
        {"order_id": "ORD0000000002", "amount": "250.25"},
        {"order_id": "ORD0000000003", "amount": "-5"},
        {"order_id": "ORD0000000004", "customer_id": None, "amount": "-9"},
        {"order_id": "ORD0000000005", "status": "???"},
        {"order_id": "ORD0000000006", "amount": "abc"},
    ).cache()
    result = V.validate(raw, order_rules(), ORDER_FIELDS, VALID_ORDER_COLUMNS, persist=False)
    return raw, result.valid.cache(), result.log.cache(), result.summary.cache()


def verdict(df):
    row = df.first()
    return row["result"], row["expected"], row["actual"]


def test_counts(outputs):
    raw, clean, failed, _ = outputs
    assert verdict(C.check_counts(raw, clean, failed)) == ("PASS", 6.0, 6.0)
    assert verdict(C.check_counts(raw, clean.limit(1), failed)) == ("FAIL", 6.0, 5.0)


def test_totals_count_each_failed_record_once(outputs):
    raw, clean, failed, _ = outputs
    assert verdict(C.check_totals(raw, clean, failed))[0] == "PASS"
    nudged = clean.withColumn("amount", F.when(F.col("order_id") == "ORD0000000001", "100.51").otherwise(F.col("amount")))
    assert verdict(C.check_totals(raw, nudged, failed))[0] == "FAIL"


def test_totals_of_huge_and_tiny_amounts(outputs):
    raw, clean, failed, _ = outputs
    huge = clean.withColumn("amount", F.when(F.col("order_id") == "ORD0000000001", "1e40").otherwise(F.lit("0.01")))
    assert verdict(C.check_totals(huge, huge, failed.limit(0))) == ("PASS", 1e40, 1e40)
    assert verdict(C.check_totals(huge, huge.where("amount = '1e40'"), failed.limit(0)))[0] == "FAIL"


def test_totals_pass_on_empty_input(outputs):
    raw, clean, failed, _ = outputs
    assert verdict(C.check_totals(raw.limit(0), clean.limit(0), failed.limit(0))) == (
        "PASS",
        0.0,
        0.0,
    )


def test_summary(outputs):
    _, _, failed, summary = outputs
    assert verdict(C.check_summary(summary, failed))[0] == "PASS"
    bumped = summary.withColumn("failed_count", F.when(F.col("rule_id") == "R08", F.col("failed_count") + 1).otherwise(F.col("failed_count")))
    assert verdict(C.check_summary(bumped, failed)) == ("FAIL", 0.0, 1.0)


def test_unique_counts_keys_not_rows(outputs):
    _, clean, _, _ = outputs
    assert verdict(C.check_unique(clean, ["order_id"]))[0] == "PASS"
    tripled = clean.unionByName(clean.limit(1)).unionByName(clean.limit(1))
    assert verdict(C.check_unique(tripled, ["order_id"])) == ("FAIL", 0.0, 1.0)


def test_not_null_counts_rows_not_cells(outputs):
    _, clean, _, _ = outputs
    assert verdict(C.check_not_null(clean, ORDER_FIELDS))[0] == "PASS"
    holes = clean.withColumn("amount", F.when(F.col("order_id") == "ORD0000000001", None).otherwise(F.col("amount")))
    holes = holes.withColumn("status", F.when(F.col("order_id") == "ORD0000000001", None).otherwise(F.col("status")))
    assert verdict(C.check_not_null(holes, ORDER_FIELDS)) == ("FAIL", 0.0, 1.0)


def test_positive(outputs):
    _, clean, _, _ = outputs
    value = F.coalesce(as_number(F.col("amount")), F.lit(0.0))
    assert verdict(C.check_positive(clean, value))[0] == "PASS"
    zero = clean.withColumn("amount", F.when(F.col("order_id") == "ORD0000000001", "0").otherwise(F.col("amount")))
    assert verdict(C.check_positive(zero, value)) == ("FAIL", 0.0, 1.0)


def test_not_after(outputs):
    _, clean, _, _ = outputs
    parsed = as_date(F.col("order_date"))
    assert verdict(C.check_not_after(clean, parsed, AS_OF_DATE))[0] == "PASS"
    moved = clean.withColumn("order_date", F.when(F.col("order_id") == "ORD0000000001", "2026-09-02").otherwise(F.col("order_date")))
    assert verdict(C.check_not_after(moved, parsed, AS_OF_DATE)) == ("FAIL", 0.0, 1.0)
    assert verdict(C.check_not_after(moved, parsed, dt.date(2026, 9, 2)))[0] == "PASS"


def test_domain_ignores_null(outputs):
    _, clean, _, _ = outputs
    assert verdict(C.check_domain(clean, "status", VALID_STATUSES))[0] == "PASS"
    bad = clean.withColumn(
        "status",
        F.when(F.col("order_id") == "ORD0000000001", "???").when(F.col("order_id") == "ORD0000000002", None).otherwise(F.col("status")),
    )
    assert verdict(C.check_domain(bad, "status", VALID_STATUSES)) == ("FAIL", 0.0, 1.0)


def test_references_count_null_and_missing(spark, outputs):
    raw, _, failed, _ = outputs
    assert verdict(C.check_references(failed, raw, "row_number"))[0] == "PASS"
    stray = failed.limit(1).withColumn("row_number", F.lit(-1).cast("long"))
    assert verdict(C.check_references(failed.unionByName(stray), raw, "row_number")) == ("FAIL", 0.0, 1.0)


def test_run_checks_keeps_every_row(spark, outputs):
    raw, clean, failed, _ = outputs
    passing, failing = C.check_counts(raw, clean, failed), C.check_counts(raw, clean.limit(1), failed)
    assert C.run_checks(spark, [passing, failing]).count() == 2
    assert C.all_passed(C.run_checks(spark, [passing, failing])) is False
    assert C.all_passed(C.run_checks(spark, [passing])) is True
    assert C.all_passed(passing.withColumn("result", F.lit(None).cast("string"))) is False


def test_row_checks_of_a_table_share_one_pass(outputs):
    _, clean, _, _ = outputs
    checks = C.check_clean_rows(clean, ORDER_FIELDS, as_number(F.col("amount")), as_date(F.col("order_date")), AS_OF_DATE, "status", VALID_STATUSES)
    assert {r["result"] for r in checks.collect()} == {"PASS"} and checks.count() == 4
    bad = clean.withColumn("amount", F.lit("0")).withColumn("status", F.lit("???"))
    checks = C.check_clean_rows(bad, ORDER_FIELDS, as_number(F.col("amount")), as_date(F.col("order_date")), AS_OF_DATE, "status", VALID_STATUSES)
    assert {r["check_name"]: r["actual"] for r in checks.collect()} == {
        "no_nulls_in_clean": 0.0, "no_non_positive_amounts_in_clean": 2.0, "no_future_dates_in_clean": 0.0, "only_valid_statuses_in_clean": 2.0,
    }
