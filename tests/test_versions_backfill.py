"""Versions of quality tables, one for each batch. All records are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlint.operators.batch_checks import failing_checks
from ledgerlint.plans import backfill_jobs as B
from ledgerlint.sources import versions
from ledgerlint.sources.storage import new_work_dir

from .helpers import make_feed

D1, D2, D3 = (dt.date(2026, 5, day) for day in (1, 2, 3))


@pytest.fixture(scope="module")
def records(spark):
    first = make_feed(spark, {}, {"order_id": "ORD0000000002"}, {"amount": "-1"}, day=D1)
    second = make_feed(spark, {}, {}, first_row=10, day=D2)
    return first.unionByName(second).unionByName(make_feed(spark, {"order_id": None}, first_row=20, day=D3))


RUNS = {D1: (3, 2, 1, 66.7, True), D2: (2, 1, 1, 50.0, True), D3: (1, 1, 0, 100.0, False)}


def runs(df):
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def test_stopped_backfill_goes_on_with_unfinished_batches(spark, records, monkeypatch):
    root = new_work_dir(spark, "versions")
    with monkeypatch.context() as patched:
        real = versions.publish
        def stop_at_second(session, entries, *args):
            if versions.published(spark, root) is not None:
                raise InterruptedError
            real(session, entries, *args)
        patched.setattr(versions, "publish", stop_at_second)
        with pytest.raises(InterruptedError):
            B.backfill(spark, records, root, together=1)
    assert runs(B.run_history(spark, root)) == {D1: RUNS[D1]}
    assert versions.read_version(spark, root, B.SCHEMAS)["orders_raw"].count() == 3
    assert runs(B.backfill(spark, records, root, together=1)) == RUNS
    assert runs(B.backfill(spark, records, new_work_dir(spark, "versions"))) == RUNS


def test_validating_again_replaces_one_version(spark, records):
    root = new_work_dir(spark, "versions")
    with pytest.raises(LookupError):
        versions.read_version(spark, root, B.SCHEMAS)
    B.backfill(spark, records, root)
    newest = versions.read_version(spark, root, B.SCHEMAS)
    assert newest["failed_records"].count() == 0 and newest["validation_summary"].count() == 10
    B.validate_batches(spark, records.withColumn("amount", F.lit("1")), root, [D1])
    assert runs(B.run_history(spark, root)) == RUNS
    older = versions.read_version(spark, root, B.SCHEMAS, D1)
    assert [r.rule_id for r in older["failed_records"].collect()] == ["R05"]
    assert {r.amount for r in older["orders_clean"].collect()} == {"1"}
    assert {name: df.columns for name, df in older.items()}["orders_raw"] == records.columns


def test_every_check_can_fail_for_one_batch(spark, records):
    root = new_work_dir(spark, "versions")
    B.backfill(spark, records, root)
    raw, clean, failed, summary = versions.read_version(spark, root, B.SCHEMAS, D1).values()
    offences = {"no_odd_notes": F.col("note").isNull()}
    found = lambda *tables: {r.check_name: (r.batch_date, r.expected, r.actual) for r in failing_checks(*tables, offences).collect()}
    assert found(raw, clean, failed, summary) == {"no_odd_notes": (D1, 0, 2)}
    assert found(raw, clean.unionByName(clean), failed.withColumn("row_number", F.lit(99)), summary.withColumn("failed_count", F.lit(1))) == {
        "no_odd_notes": (D1, 0, 4),
        "record_count_reconciliation": (D1, 3, 5),
        "amount_total_reconciliation": (D1, 145.4, 291.8),
        "failed_by_rule_matches_summary": (D1, 0, 8),
        "no_duplicate_ids_in_clean": (D1, 0, 2),
        "failed_rows_exist_in_raw": (D1, 0, 2),
    }


def test_records_are_read_once_for_repeated_ids_and_once_for_the_rules(spark, records):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    root = new_work_dir(spark, "versions")
    B.validate_batches(spark, records.mapInArrow(counted, records.schema), root, [D1, D2, D3])
    assert runs(B.run_history(spark, root)) == RUNS
    assert seen.value == 2 * records.count()
