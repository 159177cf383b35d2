"""Repairing a store and keeping the history of merged orders. All records are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlint.plans import history_jobs, repair_jobs
from ledgerlint.plans.check_queries import order_store
from ledgerlint.plans.feed_queries import VALID_ORDER_COLUMNS, feed, valid_orders
from ledgerlint.plans.jobs import CLEAN_ORDER_COLUMNS, merge_clean_batches
from ledgerlint.sources.storage import new_work_dir, read_table

from .helpers import make_feed

NOW = dt.datetime(2026, 9, 3, tzinfo=dt.timezone.utc)
D1, D2, D3 = (dt.date(2026, 5, day) for day in (1, 2, 3))


def test_repaired_store_needs_no_repair(spark, small_tables):
    valid, store = valid_orders(spark, small_tables), order_store(spark, small_tables)
    first = repair_jobs.repair_store(spark, valid, store, new_work_dir(spark, "repair"), NOW)
    changes, repaired = read_table(spark, first["changes"]), read_table(spark, first["order_store"])
    assert {r.action for r in changes.select("action").distinct().collect()} == {"INSERT", "REPLACE", "DELETE"}
    assert repaired.schema.simpleString() == store.schema.simpleString()
    again = repair_jobs.repair_store(spark, valid, repaired, new_work_dir(spark, "repair"), NOW)
    assert read_table(spark, again["changes"]).count() == 0
    untouched = store.join(changes.select("order_id"), "order_id", "left_anti").select(store.columns)
    assert untouched.exceptAll(repaired).count() == 0
    assert repaired.where(F.col("loaded_at") == F.lit(NOW)).count() == changes.where("action != 'DELETE'").count()


def test_amounts_are_rounded_once_and_must_fit(spark):
    amounts = ["0.005", "0.0049999999999", "1e9", " 9999999999.994 ", "9999999999.995", "1e30", "1250e-2"]
    rows = make_feed(spark, *[{"order_id": f"ORD{n:010d}", "amount": a} for n, a in enumerate(amounts)]).select(*VALID_ORDER_COLUMNS)
    store = spark.createDataFrame([], "order_id string, customer_id string, order_date date, amount decimal(12,2), status string, batch_date date, loaded_at timestamp")
    paths = repair_jobs.repair_store(spark, rows, store, new_work_dir(spark, "repair"), NOW)
    got = {int(r.order_id[3:]): str(r.amount) for r in read_table(spark, paths["order_store"]).collect()}
    assert got == {0: "0.01", 1: "0.00", 2: "1000000000.00", 3: "9999999999.99", 6: "12.50"}
    assert {r.amount_text for r in read_table(spark, paths["quarantine"]).collect()} == {"9999999999.995", "1e30"}


@pytest.fixture(scope="module")
def batches(spark):
    day = lambda batch, number, **fields: make_feed(spark, {"order_id": f"ORD{number:010d}", **fields}, first_row=10 * batch.day + number, day=batch)
    return (
        day(D1, 1, amount="1").unionByName(day(D1, 2)).unionByName(day(D2, 1, amount="-3")).unionByName(day(D2, 2))
        .unionByName(day(D3, 1, amount="5")).unionByName(day(D3, 3)).unionByName(make_feed(spark, {"order_id": None}, first_row=99, day=D3))
    )


def test_versions_follow_each_other(spark, batches):
    history = new_work_dir(spark, "history")
    for day in (D3, D1, D2, D1):  # in any order, and one of them again
        history_jobs.add_versions(spark, batches, history, [day])
    rows = {(int(r.order_id[3:]), r.valid_from, r.valid_to, r.row_number) for r in history_jobs.read_history(spark, history).collect()}
    assert rows == {(1, D1, D3, 11), (1, D3, None, 31), (2, D1, D2, 12), (2, D2, None, 22), (3, D3, None, 33)}
    assert {int(r.order_id[3:]): r.row_number for r in history_jobs.orders_as_of(spark, history, D2).collect()} == {1: 11, 2: 22}
    history_jobs.add_versions(spark, batches, history)
    assert history_jobs.read_history(spark, history).count() == 5


def test_history_equals_merging_batch_by_batch(spark, small_tables):
    records = feed(spark, small_tables)
    days = sorted(r.batch_date for r in records.select("batch_date").distinct().collect())
    history, target = new_work_dir(spark, "history"), new_work_dir(spark, "merged")
    history_jobs.add_versions(spark, records, history)
    middle = days[len(days) // 2]
    merged = merge_clean_batches(spark, records.where(F.col("batch_date") <= F.lit(middle)), target)
    then = history_jobs.orders_as_of(spark, history, middle).withColumnRenamed("valid_from", "batch_date").select(*CLEAN_ORDER_COLUMNS)
    assert then.exceptAll(merged).count() == merged.exceptAll(then).count() == 0
    with pytest.raises(history_jobs.HistoryError):
        history_jobs.assert_last_versions(spark, history, merged)
