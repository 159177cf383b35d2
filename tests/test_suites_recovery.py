"""Comparing and proposing rule suites, and recovering failed orders. All records are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlint.operators import validation as V
from ledgerlint.operators.suites import compare_suites, propose_rules, proposed_suite
from ledgerlint.plans.feed_queries import feed, valid_orders
from ledgerlint.plans.presets import FEED_TEXT_FIELDS, order_rules
from ledgerlint.plans.recovery_jobs import recover_orders
from ledgerlint.plans.suite_queries import planned_rules
from ledgerlint.sources.storage import new_work_dir, read_table

from .helpers import make_feed


def test_swapped_suites_swap_the_lists(spark):
    later = make_feed(spark, {}, {"order_id": "ORD0000000002", "amount": "5000.01"}, {"amount": "6e3"}, first_row=9, day=dt.date(2026, 5, 8))
    records = make_feed(spark).unionByName(later)
    assert compare_suites(records, order_rules(), order_rules()).count() == 0
    swap = {"NOW_VALID": "NOW_FAILED", "NOW_FAILED": "NOW_VALID", "OTHER_RULES": "OTHER_RULES"}
    ahead = {(r.row_number, *r.old_rules, "|", *r.new_rules, r.change) for r in compare_suites(records, order_rules(), planned_rules()).collect()}
    back = {(r.row_number, *r.new_rules, "|", *r.old_rules, swap[r.change]) for r in compare_suites(records, planned_rules(), order_rules()).collect()}
    assert ahead == back and {row[-1] for row in ahead} == set(swap)


def test_empty_suite_fails_nothing(spark):
    rows = make_feed(spark, {"order_id": "ORD1"}, {"order_id": "ORD0000000001"})
    assert [(r.row_number, r.old_rules, r.new_rules, r.change) for r in compare_suites(rows, order_rules(), []).collect()] == [(2, ["R04"], [], "NOW_VALID")]


def test_proposed_rules_fail_as_many_records_as_announced(spark, small_tables):
    records = feed(spark, small_tables)
    proposals = propose_rules(records, FEED_TEXT_FIELDS).collect()
    suite = proposed_suite(proposals)
    counts = {r.rule_name: r.failed_count for r in V.rule_summary(V.flag_rows(records, suite), suite).collect()}
    assert counts == {f"{p.column_name}_{p.rule}".upper(): p.failed_count for p in proposals}
    assert {p.rule for p in proposals} == {"NOT_NULL", "UNIQUE", "FORMAT", "ONE_OF", "VALID_DATE", "POSITIVE"}


def test_nothing_is_proposed_without_values(spark):
    rows = make_feed(spark)
    assert propose_rules(rows.limit(0), FEED_TEXT_FIELDS).count() == 0
    assert propose_rules(rows, ["note"]).count() == 0
    tied = make_feed(spark, {"status": "b1"}, {"status": "B1"})
    assert [r.detail for r in propose_rules(tied, ["status"], most_failed=0.5).where("rule = 'FORMAT'").collect()] == [["A9"]]


def test_each_lost_order_returns_once(spark):
    number = "ORD00000000{:02d}".format
    rows = make_feed(
        spark,
        {"order_id": number(1)},
        {"order_id": f" {number(1).lower()}\n"},  # valid already
        {"order_id": number(2), "amount": "-1"},  # claims the ID, but stays failed
        {"order_id": number(2), "status": "\tSHIPPED"},
        {"order_id": number(2).lower()},  # released by the record before
        {"order_id": None, "status": "pending "},
        {"order_id": None, "status": "pending "},
        {"order_id": " "},  # stays a value that is no ID
        {"order_id": number(3), "status": "ſhipped"},  # a long s is no ASCII letter
    )
    paths = recover_orders(spark, rows, new_work_dir(spark, "recovery"))
    back = {r.row_number: (r.order_id, r.status, r.failed_rules) for r in read_table(spark, paths["recovered"]).collect()}
    assert back == {5: (number(2), "Shipped", ["R05", "R10"]), 7: (None, "Pending", ["R10"]), 8: (None, "Pending", ["R10"])}
    assert {r.row_number for r in read_table(spark, paths["orders_clean"]).collect()} == {2, 5, 7, 8}
    assert {r.row_number: r.order_id for r in read_table(spark, paths["quarantine"]).collect()}[9] == " "


def test_clean_orders_hold_no_id_twice(spark, small_tables):
    paths = recover_orders(spark, feed(spark, small_tables), new_work_dir(spark, "recovery"))
    clean, quarantine = read_table(spark, paths["orders_clean"]), read_table(spark, paths["quarantine"])
    assert clean.where("order_id is not null").groupBy("order_id").count().where(F.col("count") > 1).count() == 0
    assert clean.count() > valid_orders(spark, small_tables).count()
    assert clean.count() + quarantine.count() == feed(spark, small_tables).count()
