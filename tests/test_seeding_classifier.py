"""Planted defects: exact disjoint quotas, full recall, and a learned scorer."""

from __future__ import annotations
from pyspark.sql import functions as F

from ledgerlint.operators import scoring as S
from ledgerlint.operators import seeding as G
from ledgerlint.operators import validation as V
from ledgerlint.plans import seeding_queries as gq
from ledgerlint.plans.presets import ORDER_FIELDS, order_rules


def test_generated_orders_are_clean_and_repeatable(spark):
    orders = G.generate_orders(spark, 3000, seed=5)
    again = G.generate_orders(spark, 3000, seed=5).repartition(7)
    assert sorted(map(tuple, orders.collect())) == sorted(map(tuple, again.collect()))
    flagged = V.flag_rows(orders, order_rules())
    assert flagged.where(V.any_failed(order_rules())).count() == 0


def test_plan_is_exact_and_disjoint(spark):
    orders = G.generate_orders(spark, 5000, seed=1)
    quotas = {"A": 7, "B": 300, "C": 1}
    plan = G.plan_defects(orders, quotas, seed=3, donors=4)
    rows = plan.collect()
    counts = {}
    for r in rows:
        counts[r["defect_type"]] = counts.get(r["defect_type"], 0) + 1
    assert counts == {"A": 7, "B": 300, "C": 1, None: 4}
    assert len({r["row_number"] for r in rows}) == len(rows)
    assert sorted(r["rank"] for r in rows) == list(range(1, 313))


def test_planted_defects_are_all_found(spark):
    orders = G.generate_orders(spark, 4000, seed=11).withColumn("batch_date", F.lit("2026-05-07").cast("date"))
    damaged, key = gq.plant_order_defects(orders, seed=11)
    assert damaged.count() == 4000
    log = V.violations(V.flag_rows(damaged, order_rules()), order_rules(), ORDER_FIELDS)
    scored = S.score_rules(spark, key, log, order_rules()).collect()
    assert all(r["all_match"] for r in scored)
    assert sum(r["expected"] for r in scored) == 4000 * 160 // 2000
    assert S.missed_defects(key, log).count() == 0 and S.false_alarms(key, log).count() == 0


def test_recall_query_on_the_feed(spark, small_tables):
    assert all(r["all_match"] for r in gq.planted_defect_recall(spark, small_tables).collect())


def test_recall_query_reads_stored_rows_instead_of_judging_the_feed_again(spark, small_tables):
    files = gq.planted_defect_recall(spark, small_tables).inputFiles()
    assert files and not any("order_feed" in name for name in files)
