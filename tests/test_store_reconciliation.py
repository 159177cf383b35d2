"""The checks of a store against its feed, on small tables worked out by hand. All records are made up."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from ledgerlint.operators.sql_checks import run_sql_checks, split_queries
from ledgerlint.plans import check_queries as cq
from ledgerlint.plans import jobs
from ledgerlint.sources.storage import new_work_dir

from .helpers import make_feed

DAY = dt.date(2026, 5, 7)
STORE = "order_id string, customer_id string, order_date date, amount decimal(12,2), status string, batch_date date, loaded_at timestamp"


def stored(order_id, amount="100.50", customer="CUST00000001", date=dt.date(2026, 3, 1), status="Shipped"):
    return order_id, customer, date, decimal.Decimal(amount), status, DAY, dt.datetime(2026, 5, 7, 3)


def write_tables(spark, store_rows, *feed_rows):
    root = new_work_dir(spark, "store-tables")
    make_feed(spark, *feed_rows).write.parquet(f"{root}/order_feed.parquet")
    spark.createDataFrame(store_rows, STORE).write.parquet(f"{root}/order_store.parquet")
    spark.createDataFrame([("CUST00000001",)], "customer_id string").write.parquet(f"{root}/customer_ref.parquet")
    return root


@pytest.fixture(scope="module")
def agreeing(spark):
    """Two valid orders that are stored, and one failed order that isn't."""
    feed = [{"order_id": "ORD0000000001"}, {"order_id": "ORD0000000002"}, {"order_id": "ORD0000000003", "amount": "-5", "status": "?"}]
    return write_tables(spark, [stored("ORD0000000001"), stored("ORD0000000002")], *[f | {"amount": f.get("amount", "100.50"), "customer_id": "CUST00000001", "order_date": "2026-03-01", "status": f.get("status", "Shipped")} for f in feed])


@pytest.fixture(scope="module")
def differing(spark):
    """One valid order. The store has it twice, and two faulty orders that the feed never sent."""
    rows = [stored("ORD0000000001"), stored("ORD0000000001"), stored("ORD0000000008", "0", None), stored("ORD0000000009", "7", "CUST00000002", dt.date(2026, 9, 2), "shipped")]
    return write_tables(spark, rows, {"order_id": "ORD0000000001", "amount": "100.50"})


CHECKS = {
    "record_count_reconciliation": (cq.check_record_counts, (3, 3), (1, 4)),
    "amount_total_reconciliation": (cq.check_amount_totals, (196, 196), (100.5, 208)),
    "failed_by_rule_matches_summary": (cq.check_summary_matches_log, (0, 0), (0, 0)),
    "no_duplicate_ids_in_clean": (cq.check_unique_store_ids, (0, 0), (0, 1)),
    "no_nulls_in_clean": (cq.check_store_not_null, (0, 0), (0, 1)),
    "no_non_positive_amounts_in_clean": (cq.check_store_positive_amounts, (0, 0), (0, 1)),
    "no_future_dates_in_clean": (cq.check_store_not_future, (0, 0), (0, 1)),
    "only_valid_statuses_in_clean": (cq.check_store_statuses, (0, 0), (0, 1)),
    "failed_rows_exist_in_raw": (cq.check_log_rows_in_raw, (0, 0), (0, 0)),
}


def rows_of(frame):
    return {r.check_name: (r.expected, r.actual, r.result) for r in frame.collect()}


@pytest.mark.parametrize("name", CHECKS)
def test_each_check_by_itself(spark, agreeing, differing, name):
    query, agrees, differs = CHECKS[name]
    assert rows_of(query(spark, agreeing)) == {name: (*agrees, "PASS")}
    assert rows_of(query(spark, differing)) == {name: (*differs, "PASS" if differs[0] == differs[1] else "FAIL")}


def test_all_checks_together(spark, agreeing, differing):
    assert rows_of(cq.reconcile_store_against_feed(spark, agreeing)) == {name: (*agrees, "PASS") for name, (_, agrees, _) in CHECKS.items()}
    assert rows_of(cq.reconcile_store_against_feed(spark, differing)) == {name: (*d, "PASS" if d[0] == d[1] else "FAIL") for name, (_, _, d) in CHECKS.items()}


def test_exit_status(spark, agreeing, differing, capsys):
    assert cq.reconcile_store_job(spark, agreeing) == 0
    assert cq.reconcile_store_job(spark, differing) == 1
    failing = "SELECT 'orders', 1, count(*), 'FAIL' FROM order_store"
    assert cq.reconcile_store_job(spark, agreeing, [failing]) == 1
    assert cq.run_sql_checks_job(spark, agreeing) == 0 and cq.run_sql_checks_job(spark, differing) == 1
    assert "stored_customers_exist" in capsys.readouterr().out


def test_standard_sql_checks(spark, differing):
    assert {name: row[1] for name, row in rows_of(cq.run_sql_checks(spark, differing)).items()} == {"stored_customers_exist": 1, "batches_are_loaded": 0, "failed_orders_not_stored": 0}


def test_quality_tables_reconcile(spark, agreeing):
    assert {r.result for r in jobs.reconcile_quality_tables(spark, agreeing).collect()} == {"PASS"}


def test_splitting_a_text_into_queries():
    text = """-- a comment; with a semicolon
    ;
    SELECT 'a;b', "x;y", `c;d` -- it's; here
    ; /* one; 'two */ SELECT 'it''s; \\'; fine'; ;
    -- nothing; more
    """
    assert split_queries(text) == ["""SELECT 'a;b', "x;y", `c;d` -- it's; here""", """/* one; 'two */ SELECT 'it''s; \\'; fine'"""]
    assert split_queries("") == split_queries(";;\n--x") == []


def test_sql_checks_return_a_row_for_every_query(spark):
    spark.range(3).createOrReplaceTempView("mine")
    text = """SELECT 'good', 2, count(*), 'PASS' FROM mine;
              SELECT 'null result', 0, 0, NULL;
              SELECT 'nothing', 0, 0, 'PASS' FROM mine WHERE false;
              SELECT 'many', 0, 0, 'PASS' FROM mine"""
    got = run_sql_checks(spark, text, {"mine": spark.range(2)})
    assert rows_of(got) == {"good": (2, 2, "PASS"), "null result": (0, 0, None), "query 3": (None, None, "FAIL"), "many": (None, None, "FAIL")}
    assert spark.table("mine").count() == 3
    with pytest.raises(ValueError, match="query 1 gives 1 columns"):
        run_sql_checks(spark, "SELECT 1", {})
    spark.catalog.dropTempView("mine")


def test_the_nine_checks_judge_the_feed_once(spark):
    root = write_tables(spark, [stored("ORD0000000001")], {"order_id": "ORD0000000001"}, {"amount": "-2"})
    plan = cq.reconcile_store_against_feed(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert "Pending" in plan and "r08_negative_amount" in plan
    assert "ORD[0-9]" not in plan
