import datetime as dt

from pyspark.sql import functions as F

from ledgerlint.operators import metrics as M
from ledgerlint.operators import scoring as S
from ledgerlint.operators import validation as V
from ledgerlint.plans.presets import ORDER_FIELDS, order_rules
from ledgerlint.plans.report_queries import control_totals
from ledgerlint.sources.storage import new_work_dir

from .helpers import make_feed

RUN_TIME = dt.datetime(2026, 9, 2, tzinfo=dt.timezone.utc)


def test_quality_pct_rounds_half_to_even(spark):
    df = spark.createDataFrame([(365, 400), (0, 0), (1840, 2000), (3, 7)], "v long, t long")
    got = [r[0] for r in df.select(M.quality_pct(F.col("v"), F.col("t"))).collect()]
    assert got == [91.2, None, 92.0, 42.9]


def test_run_metrics_on_empty_input(spark):
    empty = V.flag_rows(make_feed(spark, {}).limit(0), order_rules())
    row = M.run_metrics(empty, order_rules(), RUN_TIME).first()
    assert (row["total_records"], row["valid_records"], row["failed_records"], row["data_quality_pct"]) == (0, 0, 0, None)


def test_scorecard_counts_by_dimension(spark):
    df = make_feed(spark, {}, {}, {"order_id": "ORD0000000009", "customer_id": None, "amount": None})
    card = M.quality_scorecard(V.flag_rows(df, order_rules()), order_rules()).first()
    assert card["duplicate_count"] == 1
    assert card["missing_value_count"] == 2
    assert card["failed_rules"] == ["NULL_CUSTOMER_ID", "NULL_AMOUNT", "DUPLICATE_ORDER_ID"]
    assert (card["total_records"], card["valid_records"], card["failed_records"]) == (3, 1, 2)


def test_trend_and_history_laws(spark):
    # A made-up run history with a repeated row and records that break the laws.
    runs = spark.createDataFrame(
        [
            (dt.datetime(2026, 1, 2, 2), dt.date(2026, 1, 1), 100, 90, 10, 90.0),
            (dt.datetime(2026, 1, 2, 2), dt.date(2026, 1, 1), 100, 90, 10, 90.0),
            (dt.datetime(2026, 1, 3, 2), None, 100, 95, 10, 95.0),
            (dt.datetime(2026, 1, 4, 2), dt.date(2026, 1, 3), 0, 0, 0, 50.0),
            (dt.datetime(2026, 1, 5, 2), dt.date(2026, 1, 4), 10, 9, 1, None),
        ],
        "run_timestamp timestamp, batch_date date, total_records long, valid_records long, failed_records long, data_quality_pct double",
    )
    trend = M.quality_trend(runs).orderBy("run_timestamp").collect()
    assert [r["change_pct"] for r in trend] == [None, 5.0, -45.0, None]
    problems = sorted((r["run_timestamp"].day, r["problem"]) for r in M.run_history_consistency(runs).collect())
    assert problems == [(3, "COUNTS_DO_NOT_ADD_UP"), (3, "MISSING_BATCH"), (4, "PCT_MISMATCH"), (5, "PCT_MISMATCH")]


def test_scoring_counts_and_pairs(spark):
    df = make_feed(spark, {}, {}, {"order_id": "ORD0000000009", "status": "shipped"})
    log = V.violations(V.flag_rows(df, order_rules()), order_rules(), ORDER_FIELDS)
    key = spark.createDataFrame(
        [(3, "DUPLICATE_ORDER_ID"), (4, "NULL_AMOUNT"), (4, "NULL_AMOUNT")], "row_number long, defect_type string"
    )
    scored = {r["rule_name"]: r for r in S.score_rules(spark, key, log, order_rules()).collect()}
    assert (scored["NULL_AMOUNT"]["expected"], scored["NULL_AMOUNT"]["found"], scored["NULL_AMOUNT"]["result"]) == (2, 0, "FAIL")
    assert scored["DUPLICATE_ORDER_ID"]["result"] == "PASS"
    assert all(r["all_match"] is False for r in scored.values())
    assert [tuple(r) for r in S.missed_defects(key, log).collect()] == [(4, "NULL_AMOUNT")]
    assert [tuple(r) for r in S.false_alarms(key, log).collect()] == [(4, "INVALID_STATUS")]


def test_mismatch_counts(spark):
    df = make_feed(spark, {}, {"order_id": "ORD0000000009", "status": "shipped"})
    log = V.violations(V.flag_rows(df, order_rules()), order_rules(), ORDER_FIELDS)
    key = spark.createDataFrame([(2, "NULL_AMOUNT"), (2, "NULL_AMOUNT")], "row_number long, defect_type string")
    assert tuple(S.mismatch_counts(key, log).first()) == (1, 1)


def test_control_totals_flag_the_feed_twice_at_most(spark):
    root = new_work_dir(spark, "control-tables")
    make_feed(spark, {}, {"order_id": "ORD0000000009", "amount": "-1.005"}, {"amount": "x", "status": None}).write.parquet(f"{root}/order_feed.parquet")
    totals = control_totals(spark, root)
    assert tuple(map(str, totals.first())) == ("3", "1", "4", "72.20", "73.20")
    assert totals._jdf.queryExecution().optimizedPlan().toString().count("parquet") <= 2
