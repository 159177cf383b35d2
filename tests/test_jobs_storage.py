"""Round trips and reruns of the writing jobs, on small tables built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlint.operators import validation as V
from ledgerlint.plans import jobs
from ledgerlint.plans.presets import ORDER_FIELDS, order_rules
from ledgerlint.sources import landing
from ledgerlint.sources.feed import FEED_COLUMNS, FEED_SCHEMA
from ledgerlint.sources.storage import new_work_dir

from .helpers import make_feed

DAY = dt.date(2026, 5, 7)
RUN = dt.datetime(2026, 9, 2, tzinfo=dt.timezone.utc)

# Awkward but made-up field values: quotes, commas, tabs, line breaks, padding and Unicode.
AWKWARD = ['say "hi", ok', "tab\there", "two\nlines", "  padded  ", "naïve señal доставка", "x\r\ny", "'single'"]


def raw_rows(spark, day=DAY, start=2):
    rows = [
        (start + i, day, f"raw/orders/date={day.isoformat()}/orders_t.csv", f"ORD{start + i:010d}", "CUST00000001",
         "2026-05-01", "10.00", "Shipped", note)
        for i, note in enumerate(AWKWARD + [None, "", "NA"])
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_csv_round_trip_keeps_every_character(spark):
    flagged = V.flag_rows(
        make_feed(spark, *[{"order_id": f"ORD{i:010d}", "customer_id": v, "status": v} for i, v in enumerate(AWKWARD)]),
        order_rules(),
    )
    log = V.violations(flagged, order_rules(), ORDER_FIELDS)
    back = jobs.export_violations(spark, log, new_work_dir(spark, "test-csv"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, log.collect()))
    again = jobs.export_violations(spark, log.limit(2), new_work_dir(spark, "test-csv"))
    assert again.count() == 2


def test_landing_rerun_replaces_only_its_day_even_when_empty(spark):
    root = new_work_dir(spark, "test-landing")
    other = dt.date(2026, 5, 6)
    landing.land_batch(raw_rows(spark, other, 100), root, other)
    landing.land_batch(raw_rows(spark), root, DAY)
    back = landing.read_landed(spark, root, DAY).select(*FEED_COLUMNS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, raw_rows(spark).collect()))
    landing.land_batch(raw_rows(spark).limit(3), root, DAY)
    assert landing.read_landed(spark, root, DAY).count() == 3
    landing.land_batch(raw_rows(spark).limit(0), root, DAY)
    assert landing.read_landed(spark, root, DAY).count() == 0
    assert landing.read_landed(spark, root, other).count() == len(AWKWARD) + 3
    day, latest = landing.read_latest_batch(spark, root)
    assert day == DAY and latest.count() == 0


def test_days_landed_together_have_a_file_each_however_many_tasks_read_them(spark):
    days = [DAY + dt.timedelta(days=k) for k in range(3)]
    rows = raw_rows(spark, days[0]).union(raw_rows(spark, days[1], 50)).union(raw_rows(spark, days[2], 90))
    root = new_work_dir(spark, "land-days")
    landing.land_days(rows.repartition(8), f"{root}/{landing.RAW_AREA}")
    assert sorted(r["date"] for r in landing.landed_files(spark, root).collect()) == days
    landed = landing.read_landed(spark, root)
    assert landed.where("date != batch_date").count() == 0
    assert sorted(landed.select(*FEED_COLUMNS).collect(), key=lambda r: r["row_number"]) == rows.collect()


def test_publish_replaces_only_its_day(spark):
    root = new_work_dir(spark, "test-publish")
    records = make_feed(spark, {}, {}, {"order_id": "ORD0000000009", "amount": None})
    first = {r["output_name"]: r["row_count"] for r in jobs.publish_batch(spark, records, root, DAY).collect()}
    assert first == {"failed_records": 2, "orders_valid": 1, "validation_summary": 10}
    clean = make_feed(spark, {})
    again = {r["output_name"]: r["row_count"] for r in jobs.publish_batch(spark, clean, root, DAY).collect()}
    assert again == {"failed_records": 0, "orders_valid": 1, "validation_summary": 10}


def test_quality_store_load_rerun_and_reconcile(spark):
    store = new_work_dir(spark, "test-store")
    records = make_feed(spark, {}, {}, {"order_id": None}, {"order_id": "ORD0000000007", "amount": "abc"})
    counts = {r["table_name"]: r["row_count"] for r in jobs.load_quality_tables_job(spark, records, store, RUN).collect()}
    assert counts == {"orders_raw": 4, "orders_clean": 2, "failed_records": 2, "validation_summary": 10, "validation_runs": 1}
    again = {r["table_name"]: r["row_count"] for r in jobs.load_quality_tables_job(spark, records, store, RUN).collect()}
    assert again["validation_runs"] == 2
    later = {r["table_name"]: r["row_count"] for r in jobs.load_quality_tables_job(spark, records, store, RUN + dt.timedelta(days=1)).collect()}
    assert later["validation_runs"] == 3
    checks = {r["check_name"]: r["result"] for r in jobs.reconcile_quality_store(spark, store).collect()}
    assert checks.pop("no_nulls_in_clean") == "FAIL"
    assert set(checks.values()) == {"PASS"} and len(checks) == 8
    own = "SELECT 'four_raw' AS check_name, 4 AS expected, count(*) AS actual, if(count(*) = 4, 'PASS', 'FAIL') AS result FROM orders_raw"
    assert jobs.reconcile_quality_store(spark, store, [own]).where("check_name = 'four_raw'").first()["result"] == "PASS"
    assert jobs.reconcile_job(spark, store) == 1


def test_daily_run_restart_keeps_one_record_per_run(spark):
    root = new_work_dir(spark, "test-daily")
    raw = raw_rows(spark)
    first = jobs.daily_quality_run_job(spark, raw, root, DAY, RUN, "a").first()
    again = jobs.daily_quality_run_job(spark, raw, root, DAY, RUN, "a").first()
    assert first == again
    assert (first["total_records"], first["valid_records"], first["failed_records"]) == (10, 10, 0)
    assert first["checks_passed"] is True and first["data_quality_pct"] == 100.0
    assert jobs.read_runs(spark, f"{root}/store").count() == 1


def test_merging_batches_is_idempotent_and_resumable(spark):
    early, late = dt.date(2026, 5, 1), dt.date(2026, 5, 2)
    records = make_feed(
        spark,
        {"row_number": 2, "batch_date": early, "order_id": "ORD0000000001", "status": "Pending"},
        {"row_number": 3, "batch_date": early, "order_id": "ORD0000000002", "status": "Shipped"},
        {"row_number": 4, "batch_date": late, "order_id": "ORD0000000001", "status": "Delivered"},
        {"row_number": 5, "batch_date": late, "order_id": "ORD0000000001", "status": "Cancelled"},
        {"row_number": 6, "batch_date": late, "order_id": "ORD0000000003", "amount": "-1"},
    )
    target = new_work_dir(spark, "test-merge")
    after_early = jobs.merge_clean_batches(spark, records, target, [early])
    assert {r["order_id"]: r["status"] for r in after_early.collect()} == {"ORD0000000001": "Pending", "ORD0000000002": "Shipped"}
    final = {r["order_id"]: (r["status"], r["row_number"]) for r in jobs.merge_clean_batches(spark, records, target).collect()}
    assert final == {"ORD0000000001": ("Delivered", 4), "ORD0000000002": ("Shipped", 3)}
    rerun = {r["order_id"]: (r["status"], r["row_number"]) for r in jobs.merge_clean_batches(spark, records, target, [early]).collect()}
    assert rerun == final
    corrected = records.withColumn("status", F.when(F.col("row_number") == 3, "Pending").otherwise(F.col("status")))
    mended = {r["order_id"]: r["status"] for r in jobs.merge_clean_batches(spark, corrected, target, [early]).collect()}
    assert mended == {"ORD0000000001": "Delivered", "ORD0000000002": "Pending"}
    one_pass = jobs.latest_by_key(jobs.batch_valid_rows(records).where("order_id IS NOT NULL").select(*jobs.CLEAN_ORDER_COLUMNS))
    assert {r["order_id"]: (r["status"], r["row_number"]) for r in one_pass.collect()} == final


def test_inventory_counts_every_file(spark):
    root = new_work_dir(spark, "test-inventory")
    landing.land_batch(raw_rows(spark), root, DAY)
    inventory = landing.landed_inventory(spark, root).collect()
    assert sum(r["record_count"] for r in inventory) == len(AWKWARD) + 3
    assert {r["batch_date"] for r in inventory} == {DAY}
    feed_inventory = landing.batch_inventory(raw_rows(spark)).collect()
    assert [(r["batch_date"], r["record_count"]) for r in feed_inventory] == [(DAY, len(AWKWARD) + 3)]


def test_csv_fields_are_matched_by_name(spark):
    from ledgerlint.sources.csv_files import read_raw_csv

    def written(*lines):
        path = new_work_dir(spark, "test-csv-header")
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
        return path

    path = written("customer_id,extra,order_id", "c1,x,o1", "c2", "NA,,o3")
    back = read_raw_csv(spark, path, ["order_id", "customer_id"])
    assert back.columns == ["order_id", "customer_id", "extra"]
    assert [tuple(r) for r in back.collect()] == [("o1", "c1", "x"), (None, "c2", None), ("o3", None, None)]
    with pytest.raises(ValueError, match="amount"):
        read_raw_csv(spark, path, ["amount"])
    with pytest.raises(Exception, match="more fields"):
        read_raw_csv(spark, written("a,b", "1,2,3"), ["a"]).select("a").collect()


def test_csv_records_are_numbered_by_position_across_splits(spark):
    from ledgerlint.sources.csv_files import read_raw_csv_numbered
    from ledgerlint.sources.storage import shared_dir

    shared_dir(spark)
    folder = new_work_dir(spark, "test-csv-lines")
    import os

    os.makedirs(folder, exist_ok=True)
    expected = {}
    for f in range(3):
        lines = ["order_id,amount"]
        for i in range(4000 + 500 * f):
            lines.append(f"ORD{f:02d}{i:08d},{'NA' if i % 7 == 0 else i}")
            if i % 1000 == 999:
                lines.append("")
        with open(os.path.join(folder, f"orders_{f}.csv"), "w", encoding="utf-8") as handle:
            handle.write("\n".join(lines) + "\n")
        expected[f] = 4000 + 500 * f
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        numbered = read_raw_csv_numbered(spark, folder, ["order_id", "amount"]).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for f, n in expected.items():
        mine = sorted((r["row_number"], r["order_id"], r["amount"]) for r in numbered if r["file_path"].endswith(f"orders_{f}.csv"))
        assert [r[0] for r in mine] == list(range(2, n + 2))
        assert [r[1] for r in mine] == [f"ORD{f:02d}{i:08d}" for i in range(n)]
        assert [r[2] for r in mine] == [None if i % 7 == 0 else str(i) for i in range(n)]
