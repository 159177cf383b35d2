"""The streaming jobs end equal to their batch counterparts, across restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlint.operators import validation as V
from ledgerlint.plans.feed_queries import VALID_ORDER_COLUMNS
from ledgerlint.plans.presets import ORDER_FIELDS, order_rules
from ledgerlint.sources.feed import FEED_SCHEMA
from ledgerlint.sources.storage import new_work_dir
from ledgerlint.streaming import monitors
from ledgerlint.streaming import validate_stream as vs


def day_rows(spark, day, rows):
    # Made-up records; row numbers deliberately arrive out of order across days.
    data = [
        (rn, day, f"raw/orders/date={day}/f.csv", oid, "CUST00000001", "2026-05-01", amt, "Shipped", None)
        for rn, oid, amt in rows
    ]
    return spark.createDataFrame(data, FEED_SCHEMA)


def test_stream_matches_batch_across_a_restart(spark):
    src = new_work_dir(spark, "test-stream-src")
    out = new_work_dir(spark, "test-stream-out")
    d1, d2, d3 = dt.date(2026, 5, 1), dt.date(2026, 5, 2), dt.date(2026, 5, 3)
    parts = [
        day_rows(spark, d1, [(10, "ORD0000000001", "5"), (11, "ORD0000000002", "-1"), (12, "BAD", "1")]),
        day_rows(spark, d2, [(3, "ORD0000000001", "7"), (4, "ORD0000000002", "2"), (13, "ORD0000000001", "1")]),
        day_rows(spark, d3, [(2, "ORD0000000001", "9"), (14, None, "NA"), (15, "ORD0000000004", "x")]),
    ]
    parts[0].write.parquet(f"{src}/date={d1}")
    q = vs.start_validation(vs.feed_stream(spark, src, 1), out, f"{out}/_checkpoint", compact_every=2)
    q.awaitTermination()
    parts[1].write.parquet(f"{src}/date={d2}")
    parts[2].write.parquet(f"{src}/date={d3}")
    q = vs.start_validation(vs.feed_stream(spark, src, 1), out, f"{out}/_checkpoint", compact_every=2)
    q.awaitTermination()

    from ledgerlint.sources.feed import apply_missing_tokens

    whole = apply_missing_tokens(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    batch = V.validate(whole, order_rules(), ORDER_FIELDS, VALID_ORDER_COLUMNS, persist=False)
    assert sorted(map(tuple, vs.read_log(spark, out).collect())) == sorted(map(tuple, batch.log.collect()))
    assert sorted(map(tuple, vs.read_valid(spark, out).collect())) == sorted(map(tuple, batch.valid.collect()))
    counts = {(r["batch_date"], r["rule_id"]): r["failed_count"] for r in vs.read_rule_counts(spark, out).collect()}
    expected = {}
    for r in batch.log.join(whole.select("row_number", "batch_date"), "row_number").collect():
        expected[(r["batch_date"], r["rule_id"])] = expected.get((r["batch_date"], r["rule_id"]), 0) + 1
    assert counts == expected


def test_only_ids_that_can_repeat_are_looked_up(spark, monkeypatch):
    looked_up, join = [], vs.lookup_join

    def kept(probe, lookup, *rest):
        looked_up.append({row["_key"] for row in lookup.collect()})
        return join(probe, lookup, *rest)

    monkeypatch.setattr(vs, "lookup_join", kept)
    out = new_work_dir(spark, "test-stream-lookups")
    validator = vs.FeedStreamValidator(out)
    day = dt.date(2026, 5, 1)
    validator.process(day_rows(spark, day, [(k, f"ORD{k:010}", "5") for k in range(2, 9)] + [(9, "ORD0000000002", "5")]), 0)
    validator.process(day_rows(spark, day, [(10, "ORD0000000003", "5"), (11, "ORD0000000011", "5")]), 1)
    assert looked_up == [{"ORD0000000002"}, {"ORD0000000003"}]
    assert sorted((r["row_number"], r["rule_id"]) for r in vs.read_log(spark, out).collect()) == [(9, "R05"), (10, "R05")]


def test_first_seen_and_late_loads(spark):
    src = new_work_dir(spark, "test-first-src")
    out = new_work_dir(spark, "test-first-out")
    d1, d2 = dt.date(2026, 5, 1), dt.date(2026, 5, 2)
    day_rows(spark, d1, [(10, "A", "1"), (11, "B", "1")]).write.parquet(f"{src}/a")
    day_rows(spark, d2, [(3, "A", "1"), (12, None, "1")]).write.parquet(f"{src}/b")
    q = monitors.start_first_seen(vs.feed_stream(spark, src, 1), out, f"{out}/_checkpoint")
    q.awaitTermination()
    got = sorted(map(tuple, monitors.read_first_seen(spark, out).collect()))
    assert got == [("A", 3, d2), ("B", 11, d1)]

    store_src = new_work_dir(spark, "test-store-src")
    store_out = new_work_dir(spark, "test-store-out")
    rows = [
        ("O1", "C", d1, 1, "Shipped", d1, dt.datetime(2026, 5, 1, 3, tzinfo=dt.timezone.utc)),
        ("O2", "C", d1, 1, "Shipped", d1, dt.datetime(2026, 5, 2, 0, tzinfo=dt.timezone.utc)),
        ("O2", "C", d1, 1, "Shipped", d1, dt.datetime(2026, 5, 2, 0, tzinfo=dt.timezone.utc)),
        ("O3", "C", d2, 1, "Shipped", d2, dt.datetime(2026, 5, 2, 6, 30, tzinfo=dt.timezone.utc)),
    ]
    frame = spark.createDataFrame(rows, monitors.STORE_SCHEMA.replace("DECIMAL(12,2)", "INT")).withColumn(
        "amount", F.col("amount").cast("decimal(12,2)")
    )
    frame.write.parquet(store_src)
    q = monitors.start_late_load_monitor(monitors.store_stream(spark, store_src, 1), dt.timedelta(hours=24), store_out, f"{store_out}/_checkpoint")
    q.awaitTermination()
    got = sorted(map(tuple, monitors.read_late_load_monitor(spark, store_out).collect()))
    assert got == [(d1, 3, 2, 24.0), (d2, 1, 0, 6.5)]
