"""The command line writes the validation outputs and reports failing checks by exit status."""

from __future__ import annotations

from ledgerlint.plans import cli
from ledgerlint.sources.storage import new_work_dir


def test_validate_then_reconcile(spark, small_tables, capsys):
    out = new_work_dir(spark, "test-cli")
    assert cli.main(["validate", "--tables", small_tables, "--out", out]) == 0
    assert "total_records" in capsys.readouterr().out
    counts = {name: spark.read.parquet(f"{out}/{name}").count() for name in ("orders_valid", "failed_records", "validation_summary")}
    assert counts["validation_summary"] == 10 and counts["orders_valid"] > 0 and counts["failed_records"] > 0
    text = new_work_dir(spark, "test-cli-csv")
    spark.read.parquet(f"{small_tables}/order_feed.parquet").orderBy("row_number").drop("row_number").coalesce(1).write.csv(
        text, header=True, quote='"', escape='"', quoteAll=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    assert cli.main(["validate", "--csv", text, "--out", f"{out}-csv"]) == 0
    summaries = [sorted(map(tuple, spark.read.parquet(f"{folder}/validation_summary").collect())) for folder in (out, f"{out}-csv")]
    assert summaries[0] == summaries[1]
    capsys.readouterr()
    assert cli.main(["score", "--tables", small_tables]) == 0
    assert "missed defects: " in capsys.readouterr().out
    store = new_work_dir(spark, "test-cli-store")
    assert cli.main(["load", "--tables", small_tables, "--store", store, "--run-time", "2026-09-02T00:00:00"]) == 0
    # The sample feed keeps valid records without an order ID, so the null check fails.
    assert cli.main(["reconcile", "--store", store]) == 1
