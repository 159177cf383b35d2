"""Command-line entry for the batch jobs.

    python -m ledgerlint.plans.cli validate  --tables DIR --out DIR
    python -m ledgerlint.plans.cli validate  --csv FILE --out DIR
    python -m ledgerlint.plans.cli validate-files --csv DIR --out DIR
    python -m ledgerlint.plans.cli check-sql --tables DIR [--sql FILE ...]
    python -m ledgerlint.plans.cli score     --tables DIR
    python -m ledgerlint.plans.cli land      --tables DIR --root DIR --day YYYY-MM-DD
    python -m ledgerlint.plans.cli publish   --tables DIR --root DIR [--day YYYY-MM-DD]
    python -m ledgerlint.plans.cli load      --tables DIR --store DIR [--run-time ISO] [--run-id ID]
    python -m ledgerlint.plans.cli reconcile --store DIR [--sql FILE ...]
    python -m ledgerlint.plans.cli reconcile-feed --tables DIR [--sql FILE ...]
    python -m ledgerlint.plans.cli daily     --tables DIR --root DIR --day YYYY-MM-DD [--run-time ISO] [--run-id ID]
    python -m ledgerlint.plans.cli merge     --tables DIR --target DIR

`--tables` is a folder with order_feed.parquet (and order_store.parquet for
reconcile-feed and check-sql, customer_ref.parquet for check-sql, defect_key.parquet
for score). `--csv` names one headed CSV file; its records are numbered from 2. For
validate-files it names a folder of them, each read by its own header. To restart a
stopped load or daily run, pass the `--run-id` that it had. An SQL file holds one or
more queries, separated by semicolons. The commands that run checks exit with status
1 when one fails.
The session comes from `SparkSession.builder.getOrCreate()`, so spark-submit
settings (master, spark.checkpoint.dir, ...) apply.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from pathlib import Path

from pyspark.sql import SparkSession

from ledgerlint.plans import check_queries, file_jobs, jobs
from ledgerlint.plans.feed_queries import feed
from ledgerlint.plans.presets import ORDER_FIELDS
from ledgerlint.plans.report_queries import score_against_defect_key
from ledgerlint.sources.csv_files import read_raw_csv_numbered
from ledgerlint.sources.csv_texts import csv_file_texts
from ledgerlint.sources.feed import table_path


def _run_time(text: str | None) -> dt.datetime:
    if not text:
        return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    value = dt.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlint")
    parser.add_argument("command", choices=["validate", "validate-files", "check-sql", "score", "land", "publish", "load", "reconcile", "reconcile-feed", "daily", "merge"])
    parser.add_argument("--tables")
    parser.add_argument("--csv")
    parser.add_argument("--out")
    parser.add_argument("--root")
    parser.add_argument("--store")
    parser.add_argument("--target")
    parser.add_argument("--day", type=dt.date.fromisoformat)
    parser.add_argument("--run-time")
    parser.add_argument("--run-id")
    parser.add_argument("--sql", nargs="*", default=[])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerlint-{args.command}").getOrCreate()
    texts = [Path(path).read_text(encoding="utf-8") for path in args.sql]

    if args.command == "validate" and args.csv:
        records = read_raw_csv_numbered(spark, args.csv, ORDER_FIELDS, multi_line=True).drop("file_path")
        stored = jobs.validate_and_store(spark, records, args.out, valid_columns=[c for c in records.columns if c != "row_number"])
        print(stored.counts)
    elif args.command == "validate":
        stored = jobs.validate_and_store(spark, feed(spark, args.tables), args.out)
        print(stored.counts)
    elif args.command == "validate-files":
        stored = file_jobs.validate_files(spark, csv_file_texts(spark, args.csv), args.out, "file_path")
        file_jobs.file_record_counts(spark, stored, "file_path").show(truncate=False)
    elif args.command == "check-sql":
        return check_queries.run_sql_checks_job(spark, args.tables, ";\n".join(texts) or None)
    elif args.command == "score":
        score_against_defect_key(spark, args.tables).show(truncate=False)
    elif args.command == "land":
        raw = spark.read.parquet(table_path(args.tables, "order_feed"))
        print(jobs.landing.land_batch(raw.where(raw.batch_date == args.day), args.root, args.day))
    elif args.command == "publish":
        records = feed(spark, args.tables)
        jobs.publish_batch(spark, records, args.root, args.day or jobs.landing.latest_day(records)).show()
    elif args.command == "load":
        jobs.load_quality_tables_job(spark, feed(spark, args.tables), args.store, _run_time(args.run_time), run_id=args.run_id).show()
    elif args.command == "reconcile":
        return jobs.reconcile_job(spark, args.store, texts)
    elif args.command == "reconcile-feed":
        return check_queries.reconcile_store_job(spark, args.tables, texts)
    elif args.command == "daily":
        raw = spark.read.parquet(table_path(args.tables, "order_feed"))
        row = jobs.daily_quality_run_job(spark, raw, args.root, args.day, _run_time(args.run_time), args.run_id).first()
        print(row.asDict())
        return 0 if row["checks_passed"] else 1
    elif args.command == "merge":
        print(jobs.merge_clean_batches(spark, feed(spark, args.tables), args.target).count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
