"""CSV files held as text. All file contents are made up for the tests."""

from __future__ import annotations

import csv
import io
from collections import defaultdict

import pytest

from ledgerlint.operators.validation import ConservationError
from ledgerlint.plans import file_jobs
from ledgerlint.plans.presets import ORDER_FIELDS, order_rules
from ledgerlint.sources.csv_texts import csv_file_texts, parse_csv_texts, read_records
from ledgerlint.sources.storage import new_work_dir, read_table, replace_table
from tests.test_properties import as_read, expected_flags

FILES = "file_id long, content string"
GOOD = "ORD0000000001,CUST00000001,2026-03-01,10.50,Shipped"


def parsed(spark, *texts):
    rows = parse_csv_texts(spark.createDataFrame(list(enumerate(texts)), FILES), ["a", "b"]).collect()
    return [(r.file_id, r.row_number, r.a, r.b, dict(r.other_fields), r.unreadable) for r in sorted(rows, key=lambda r: r[:2])]


def test_every_file_is_read_by_its_own_header(spark):
    got = parsed(spark, "a,b\n1,2\n", "b,a\r\n1,2", "\ufeffc,b\n1,2\n", "b,note,a\nx,hello,y\n")
    assert got == [(0, 2, "1", "2", {}, None), (1, 2, "2", "1", {}, None), (2, 2, None, "2", {"c": "1"}, None), (3, 2, "y", "x", {"note": "hello"}, None)]


def test_quotes_line_breaks_and_blank_lines(spark):
    text = 'a,b\n\n"x, ""y""\r\nz",NA\n \t \r\n"",  \n" "\n'
    assert parsed(spark, text) == [(0, 2, 'x, "y"\r\nz', None, {}, None), (0, 3, None, "  ", {}, None), (0, 4, " ", None, {}, None)]


def test_short_long_and_missing_records(spark):
    got = parsed(spark, "a,c,b\n1\n1,2,3,4\n1,2,3,\n5,6,7\n", "a,b\n", "", None)
    assert got == [(0, 2, "1", None, {"c": None}, None), (0, 3, None, None, {}, ["1", "2", "3", "4"]), (0, 4, None, None, {}, ["1", "2", "3", ""]), (0, 5, "5", "7", {"c": "6"}, None)]


def test_long_files_and_fields(spark):
    rows = parsed(spark, "a,b\n" + "1,2\n" * 25_000 + "x" * 300_000 + ",y\n")
    assert len(rows) == 25_001 and rows[-1][1] == 25_002 and len(rows[-1][2]) == 300_000


def test_file_texts_are_whole_files(spark):
    root = new_work_dir(spark, "csv-texts")
    spark.createDataFrame([("b,a\n1,2",)], "value string").coalesce(1).write.text(root)
    files = csv_file_texts(spark, root)
    assert [(r.row_number, r.a, r.b) for r in parse_csv_texts(files, ["a", "b"]).collect()] == [(2, "2", "1")]


def plain_log(files):
    """(file, row, rule) of every failure, by reading and judging each file record by record."""
    out = set()
    for file_id, content in files:
        header, *records = [r for r in csv.reader(io.StringIO(content, newline="")) if r and (len(r) > 1 or r[0].strip())]
        rows = []
        for number, fields in enumerate(records, 2):
            if len(fields) <= len(header):
                named = defaultdict(lambda: None, zip(header, fields, strict=False))
                rows.append((number, *[as_read(named[c]) for c in ORDER_FIELDS]))
        for number, flags in expected_flags(rows).items():
            out |= {(file_id, number, rule.rule_id) for rule, failed in zip(order_rules(), flags, strict=True) if failed}
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_log_equals_judging_record_by_record(spark, data_root, folder):
    files = [(r.file_id, r.content) for r in spark.read.parquet(f"{data_root}/{folder}/order_files.parquet").collect()]
    log = file_jobs.validate_order_files(spark, f"{data_root}/{folder}").collect()
    keys = [(r.file_id, r.row_number, r.rule_id) for r in log]
    assert len(keys) == len(set(keys)) and set(keys) == plain_log(files)


def test_outputs_of_validating_files(spark):
    header = ",".join(ORDER_FIELDS)
    files = [
        (1, f"{header}\n{GOOD}\n{GOOD}\n{GOOD},more\n"),
        (2, f"note,{header}\nhello,{GOOD}\n"),
        (3, f"{header}\n"),
    ]
    out = new_work_dir(spark, "files")
    stored = file_jobs.validate_files(spark, spark.createDataFrame(files, FILES), out)
    assert {(r.file_id, r.row_number, r.other_fields.get("note")) for r in read_table(spark, stored.valid).collect()} == {(1, 2, None), (2, 2, "hello")}
    assert [(r.file_id, r.row_number, r.rule_id) for r in read_table(spark, stored.log).collect()] == [(1, 3, "R05")]
    assert [(r.file_id, r.row_number, len(r.unreadable)) for r in read_table(spark, stored.quarantine).collect()] == [(1, 4, 6)]
    assert {r.rule_id: r.failed_count for r in read_table(spark, stored.summary).collect()} == {r.rule_id: int(r.rule_id == "R05") for r in order_rules()}


def test_lost_records_fail_the_job(spark, monkeypatch):
    def lose(df, path, fmt="parquet"):
        replace_table(df.limit(0) if path.endswith("orders_valid") else df, path, fmt)

    monkeypatch.setattr(file_jobs, "replace_table", lose)
    with pytest.raises(ConservationError):
        file_jobs.validate_files(spark, spark.createDataFrame([(1, f"{','.join(ORDER_FIELDS)}\n{GOOD}\n")], FILES), new_work_dir(spark, "files"))


def test_a_text_without_records():
    assert list(read_records("")) == list(read_records(" \n\t\n")) == []
