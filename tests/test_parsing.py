import pytest
from pyspark.sql import functions as F

from ledgerlint.functions import as_date, as_number, as_read, full_match

NUMBERS = ["1250e-2", "+5", ".5", " 12.50", "0.001", "12.\t", "-0", "1e3", "-0.01"]
NOT_NUMBERS = ["1,250.00", "inf", "Infinity", "1d", "0x1p3", "12abc", "1e999", "$450.00", "12.5.1", "NaN ", "", "1_000", "١٢"]
DATES_OK = {"2026-3-7": "2026-03-07", "9999-12-31": "9999-12-31", "2026-09-01": "2026-09-01", "0001-01-01": "0001-01-01"}
DATES_BAD = ["2026-02-30", "2026", "20260507", "2026/05/07", " 2026-05-07", "2026-05-07T08:15:00", "2026-13-45",
             "2026-003-01", "31/02/2026", "not_a_date", "2026-05-07\n"]


def values(spark, items, expr):
    df = spark.createDataFrame([(v,) for v in items], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_numbers_parse(spark):
    parsed = values(spark, NUMBERS, as_number)
    assert all(p is not None for p in parsed), list(zip(NUMBERS, parsed))
    assert parsed[0] == 12.5 and parsed[4] == 0.001 and parsed[6] == 0.0


def test_non_numbers_are_null(spark):
    assert values(spark, NOT_NUMBERS, as_number) == [None] * len(NOT_NUMBERS)


def test_dates(spark):
    ok = values(spark, list(DATES_OK), as_date)
    assert [d.isoformat() for d in ok] == list(DATES_OK.values())
    assert values(spark, DATES_BAD, as_date) == [None] * len(DATES_BAD)


@pytest.mark.parametrize(
    "text,expected",
    [("ORD0000000001", True), ("ORD0000000001\n", False), ("ord0000000001", False), ("ORD000000000١", False),
     ("ORD00000000012", False), (" ORD0000000001", False), (None, False)],
)
def test_full_match_is_anchored(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(full_match(F.col("v"), "ORD[0-9]{10}")).first()[0] is expected


def test_missing_tokens_exact(spark):
    items = ["NA", " NA", "null", "Null", "", " ", "nan", "NaN ", "#N/A", "x", None]
    got = values(spark, items, as_read)
    assert got == [None, " NA", None, "Null", None, " ", None, "NaN ", None, "x", None]
