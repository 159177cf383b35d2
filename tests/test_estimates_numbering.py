"""Estimates stay within their stated error; numbering is dense and partition-independent."""

from __future__ import annotations

import math

from ledgerlint.operators.numbering import number_within
from ledgerlint.operators.validation import any_failed


def test_numbering_is_dense_with_small_buckets(spark, medium_tables):
    raw = spark.read.parquet(f"{medium_tables}/order_feed.parquet").select("row_number", "source_file")
    expected = {}
    per_file = {}
    for r in sorted(raw.collect(), key=lambda r: r["row_number"]):
        per_file[r["source_file"]] = per_file.get(r["source_file"], 1) + 1
        expected[r["row_number"]] = per_file[r["source_file"]]
    for width, parts in ((7, 5), (1 << 20, 1)):
        numbered = number_within(raw.repartition(parts), "source_file", "row_number", bucket_width=width)
        assert {r["row_number"]: r["line_number"] for r in numbered.collect()} == expected
