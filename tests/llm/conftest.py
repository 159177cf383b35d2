"""Shared rows for the text operators. All texts are made up for the tests."""

from __future__ import annotations

import pytest

WORDS = "the quick brown fox jumps over the lazy dog while seven small birds sing near an old stone bridge every single morning in june".split()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, exact and near copies, and a column whose name clashes with results."""
    base = " ".join(WORDS)
    rows = [
        (1, base, "x"),
        (2, base.upper(), None),
        (3, base + " again", "x"),
        (4, None, "x"),
        (5, "", "x"),
        (6, "word " * 30000, "x"),
        (7, "completely different text about rivers and hills", "x"),
        (8, " \n\t ", "x"),
        (9, "Ünïcödé ▁ 😀", None),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, score string")
