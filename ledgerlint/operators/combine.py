"""Put one-row aggregates side by side without a cartesian product."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(*aggregates: DataFrame) -> DataFrame:
    """Combine single-row aggregates with distinct column names into one row.

    The frames are stacked by name (each fills only its own columns) and folded
    with one more global aggregate, so no join is needed and every input is a
    map-side-combined aggregate of its own table.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aggregates)
    columns = [c for agg in aggregates for c in agg.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in columns])
