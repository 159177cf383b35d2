"""Bounded samples of labelled rows on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_column: Column, folds: int) -> Column:
    """A row's fold: the CRC-32 of its id as text, modulo the number of folds; a null id is in fold 0."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds, F.lit(0))


def bounded_sample(rows: DataFrame, id_column: str, limit: int) -> DataFrame:
    """Ids of at most `limit` rows, the same ones whatever the partitioning."""
    return rows.select(id_column).where(F.col(id_column).isNotNull()).orderBy(F.xxhash64(id_column), id_column).limit(limit)


def sample_per_group(rows: DataFrame, group: str, sizes: dict[str, int], limit: int) -> DataFrame:
    """All rows of groups with at most `limit` rows, and about `limit` of each larger one, the same whatever the partitioning.

    `sizes` has the number of rows of every group. Rows are chosen by a hash of all their columns.
    """
    large = {name: limit / size for name, size in sizes.items() if size > limit}
    if not large:
        return rows
    shares = F.create_map(*[F.lit(x) for pair in large.items() for x in pair])
    place = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 40)) / float(1 << 40)
    return rows.where(place < F.coalesce(shares[F.col(group)], F.lit(1.0)))
