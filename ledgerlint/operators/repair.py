"""Bring a keyed target table in line with the rows it should hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plan_repair(target: DataFrame, wanted: DataFrame, key: str, values: Sequence[str], copies: str = "store_rows") -> DataFrame:
    """One row per key that needs a change: key, action, the target's rows with that key now, and the wanted values.

    `wanted` has one row per key. A key is inserted where the target lacks it,
    deleted where it isn't wanted, and replaced where the target has it several
    times or with other values. Null equals only null. Both sides are reduced to
    one row per key before they meet, so a key that was loaded many times is no burden.
    """
    held = target.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias(copies), F.first(F.struct(*values)).alias("_held"))
    aimed = wanted.select(F.col(key), F.struct(*values).alias("_wanted"))
    both = aimed.join(held, F.col(key) == F.col("_key"), "full")
    same = [F.col(f"_held.{c}").eqNullSafe(F.col(f"_wanted.{c}")) for c in values]
    right = F.col(copies) == 1
    for equal in same:
        right = right & equal
    action = F.when(F.col("_key").isNull(), "INSERT").when(F.col("_wanted").isNull(), "DELETE").when(~right, "REPLACE")
    changes = both.select(F.coalesce(key, "_key").alias(key), action.alias("action"), F.coalesce(copies, F.lit(0)).cast("long").alias(copies), *[F.col(f"_wanted.{c}").alias(c) for c in values])
    return changes.where("action is not null")


def apply_repair(target: DataFrame, changes: DataFrame, key: str, values: Sequence[str], added: dict) -> DataFrame:
    """The target after the changes. Rows of other keys stay as they are; new rows have the columns of `added` besides."""
    touched = changes.select(F.col(key).alias("_key"))
    kept = target.join(touched, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
    fresh = changes.where("action != 'DELETE'").select(key, *values, *[F.lit(value).alias(name) for name, value in added.items()])
    types = dict(target.dtypes)
    return kept.unionByName(fresh.select(*[F.col(c).cast(types[c]).alias(c) for c in target.columns]))
