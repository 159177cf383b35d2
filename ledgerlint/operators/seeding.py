"""Test data with known defects: clean orders, a defect plan, and injection.

Everything is derived from a seeded hash of each row's key, so results do not
depend on partitioning or retries. The plan picks disjoint rows with an exact
count per defect type without a global sort: rows are bucketed by hash, the
bucket sizes (a small aggregate) give running offsets, and only rows of the
buckets that reach the quota are ranked, each bucket in its own task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

HASH_SPACE = 1 << 40
BUCKETS = 1 << 20


def seeded_hash(seed: int, key: Column, salt: str = "") -> Column:
    """A non-negative 40-bit hash of (seed, salt, key)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), key), F.lit(HASH_SPACE))


def seeded_pick(seed: int, key: Column, salt: str, choices: Sequence[str]) -> Column:
    """One of `choices`, picked by the seeded hash."""
    index = (F.pmod(seeded_hash(seed, key, salt), F.lit(len(choices))) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(c) for c in choices]), index)


def seeded_between(seed: int, key: Column, salt: str, low: int, high: int) -> Column:
    """An integer in [low, high], picked by the seeded hash."""
    return (F.lit(low) + F.pmod(seeded_hash(seed, key, salt), F.lit(high - low + 1))).cast("int")


def generate_orders(
    spark: SparkSession,
    n: int,
    seed: int = 42,
    id_digits: int = 10,
    customers: int = 300,
    start: dt.date = dt.date(2026, 1, 1),
    days: int = 240,
    statuses: Sequence[str] = ("Pending", "Shipped", "Delivered", "Cancelled"),
) -> DataFrame:
    """n clean orders: sequential IDs, row numbers from 2, and text fields as received."""
    key = F.col("id")
    cents = seeded_between(seed, key, "amount", 10_000, 500_000)
    return spark.range(n).select(
        (F.col("id") + 2).alias("row_number"),
        F.format_string(f"ORD%0{id_digits}d", F.col("id") + 1).alias("order_id"),
        F.format_string("CUST%08d", seeded_between(seed, key, "customer", 1, customers)).alias("customer_id"),
        F.date_format(F.date_add(F.lit(start), seeded_between(seed, key, "date", 0, days)), "yyyy-MM-dd").alias(
            "order_date"
        ),
        F.format_string("%.2f", (cents / F.lit(100.0))).alias("amount"),
        seeded_pick(seed, key, "status", list(statuses)).alias("status"),
    )


def plan_defects(df: DataFrame, quotas: Mapping[str, int], seed: int, key: str = "row_number", donors: int = 0) -> DataFrame:
    """Exactly quotas[t] distinct rows per defect type t, no row twice.

    Columns: key, defect_type, and `rank` (1-based position in hash order).
    With `donors`, that many further rows are returned with defect_type null:
    undamaged rows whose values can be copied into damaged ones.
    """
    total = sum(quotas.values()) + donors
    h = seeded_hash(seed, F.col(key), "plan")
    hashed = df.select(key, h.alias("_h"), F.floor(h / F.lit(HASH_SPACE // BUCKETS)).cast("long").alias("_b"))
    sizes = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off")).where(
        F.col("_off") < F.lit(total)
    )
    ranked = hashed.join(offsets, "_b").withColumn(
        "rank", F.col("_off") + F.row_number().over(Window.partitionBy("_b").orderBy("_h", key))
    )
    chosen = ranked.where(F.col("rank") <= F.lit(total))
    defect = F.lit(None).cast("string")
    upper = 0
    bounds = []
    for name, count in quotas.items():
        bounds.append((upper, upper + count, name))
        upper += count
    for low, high, name in reversed(bounds):
        defect = F.when((F.col("rank") > low) & (F.col("rank") <= high), F.lit(name)).otherwise(defect)
    return chosen.select(key, defect.alias("defect_type"), F.col("rank").cast("long"))


def apply_defects(df: DataFrame, plan: DataFrame, recipes: Mapping[str, tuple[str, Column]], key: str = "row_number") -> DataFrame:
    """Damage the planned rows: for defect type t, column recipes[t][0] becomes recipes[t][1].

    Recipes are expressions over the row (and `donor_<column>` values when the
    plan carries them); rows outside the plan are unchanged. One join with the
    plan and one projection apply every defect type.
    """
    joined = df.join(plan, key, "left")
    changed = {}
    for defect_type, (column, value) in recipes.items():
        base = changed.get(column, F.col(column))
        changed[column] = F.when(F.col("defect_type") == F.lit(defect_type), value).otherwise(base)
    return joined.select(*[changed.get(c, F.col(c)).alias(c) for c in df.columns])


def pair_donors(plan: DataFrame, defect_type: str, quotas: Mapping[str, int], key: str = "row_number") -> DataFrame:
    """Pair each planted row of `defect_type` with one donor row of the plan, one to one."""
    start = 0
    for name, count in quotas.items():
        if name == defect_type:
            break
        start += count
    total = sum(quotas.values())
    damaged = plan.where(F.col("defect_type") == F.lit(defect_type)).select(key, (F.col("rank") - start).alias("_i"))
    donors = plan.where(F.col("defect_type").isNull()).select(F.col(key).alias("donor_key"), (F.col("rank") - total).alias("_i"))
    return damaged.join(donors, "_i").select(key, "donor_key")
