"""Dense numbering of records within a group, in a given order, at any group size.

A plain window partitioned by the group would put a whole file (or any hot
group) into one task. Instead the order values are cut into fixed-width
buckets: records are ranked inside their (group, bucket) - at most
`bucket_width` records when the order column is unique - and each bucket gets
the running count of the group's earlier buckets from a small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def number_within(
    df: DataFrame,
    group: str,
    order: str,
    start: int = 2,
    output: str = "line_number",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add `output` = start + the number of rows of the same group with a smaller `order`.

    `order` must be an integral column, unique within a group for the numbers
    to be dense; the result does not depend on how the input is partitioned.
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_width)).cast("long")
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_bucket").orderBy(order)
    ranked = tagged.withColumn("_rank", F.row_number().over(within))
    offsets = offsets.withColumnRenamed(group, "_group").withColumnRenamed("_bucket", "_obucket")
    same = ranked[group].eqNullSafe(offsets["_group"]) & (ranked["_bucket"] == offsets["_obucket"])
    return (
        ranked.join(offsets, same, "inner")
        .withColumn(output, (F.lit(start) - 1 + F.col("_offset") + F.col("_rank")).cast("long"))
        .drop("_bucket", "_offset", "_rank", "_group", "_obucket")
    )
