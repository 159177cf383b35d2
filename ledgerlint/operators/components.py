"""Connected components of nodes that are linked in pairs or share group keys.

Each round moves every node to the neighbour (or itself) that comes first in a
random order, and merges nodes that meet. The links left between merged nodes
shrink by a constant factor on average, whatever the numbering of the graph: a
chain of n links takes about log n rounds, a star two. The rounds end when no
link is left. Groups are never expanded into pairs: each
member is linked to the smallest member only. Each round is cut from the
lineage with a reliable checkpoint, so a lost executor never replays earlier
rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlint.sources.storage import shared_dir


def look_up(rows: DataFrame, key: str, lookup: DataFrame, value: str) -> DataFrame:
    """`rows` with `key` replaced by `value` of the lookup row (node, value), where there is one.

    The lookup's key is computed anew, so both sides of the join are shuffled
    for it. Adaptive execution can then split the rows of a very common key.
    """
    fresh = lookup.select(F.expr("node + 0").alias("_node"), F.col(value).alias("_value"))
    moved = rows.join(fresh, F.col(key) == F.col("_node"), "left")
    return moved.select(*[F.coalesce("_value", c).alias(c) if c == key else F.col(c) for c in rows.columns])


def linked_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links`, component = smallest node reachable.

    `links` has integral columns a and b. Rows with a null are ignored; a row
    with a = b adds the node without a link. An empty table gives no rows.
    """
    shared_dir(links.sparkSession)
    links = links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).where("a is not null and b is not null").distinct().checkpoint()
    labels = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("label", F.col("node"))
    rank = lambda node: F.struct(F.xxhash64(node).alias("place"), node.alias("node"))
    left = links.where("a != b")
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        nearest = (
            both.groupBy(F.col("a").alias("node"))
            .agg(F.min(rank(F.col("b"))).alias("first"))
            .select("node", F.least("first", rank(F.col("node")))["node"].alias("target"))
            .checkpoint()
        )
        labels = look_up(labels, "label", nearest, "target").checkpoint()
        left = look_up(look_up(left, "a", nearest, "target"), "b", nearest, "target").where("a != b").distinct().checkpoint()
    smallest = labels.groupBy("label").agg(F.min("node").alias("component")).withColumnRenamed("label", "node")
    return look_up(labels, "label", smallest, "component").withColumnRenamed("label", "component")


def connected_components(memberships: DataFrame) -> DataFrame:
    """(node, component) for every node in a group of two or more, component = smallest node.

    `memberships` has columns node (integral) and group (any type); rows with a
    null in either are ignored.
    """
    members = memberships.where("node is not null and group is not null").select("node", F.to_json(F.struct("group")).alias("group"))
    smallest = members.groupBy("group").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last")
    fresh = smallest.select(F.concat("group", F.lit("")).alias("_group"), F.col("first").alias("b"))
    return linked_components(members.join(fresh, F.col("group") == F.col("_group")).select(F.col("node").alias("a"), "b"))
