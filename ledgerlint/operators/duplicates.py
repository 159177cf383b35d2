"""Duplicate analyses: ID groups, resends, possible double orders and clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.functions.parsing import as_date, as_number, full_match
from ledgerlint.operators.components import connected_components
from ledgerlint.operators.joins import lookup_join


def duplicate_groups(df: DataFrame, key: str, pattern: str, compare: Sequence[str], order: str = "row_number") -> DataFrame:
    """One row per well-formed key carried by two or more rows.

    row_count, first_row_number, row_numbers (ascending) and identical_rows,
    true when all the group's rows are equal in `compare` (null equals null).
    Equality is decided by comparing the group's smallest and largest content,
    a map-side-combined aggregate; only the row-number list grows with a group.
    """
    content = F.struct(*[F.col(c) for c in compare])
    return (
        df.where(full_match(F.col(key), pattern))
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(order).alias("first_row_number"),
            F.sort_array(F.collect_list(order)).alias("row_numbers"),
            F.min(content).alias("_lo"),
            F.max(content).alias("_hi"),
        )
        .where(F.col("row_count") > 1)
        .select(key, "row_count", "first_row_number", "row_numbers", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical_rows"))
    )


def repeated_content(df: DataFrame, compare: Sequence[str], order: str = "row_number") -> DataFrame:
    """Rows equal in every `compare` column to a row with a smaller `order` value.

    Columns: order, batch_date, original_<order> (smallest order with that content).
    The first row of each content is found with a map-side-combined aggregate
    over contents seen at least twice, then looked up by the SHA-256 digest of the
    content; the most repeated contents are broadcast.
    """
    # The text that is digested keeps field names and leaves out null fields, so
    # null, empty text and the text 'null' all differ. A digest is as short for a
    # long record as for a short one, which bounds the memory of each key.
    content = F.base64(F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in compare])), 256)))
    firsts = (
        df.groupBy(content.alias("_content"))
        .agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    joined = lookup_join(df, firsts, content, "_content", "_n", F.col(order))
    return joined.where(F.col(order) > F.col("_first")).select(
        order, "batch_date", F.col("_first").alias(f"original_{order}")
    )


def near_duplicate_pairs(df: DataFrame, id_column: str = "order_id") -> DataFrame:
    """Pairs of records with different IDs but the same customer, date and amount value.

    Eligible records have a present ID and customer, a date that parses and an
    amount that is a number. The pairs are the output itself, so they are made
    by an equi-join on the exact (customer, date, amount) key; adaptive
    execution splits a key whose group is large.
    """
    eligible = df.select(
        "row_number",
        id_column,
        "customer_id",
        as_date(F.col("order_date")).alias("_d"),
        as_number(F.col("amount")).alias("_x"),
    ).where(
        F.col(id_column).isNotNull() & F.col("customer_id").isNotNull() & F.col("_d").isNotNull() & F.col("_x").isNotNull()
    )
    a = eligible.alias("a")
    b = eligible.alias("b")
    on = (
        (F.col("a.customer_id") == F.col("b.customer_id"))
        & (F.col("a._d") == F.col("b._d"))
        & (F.col("a._x") == F.col("b._x"))
        & (F.col("a.row_number") < F.col("b.row_number"))
        & (F.col(f"a.{id_column}") != F.col(f"b.{id_column}"))
    )
    return a.join(b, on, "inner").select(
        F.col("a.row_number").alias("row_number_a"),
        F.col("b.row_number").alias("row_number_b"),
        F.col("a.customer_id").alias("customer_id"),
    )


def duplicate_clusters(df: DataFrame, id_pattern: str, id_column: str = "order_id") -> DataFrame:
    """Clusters of probable duplicates: rows linked by a shared well-formed ID or by a
    byte-identical present (customer, date, amount) triple, followed transitively.

    Columns: row_number, cluster_id (smallest row_number of the cluster), cluster_size.
    """
    def key(kind: str, *parts: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), *[p.alias(f"k{i}") for i, p in enumerate(parts)])


    by_id = df.where(full_match(F.col(id_column), id_pattern)).select(
        F.col("row_number").alias("node"), key("I", F.col(id_column), F.lit(""), F.lit("")).alias("group")
    )
    triple = key("T", F.col("customer_id"), F.col("order_date"), F.col("amount"))
    by_triple = df.where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & F.col("amount").isNotNull()
    ).select(F.col("row_number").alias("node"), triple.alias("group"))
    components = connected_components(by_id.unionByName(by_triple))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("row_number"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def duplicate_group_members(df: DataFrame, key: str, pattern: str, order: str = "row_number") -> DataFrame:
    """Long form of `duplicate_groups`: one row per record of a well-formed key carried by
    two or more records, with its position in the group and the group's size.

    Positions are numbered per fixed-width bucket of the order column and group
    sizes are looked up with hot keys broadcast, so a hot key's records never
    meet in one task and nothing is collected into an array.
    """
    from ledgerlint.operators.joins import lookup_join
    from ledgerlint.operators.numbering import number_within

    well_formed = df.where(full_match(F.col(key), pattern)).select(key, order)
    sizes = (
        well_formed.groupBy(key)
        .agg(F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > 1)
        .withColumn("_weight", F.col("group_size"))
    )
    members = lookup_join(well_formed, sizes, F.col(key), key, "_weight", F.col(order)).where(
        F.col("group_size").isNotNull()
    )
    return number_within(members, key, order, start=1, output="position").select(key, order, "position", "group_size")


def near_duplicate_groups(df: DataFrame, id_column: str = "order_id") -> DataFrame:
    """Group-level form of `near_duplicate_pairs`: one row per (customer, date, amount)
    group holding records with two or more different IDs.

    Columns: customer_id, order_date (parsed), amount_value, records, distinct_ids,
    first_row_number. One aggregate, whatever the size of a group.
    """
    eligible = df.select(
        "row_number",
        id_column,
        "customer_id",
        as_date(F.col("order_date")).alias("order_date"),
        as_number(F.col("amount")).alias("amount_value"),
    ).where(
        F.col(id_column).isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("order_date").isNotNull()
        & F.col("amount_value").isNotNull()
    )
    return (
        eligible.groupBy("customer_id", "order_date", "amount_value")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(id_column).alias("distinct_ids"),
            F.min("row_number").alias("first_row_number"),
        )
        .where(F.col("distinct_ids") > 1)
    )
