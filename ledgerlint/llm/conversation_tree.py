"""Merge conversations that begin alike into one tree of turns.

A node stands for a sequence of turns with which at least one conversation
begins; the root stands for no turn at all. The tree shows how much text the
conversations share, and so what a cache of their beginnings would save.

Conversations are first cut into blocks of a few turns. Those that agree in a
block and in all before it are counted together. Only where several different
blocks follow the same beginning are these opened, to find the turn at which
they part. All other blocks are chains of turns with the same members.

A node is named by its depth and the smallest id among its members. The nodes
with the same smallest member are the last part of that conversation's own
path. Sums over a subtree therefore need no walk from level to level: every
conversation adds up its own nodes and reports the total to those above them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.sources.storage import shared_dir

#: Turns in a block.
BLOCK_TURNS = 4

_WORD = r"[^ \t-\r]+"


@dataclass
class ConversationTree:
    """`nodes`: one row per node. `ends`: for every conversation (`member`) the node at which it ends (`conv_id`, `depth`)."""

    nodes: DataFrame
    ends: DataFrame


def _key(a: Column | str, b: Column | str, name: str) -> Column:
    return F.struct(F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b).alias(name)


def _afresh(key: str, name: str) -> Column:
    """The same key as a new expression, so that a join shuffles both sides and can split a very common key."""
    return F.struct(F.expr(f"{key}.a ^ 0L").alias("a"), F.expr(f"{key}.b ^ 0L").alias("b")).alias(name)


def _blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """Blocks of each conversation: keys of the beginnings up to its start and its end, and its turns.

    The key of a beginning is the exclusive or of 128-bit hashes of its turns,
    each taken together with the turn's place.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(F.lit(1), role, text).alias("one"),
        F.xxhash64(F.lit(2), role, text).alias("two"),
        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "one", "two")
    placed = said.withColumn("depth", F.row_number().over(order).cast("long"))
    placed = placed.select("conv_id", "depth", "words", F.xxhash64(F.lit(3), "depth", "one", "two").alias("a"), F.xxhash64(F.lit(4), "depth", "one", "two").alias("b"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    paths = placed.select("conv_id", "depth", "words", "a", "b", F.bit_xor("a").over(so_far).alias("key_a"), F.bit_xor("b").over(so_far).alias("key_b"))
    turn = F.struct(
        "depth",
        _key(F.col("key_a").alias("a"), F.col("key_b").alias("b"), "key"),
        _key(F.expr("key_a ^ a").alias("a"), F.expr("key_b ^ b").alias("b"), "parent"),
        "words",
    )
    cut = paths.groupBy("conv_id", F.expr(f"(depth - 1) div {block_turns}").alias("block")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return cut.select("conv_id", "block", F.col("turns")[0]["parent"].alias("before"), F.element_at("turns", -1)["key"].alias("after"), "turns")


def _turn_nodes(blocks: DataFrame) -> DataFrame:
    """One row per distinct beginning of at least one turn: key, parent, depth, words, n_convs and conv_id."""
    groups = blocks.groupBy("before", "after").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns"))
    followers = groups.groupBy("before").agg(
        F.count("*").alias("blocks"), F.first("n_convs").alias("n_convs"), F.first("conv_id").alias("conv_id"), F.first("turns").alias("turns")
    )
    unrolled = lambda rows: rows.select("n_convs", "conv_id", F.inline("turns")).select("key", "parent", "depth", "words", "n_convs", "conv_id")
    chains = unrolled(followers.where("blocks = 1"))
    parting = followers.where("blocks > 1").select(_afresh("before", "parting"))
    opened = unrolled(groups.join(parting, F.col("before") == F.col("parting"), "left_semi"))
    merged = opened.groupBy("key", "parent", "depth", "words").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    return chains.unionByName(merged)


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> ConversationTree:
    """The tree of all conversations in `turns` (conv_id, turn, role, text; other columns are ignored).

    Turns follow each other by `turn`, null first; rows with equal numbers stay
    in one fixed order. A null role or text counts as empty. Rows without a
    conv_id belong to no conversation. `conversations` may list further ids in
    conv_id, for conversations without any turn; they end at the root. With no
    conversation at all there are no nodes.

    Columns of `nodes`: conv_id (smallest member), depth, parent_conv_id (null for
    the root), n_convs, n_children, n_leaves and saved_tokens. The last two cover
    the node and all below it: nodes without children, and the words of each
    node's last turn times the members beyond the first.
    """
    shared_dir(turns.sparkSession)
    blocks = _blocks(turns, block_turns).checkpoint()
    ids = blocks.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    ids = ids.distinct()
    nothing = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    root = ids.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    root = root.select(nothing.alias("key"), nothing.alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"), "n_convs", "conv_id")
    nodes = _turn_nodes(blocks).unionByName(root).checkpoint()

    children = nodes.where("depth > 0").groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "of")
    counted = nodes.join(children, F.col("key") == F.col("of"), "left").select(
        *nodes.columns, F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")
    )
    own = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = own.rowsBetween(Window.unboundedPreceding, 0)
    leaf = F.when(F.col("n_children") == 0, 1).otherwise(0)
    summed = counted.select(
        "conv_id", "depth", "key", "n_convs", "n_children",
        F.sum("saved").over(below).alias("own_saved"),
        F.sum(leaf).over(below).alias("own_leaves"),
        # The node above has the same smallest member, unless this is the first node that is the conversation's own.
        F.when(F.lead("depth").over(own).isNull(), F.col("parent")).otherwise(F.col("key")).alias("above"),
        F.lead("depth").over(own).isNull().alias("first"),
    ).checkpoint()

    owners = summed.where("first and depth > 0").select(F.col("conv_id").alias("owner"), F.col("depth").alias("own_from"), "own_saved", "own_leaves")
    totals = (F.sum("own_saved").alias("more_saved"), F.sum("own_leaves").alias("more_leaves"))
    shared = blocks.join(owners, F.col("conv_id") == F.col("owner")).withColumn("shared", F.least(F.size("turns"), F.col("own_from") - F.col("turns")[0]["depth"])).where("shared > 0")
    shared = shared.groupBy("before", "after", "shared").agg(*totals, F.first("turns").alias("turns"))
    shared = shared.select(F.col("more_saved").alias("own_saved"), F.col("more_leaves").alias("own_leaves"), F.inline(F.slice("turns", F.lit(1), F.col("shared").cast("int"))))
    reported = shared.select("key", "own_saved", "own_leaves").unionByName(owners.select(nothing.alias("key"), "own_saved", "own_leaves"))
    reported = reported.groupBy(F.col("key").alias("at")).agg(*totals)

    parents = summed.select(_afresh("key", "parent_key"), F.col("conv_id").alias("parent_conv_id"))
    result = (
        summed.join(parents, F.col("above") == F.col("parent_key"))
        .join(reported, F.col("key") == F.col("at"), "left")
        .select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
            "n_convs",
            "n_children",
            (F.col("own_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("own_saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
        )
    )
    last = blocks.groupBy("conv_id").agg(F.max_by("after", "block").alias("end"))
    named = summed.select(_afresh("key", "end_key"), F.col("conv_id").alias("node"), "depth")
    ends = (
        ids.withColumnRenamed("conv_id", "member")
        .join(last, F.col("member") == F.col("conv_id"), "left")
        .select("member", F.coalesce("end", nothing).alias("end"))
        .join(named, F.col("end") == F.col("end_key"))
        .select(F.col("node").alias("conv_id"), "depth", "member")
    )
    return ConversationTree(result, ends)


def _join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per batch and node, with the ids of its members joined by commas."""
    for batch in batches:
        node = batch[["conv_id", "depth"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (node[1:] != node[:-1]).any(axis=1)]) if len(node) else np.zeros(0, int)
        ids = batch["member"].astype(str).tolist()
        texts = [",".join(ids[lo:hi]) for lo, hi in zip(starts, [*starts[1:], len(ids)], strict=True)]
        yield batch.iloc[starts].assign(ids=texts)


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the lists of each node, whose rows follow each other."""
    node, digest = None, None
    for batch in batches:
        done = []
        for conv_id, depth, ids in zip(batch["conv_id"], batch["depth"], batch["ids"], strict=True):
            if (conv_id, depth) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (conv_id, depth), hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 (lower-case hex) of the ids that end at each node, ascending and joined by commas.

    Many tasks join the ids of a common conversation into long texts first. One
    task then reads only these, one after the other.
    """
    listed = ends.repartitionByRange("conv_id", "depth", "member").sortWithinPartitions("conv_id", "depth", "member")
    listed = listed.mapInPandas(_join_ids, "conv_id long, depth long, member long, ids string")
    sorted_lists = listed.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member")
    return sorted_lists.mapInPandas(_digest, "conv_id long, depth long, ends_sha256 string")


def tree_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of `conversation_tree`, each with a digest of the conversations that end there."""
    tree = conversation_tree(turns, conversations)
    digests = end_digests(tree.ends).select(F.col("conv_id").alias("node"), F.col("depth").alias("at"), "ends_sha256")
    joined = tree.nodes.join(digests, (F.col("conv_id") == F.col("node")) & (F.col("depth") == F.col("at")), "left")
    return joined.select(*tree.nodes.columns, F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
