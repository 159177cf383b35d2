from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlint.llm.conversation_tree import conversation_tree, end_digests, tree_report

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_nodes(paths):
    """(conv_id, depth): parent, members, children, leaves and saved words, from lists of (role, text)."""
    members = defaultdict(list)
    for conv_id, turns in sorted(paths.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = {path: sum(other[:-1] == path for other in members if other) for path in members}
    out = {}
    for path, ids in members.items():
        below = [other for other in members if other[: len(path)] == path]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other)
        parent = members[path[:-1]][0] if path else None
        out[ids[0], len(path)] = (parent, len(ids), children[path], sum(not children[other] for other in below), saved)
    return out


def nodes_of(tree):
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in tree.nodes.collect()}


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_tree_equals_comparing_all_beginnings(spark, block_turns):
    # Made-up turns from a tiny vocabulary, so that many conversations share a beginning or are equal.
    draw = random.Random(5)
    paths = {c: [(draw.choice("ua"), draw.choice(["yes", "no no"])) for _ in range(draw.choice([1, 2, 4, 5, 9]))] for c in range(60)}
    paths |= {100 + c: paths[0] for c in range(30)}
    rows = [(c, place, role, text, "x") for c, turns in paths.items() for place, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    tree = conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), block_turns=block_turns)
    assert nodes_of(tree) == plain_nodes(paths)
    ends = {r.member: (r.conv_id, r.depth) for r in tree.ends.collect()}
    assert {m: depth for m, (_, depth) in ends.items()} == {c: len(turns) for c, turns in paths.items()}
    assert all(paths[m][:depth] == paths[node][:depth] and node <= m for m, (node, depth) in ends.items())


def test_odd_conversations(spark):
    # Made up: null order, role and text, equal turn numbers, rows without an id, a very long text and ids without turns.
    rows = [
        (1, 0, "u", "hi", None), (1, None, None, None, None),
        (2, 7, "u", "hi", None), (2, 3, "", "", None),
        (3, 1, "a", "x", None), (3, 1, "u", "y", None),
        (4, 1, "u", "y", None), (4, 1, "a", "x", None),
        (None, 1, "u", "hi", None), (5, 0, "u", "word " * 200_000, None), (6, 0, "u", "word " * 200_000, None),
    ]
    tree = conversation_tree(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(9,), (9,), (None,), (1,)], "conv_id long"))
    got = nodes_of(tree)
    assert got[1, 0] == (None, 7, 3, 3, 200_000 + 1 + 2)
    assert got[1, 2] == (1, 2, 0, 1, 1) and got[3, 2][1] == 2 and got[5, 1] == (1, 2, 0, 1, 200_000)
    assert {tuple(r) for r in tree.ends.where("depth = 0").collect()} == {(1, 0, 9)}


def test_no_conversations(spark):
    assert tree_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digest_of_a_long_list_of_ends(spark):
    ends = spark.range(30_000).select(F.lit(0).cast("long").alias("conv_id"), F.lit(2).cast("long").alias("depth"), F.col("id").alias("member"))
    got = end_digests(ends.repartition(4)).collect()
    assert [tuple(r) for r in got] == [(0, 2, hashlib.sha256(",".join(map(str, range(30_000))).encode()).hexdigest())]
