"""Clusters, quantiles and pairs against brute-force versions computed in Python."""

from __future__ import annotations

import math
import random

from ledgerlint.operators import duplicates
from ledgerlint.operators.components import connected_components
from ledgerlint.operators.duplicates import duplicate_clusters, near_duplicate_pairs
from ledgerlint.operators.joins import lookup_join
from ledgerlint.operators.quantiles import exact_group_quantile, robust_outliers
from ledgerlint.sources.storage import shared_dir

from .helpers import make_feed


def brute_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for node, group in pairs:
        groups.setdefault(group, []).append(node)
    for members in groups.values():
        if len(set(members)) > 1:
            for m in members[1:]:
                parent[find(m)] = find(members[0])
    out = {}
    for members in groups.values():
        if len(set(members)) > 1:
            for m in members:
                out[m] = None
    comps = {}
    for m in out:
        comps.setdefault(find(m), []).append(m)
    return {m: min(ms) for ms in comps.values() for m in ms}


def test_components_follow_long_chains(spark):
    shared_dir(spark)
    # A chain 1-2-...-40 through alternating groups, plus a separate pair and a singleton.
    pairs = [(i, f"g{i // 2}") for i in range(1, 41)] + [(i, f"h{(i + 1) // 2}") for i in range(1, 41)]
    pairs += [(100, "x"), (101, "x"), (200, "lonely")]
    random.Random(7).shuffle(pairs)
    df = spark.createDataFrame(pairs, "node long, group string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == brute_components(pairs)


def test_duplicate_clusters_match_union_find(spark, medium_tables):
    shared_dir(spark)
    feed = spark.read.parquet(f"{medium_tables}/order_feed.parquet")
    from ledgerlint.sources.feed import apply_missing_tokens

    feed = apply_missing_tokens(feed)
    got = {r["row_number"]: (r["cluster_id"], r["cluster_size"]) for r in duplicate_clusters(feed, "ORD[0-9]{10}").collect()}
    import re

    pairs = []
    for r in feed.select("row_number", "order_id", "customer_id", "order_date", "amount").collect():
        if r["order_id"] is not None and re.fullmatch(r"ORD[0-9]{10}", r["order_id"]) and "\n" not in r["order_id"]:
            pairs.append((r["row_number"], ("I", r["order_id"])))
        if r["customer_id"] is not None and r["order_date"] is not None and r["amount"] is not None:
            pairs.append((r["row_number"], ("T", r["customer_id"], r["order_date"], r["amount"])))
    expected = brute_components(pairs)
    sizes = {}
    for cid in expected.values():
        sizes[cid] = sizes.get(cid, 0) + 1
    assert got == {n: (c, sizes[c]) for n, c in expected.items()}


def test_exact_quantile_matches_sorting_with_ties_and_bracket_fallback(spark):
    rnd = random.Random(3)
    rows = [("big", float(rnd.choice([1, 2, 2, 3, 5, 8, 13]) + rnd.random() * (i % 3 == 0))) for i in range(5000)]
    rows += [("tiny", 4.0)] + [("pair", 1.0), ("pair", 9.0)]
    rows += [("same", 7.0)] * 300
    df = spark.createDataFrame(rows, "g string, v double")
    for p in (0.5, 0.9, 0.01):
        got = {r["g"]: (r["k"], r["q"]) for r in exact_group_quantile(df, "g", "v", p, "q", accuracy=50).collect()}
        for g in ("big", "tiny", "pair", "same"):
            vals = sorted(v for gg, v in rows if gg == g)
            k = len(vals)
            assert got[g] == (k, vals[max(1, math.ceil(p * k)) - 1]), (g, p)


def test_robust_outliers(spark):
    rows = [("c", i, 100.0 + (i % 5)) for i in range(30)] + [("c", 99, 1000.0), ("d", 1, 5.0)]
    df = spark.createDataFrame(rows, "customer_id string, row_number long, x double")
    got = robust_outliers(df, "customer_id", "x", min_count=20).collect()
    assert [(r["row_number"], r["median_value"], r["mad"]) for r in got] == [(99, 102.0, 1.0)]


def test_near_duplicate_pairs(spark):
    df = make_feed(
        spark,
        {"order_id": "ORD0000000001", "amount": "12.5"},
        {"order_id": "ORD0000000002", "amount": "12.50"},
        {"order_id": "ORD0000000003", "amount": "1250e-2"},
        {"order_id": "ORD0000000003", "amount": "12.5"},
        {"order_id": "ORD0000000004", "amount": "12.5", "customer_id": "CUST00000002"},
        {"order_id": None, "amount": "12.5"},
    )
    got = sorted((r["row_number_a"], r["row_number_b"]) for r in near_duplicate_pairs(df).collect())
    assert got == [(2, 3), (2, 4), (2, 5), (3, 4), (3, 5)]


def test_resent_content_is_looked_up_by_a_short_key(spark, monkeypatch):
    lookups = []

    def kept(probe, lookup, *rest):
        lookups.append(lookup)
        return lookup_join(probe, lookup, *rest)

    monkeypatch.setattr(duplicates, "lookup_join", kept)
    long = "made-up note " * 100
    df = make_feed(spark, {"note": long}, {"note": long}, {"note": None}, {"note": "null "}, {"note": None}, {"note": long + "."})
    got = duplicates.repeated_content(df, ["order_id", "note"]).select("row_number", "original_row_number")
    assert sorted(map(tuple, got.collect())) == [(3, 2), (6, 4)]
    assert max(len(row["_content"]) for row in lookups[0].collect()) <= 64
