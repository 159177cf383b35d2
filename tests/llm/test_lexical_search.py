from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerlint.llm.lexical_search import search

DOCS = "doc_id long, text string, score string, rank string"
QUERIES = "item_id string, text string, score int"


def terms_of(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def ranked(docs, queries, k):
    """Every document scored for every query."""
    counts = [(number, Counter(terms_of(text))) for number, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = set()
    for name, text in queries:
        scores = []
        for number, held in counts:
            m = 10 + 90 * held.total() * n_docs // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 8 * m)) for t in set(terms_of(text)) if held[t])
            scores.append((-score, number))
        out |= {(name, rank, number, -score) for rank, (score, number) in enumerate(sorted(scores)[:k], 1) if score}
    return out


@pytest.mark.parametrize(("block_words", "held_terms"), [(1 << 18, 1 << 21), (25, 50)])
def test_search_equals_scoring_every_document(spark, block_words, held_terms):
    draw = random.Random(3)
    words = [f"w{n}" for n in range(60)] + ["É", "x9", "THE"]
    weights = [1 / (n + 1) for n in range(len(words))]
    docs = [(number, " ".join(draw.choices(words, weights, k=draw.choice([0, 1, 5, 40, 300])))) for number in range(400)]
    docs += [(1000 + number, docs[7][1]) for number in range(50)]  # equal scores
    queries = [(f"q{number}", "-".join(draw.sample(words, 9))) for number in range(12)]
    got = search(
        spark.createDataFrame([(*d, "x", None) for d in docs], DOCS).repartition(3),
        spark.createDataFrame([(*q, 1) for q in queries], QUERIES),
        k=5, block_words=block_words, held_terms=held_terms,
    )
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == ranked(docs, queries, 5)


def test_odd_rows(spark):
    # Made up: null and empty texts, a null id, repeated rows, a very long text and repeated queries.
    docs = [(1, "Apple pie"), (1, "Apple pie"), (None, "apple PIE"), (2, None), (3, ""), (4, "pear " * 100_000 + "apple"), (5, "ä b")]
    found = search(spark.createDataFrame([(*d, "x", None) for d in docs], DOCS), spark.createDataFrame([("a", "apple", 1), ("a", "apple", 1), ("b", None, 1), ("c", "zzz", 1), (None, "ä!", 1)], QUERIES))
    rows = sorted((tuple(r)[:3] for r in found.collect()), key=str)
    assert rows == sorted([("a", 1, 1), ("a", 2, 1), ("a", 3, None), ("a", 4, 4)] * 2 + [(None, 1, 5)], key=str)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a", "", "")], DOCS), spark.createDataFrame([("a", "a", 1)], QUERIES)
    assert search(docs.limit(0), queries).count() == search(docs, queries.limit(0)).count() == search(docs, queries.where("false")).count() == 0
