from __future__ import annotations

import random
from collections import defaultdict

import pytest

from ledgerlint.llm.source_mixing import plan_mixture, training_order

DOCS = "doc_id long, text string, source string, size string, place int"
SCHEDULES = "source string, weights array<double>"


def shared_out(sizes, weights, share, most):
    """Words due from each source: what full sources can't give goes to the others, again and again."""
    left, due, full = share * sum(sizes.values()), {s: 0.0 for s in sizes}, set()
    while left > 1e-9 and len(full) < sum(w > 0 for w in weights.values()):
        scale = left / sum(w for s, w in weights.items() if s not in full)
        left = 0.0
        for s, w in weights.items():
            if s not in full:
                due[s] += scale * w
                if due[s] >= most * sizes[s]:
                    left += due[s] - most * sizes[s]
                    due[s] = most * sizes[s]
                    full.add(s)
    return due


@pytest.fixture(scope="module")
def mixed(spark):
    draw = random.Random(9)
    docs = [(n, "w " * min(int(draw.paretovariate(1)) * 3, 3000), draw.choice(["a"] * 6 + ["b", "b", "c", "d", None]), None, 1) for n in range(6000)]
    schedules = {"a": [4.0, 0.0, 2.0], "b": [0.0, 6.0], "c": [1.0, 1.0], None: [0.0, 0.0, 3.0]}
    frame = spark.createDataFrame(docs, DOCS)
    plan = plan_mixture(frame.repartition(7), spark.createDataFrame(list(schedules.items()), SCHEDULES)).cache()
    return frame, schedules, plan, plan.collect()


def test_sources_give_their_targets(mixed):
    frame, _, _, rows = mixed
    texts = {r.doc_id: r for r in frame.collect()}
    assert {r.doc_id: r["size"] for r in rows} == {n: len(r.text.split()) for n, r in texts.items()} and len(rows) == len(texts)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert r.copies == len(r.positions) and 0 <= r.copies <= 2 and r.source == texts[r.doc_id].source
    due = shared_out(sizes, {"a": 1.5, "b": 3.0, "c": 1.0, None: 0.75, "d": 0.0}, 1.5, 2)
    for source in sizes:
        assert target[source] == pytest.approx(due[source]) and abs(taken[source] - due[source]) <= 0.001 * sizes[source] + 3
    assert all(r.source_size == sizes[r.source] for r in rows)


def test_words_come_when_they_are_due(mixed):
    _, schedules, _, rows = mixed
    for source, weights in schedules.items():
        given = sorted((p, r["size"]) for r in rows if r.source == source for p in r.positions)
        total, n = sum(size for _, size in given), len(weights) - 1
        area = lambda at: sum((lambda x: weights[k] * x + (weights[k + 1] - weights[k]) * x * x * n / 2)(min(max(at - k / n, 0), 1 / n)) for k in range(n))
        for at in (0.1, 0.3, 0.5, 0.7, 0.9):
            assert sum(size for p, size in given if p <= at) / total == pytest.approx(area(at) / area(1), abs=0.05)


def test_training_order_and_reruns(spark, mixed):
    frame, schedules, plan, rows = mixed
    order = training_order(frame, plan).collect()
    assert len(order) == sum(r.copies for r in rows) and [r.position for r in order] == sorted(r.position for r in order)
    again = plan_mixture(frame.repartition(3), spark.createDataFrame(list(schedules.items()), SCHEDULES).repartition(2))
    assert {tuple(map(str, r)) for r in again.collect()} == {tuple(map(str, r)) for r in rows}


def test_odd_rows(spark):
    # Made up: null and empty texts, ids beyond 2^53 beside a null id, repeated rows and one very long text.
    big = 2**60 + 1
    docs = [(big, "a b", "s", None, 1), (None, "a b", "s", None, 1), (big, "a b", "s", None, 1), (3, None, "s", None, 1), (4, "", "t", None, 1), (5, "x " * 300_000, None, None, 1)]
    schedules = spark.createDataFrame([("s", [1.0, 1.0]), ("t", [1.0, 1.0]), (None, [1.0, 1.0]), ("unused", [1.0, 1.0])], SCHEDULES)
    rows = plan_mixture(spark.createDataFrame(docs, DOCS), schedules).collect()
    assert sorted((str(r.doc_id), r["size"]) for r in rows) == sorted([(str(big), 2), ("None", 2), (str(big), 2), ("3", 0), ("4", 0), ("5", 300_000)])
    assert {r.copies for r in rows if r["size"] == 2} == {2}


def test_empty_tables(spark):
    docs, schedules = spark.createDataFrame([(1, "a", "s", None, 1)], DOCS), spark.createDataFrame([("s", [1.0, 1.0])], SCHEDULES)
    assert plan_mixture(docs.limit(0), schedules).count() == 0
    assert [(r.copies, r.target) for r in plan_mixture(docs, schedules.limit(0)).collect()] == [(0, 0.0)]
