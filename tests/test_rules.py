"""Unit cases of the order rules, one defect at a time, and their edge cases.

Every record here is made up for the tests, most of them damaged on purpose.
"""

from ledgerlint.operators import validation as V
from ledgerlint.plans.feed_queries import VALID_ORDER_COLUMNS
from ledgerlint.plans.presets import ORDER_FIELDS, order_rules

from .helpers import make_feed


def run(df):
    return V.validate(df, order_rules(), ORDER_FIELDS, VALID_ORDER_COLUMNS, persist=False)


def fired(spark, *overrides):
    return {r["rule_name"] for r in run(make_feed(spark, *overrides)).log.collect()}


def fired_each(spark, *cases):
    """Rules fired per case, all cases validated together in one feed.

    Each case gets its own order ID unless it sets one, so the cases cannot
    interact through the duplicate rule.
    """
    overrides = [{"order_id": f"ORD{9000000000 + i:010d}", **case} for i, case in enumerate(cases)]
    names = {i: set() for i in range(len(cases))}
    for r in run(make_feed(spark, *overrides)).log.collect():
        names[r["row_number"] - 2].add(r["rule_name"])
    return [names[i] for i in range(len(cases))]


def test_each_rule_fires_alone(spark):
    cases = {
        "NULL_ORDER_DATE": {"order_date": "#N/A"},
        "NULL_CUSTOMER_ID": {"customer_id": "null"},
        "NULL_AMOUNT": {"amount": "nan"},
        "INVALID_ORDER_ID": {"order_id": "ORD12"},
        "INVALID_DATE": {"order_date": "2025-02-29"},
        "FUTURE_DATE": {"order_date": "2027-1-1"},
        "NEGATIVE_AMOUNT": {"amount": "-0.01"},
        "AMOUNT_NOT_NUMERIC": {"amount": "12 EUR"},
        "INVALID_STATUS": {"status": "SHIPPED"},
    }
    assert fired_each(spark, {}, {"order_date": "2026-9-1"}, *cases.values()) == [set(), set(), *[{name} for name in cases]]


def test_outputs_add_up_when_a_record_fails_several_rules(spark):
    changes = [{"amount": "0", "status": "lost", "customer_id": None}, {}, {"order_date": "soon", "amount": "?"}]
    df = make_feed(spark, *[{"order_id": f"ORD{i:010d}", **change} for i, change in enumerate(changes)])
    result = run(df)
    assert result.log.count() == 5
    assert V.assert_conserved(df, result.valid, result.log) == {"total_records": 3, "valid_records": 1, "failed_records": 2}


def test_missing_tokens_and_byte_exact_status(spark):
    cases = [
        ({"amount": "NA"}, {"NULL_AMOUNT"}),
        ({"amount": ""}, {"NULL_AMOUNT"}),
        ({"customer_id": " "}, set()),
        ({"amount": "NaN "}, {"AMOUNT_NOT_NUMERIC"}),
        ({"status": None}, {"INVALID_STATUS"}),
        ({"status": "shipped"}, {"INVALID_STATUS"}),
        ({"status": "Cancelled\t"}, {"INVALID_STATUS"}),
    ]
    assert fired_each(spark, *[c for c, _ in cases]) == [e for _, e in cases]


def test_null_order_id_passes_every_rule(spark):
    result = run(make_feed(spark, {"order_id": None}, {"order_id": None}))
    assert result.log.count() == 0 and result.valid.count() == 2


def test_repeated_malformed_ids_are_invalid_not_duplicates(spark):
    assert [r["rule_name"] for r in run(make_feed(spark, {"order_id": "ORD77"}, {"order_id": "ORD77"})).log.collect()] == [
        "INVALID_ORDER_ID",
        "INVALID_ORDER_ID",
    ]


def test_first_copy_keeps_its_id_even_when_it_fails_another_rule(spark):
    log = run(make_feed(spark, {"amount": "-1"}, {})).log.collect()
    assert sorted((r["row_number"], r["rule_name"]) for r in log) == [(2, "NEGATIVE_AMOUNT"), (3, "DUPLICATE_ORDER_ID")]


def test_earlier_row_number_wins_whatever_the_input_order(spark):
    df = make_feed(spark, {"row_number": 10}, {"row_number": 4}, {"row_number": 7})
    log = run(df.repartition(3)).log.collect()
    assert sorted(r["row_number"] for r in log) == [7, 10]


def test_id_date_and_amount_edge_cases(spark):
    cases = [({"order_id": v}, {"INVALID_ORDER_ID"}) for v in ("ORD0000000001\n", "ORD00000000012", "ord0000000001")]
    cases += [({"order_date": "2026-3-1"}, set())]
    cases += [({"order_date": v}, {"INVALID_DATE"}) for v in ("2026-02-30", "2026", "2026-03-01T10:00")]
    cases += [({"order_date": v}, {"FUTURE_DATE"}) for v in ("2026-09-02", "9999-12-31")]
    cases += [({"amount": v}, set()) for v in ("0.001", "1e3", "+5", ".5")]
    cases += [({"amount": v}, {"AMOUNT_NOT_NUMERIC"}) for v in ("1d", "0x1p3", "1,000", "12abc", "inf")]
    assert fired_each(spark, *[c for c, _ in cases]) == [e for _, e in cases]


def test_empty_input_lists_every_rule_with_zero(spark):
    empty = make_feed(spark, {}).limit(0)
    summary = run(empty).summary.collect()
    assert [(r["rule_id"], r["failed_count"]) for r in summary] == [(f"R{i:02d}", 0) for i in range(1, 11)]


def test_at_most_five_flags_per_row(spark):
    # The second record repeats the first one's ID and misses three fields and its status.
    df = make_feed(spark, {}, {"order_date": None, "customer_id": None, "amount": None, "status": None})
    names = {r["rule_name"] for r in run(df).log.where("row_number = 3").collect()}
    assert names == {"NULL_ORDER_DATE", "NULL_CUSTOMER_ID", "NULL_AMOUNT", "DUPLICATE_ORDER_ID", "INVALID_STATUS"}
