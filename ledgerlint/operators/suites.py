"""Comparing rule suites, and proposing one for a table that has none."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerlint.functions.parsing import as_date, as_number
from ledgerlint.operators.rules import Rule, RowRule, keep_first_unique, not_null, valid_date
from ledgerlint.operators.validation import flag_rows
from ledgerlint.sources.storage import shared_dir

DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def failed_rule_ids(flags: Iterable[tuple[str, str]]) -> Column:
    """The IDs, ascending, of the rules whose flag is true. `flags`: pairs of rule ID and flag column."""
    ids = [F.when(F.col(flag), F.lit(rule_id)) for rule_id, flag in flags]
    return F.array_sort(F.array_compact(F.array(*ids).cast("array<string>")))


def compare_suites(records: DataFrame, old: Sequence[Rule], new: Sequence[Rule], key: str = "row_number") -> DataFrame:
    """Records that fail other rules under `new` than under `old`, with both lists and the kind of change.

    Rules are told apart by ID. A rule object that both suites hold is
    evaluated once, so a small change costs little more than one validation.
    """
    stand_ins = {rule: replace(rule, rule_id=f"suite_rule_{n}") for n, rule in enumerate(dict.fromkeys([*old, *new]))}
    failed = lambda suite: failed_rule_ids((rule.rule_id, stand_ins[rule].flag_column) for rule in suite)
    compared = flag_rows(records, list(stand_ins.values())).select(key, failed(old).alias("old_rules"), failed(new).alias("new_rules"))
    change = F.when(F.size("new_rules") == 0, "NOW_VALID").when(F.size("old_rules") == 0, "NOW_FAILED").otherwise("OTHER_RULES")
    return compared.where(F.col("old_rules") != F.col("new_rules")).withColumn("change", change)


def shape(value: Column) -> Column:
    """The text with 9 for each digit, A for each upper-case and a for each lower-case ASCII letter."""
    return F.translate(value, DIGITS + UPPER + LOWER, "9" * 10 + "A" * 26 + "a" * 26)


def _not_positive(value: Column) -> Column:
    return ~F.coalesce(as_number(value) > 0, F.lit(False))


def propose_rules(records: DataFrame, columns: Sequence[str], most_failed: float = 0.05, least_share: float = 0.01) -> DataFrame:
    """Rules that at most `most_failed` of a column's checked values break, with the numbers of both.

    NOT_NULL checks every record, the others only values that are present:
    UNIQUE (all but the first of equal values fail), FORMAT (the commonest
    shape), ONE_OF (values that make up at least `least_share`), VALID_DATE and
    POSITIVE. Each distinct value is looked at once, weighted by its count.
    A column without any checked value gets no rule.
    """
    shared_dir(records.sparkSession)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    values = records.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count("*").alias("n")).checkpoint()
    present = values.where("value is not null")
    failing = lambda fails: F.coalesce(F.sum(F.when(fails, F.col("n"))), F.lit(0))
    value = F.col("value")
    figures = values.groupBy("column_name").agg(
        F.sum("n").alias("records"),
        failing(value.isNotNull()).alias("present"),
        failing(value.isNull()).alias("missing"),
        F.count("value").alias("distinct"),
        failing(value.isNotNull() & as_date(value).isNull()).alias("no_date"),
        failing(value.isNotNull() & _not_positive(value)).alias("not_positive"),
    )
    shapes = present.groupBy("column_name", shape(value).alias("shape")).agg(F.sum("n").alias("n"))
    commonest = shapes.groupBy("column_name").agg(F.min(F.struct((-F.col("n")).alias("less"), "shape")).alias("top"))
    # At most 1 / least_share values of a column are common, so the list is short.
    sizes = figures.select("column_name", "present")
    common = (
        present.join(F.broadcast(sizes), "column_name").where(F.col("n") >= F.lit(least_share) * F.col("present"))
        .groupBy("column_name").agg(F.array_sort(F.collect_list("value")).alias("common"), F.sum("n").alias("in_common"))
    )
    none = F.array().cast("array<string>")

    def rule(name: str, checked: str, failed: Column, detail: Column = none) -> Column:
        return F.struct(F.lit(name).alias("rule"), detail.alias("detail"), F.col(checked).alias("checked_count"), failed.cast("long").alias("failed_count"))

    rules = F.array(
        rule("NOT_NULL", "records", F.col("missing")),
        rule("UNIQUE", "present", F.col("present") - F.col("distinct")),
        rule("FORMAT", "present", F.col("present") + F.col("top.less"), F.array("top.shape")),
        rule("ONE_OF", "present", F.col("present") - F.coalesce("in_common", F.lit(0)), F.coalesce("common", none)),
        rule("VALID_DATE", "present", F.col("no_date")),
        rule("POSITIVE", "present", F.col("not_positive")),
    )
    joined = figures.join(commonest, "column_name", "left").join(common, "column_name", "left")
    kept = (F.col("checked_count") > 0) & (F.col("failed_count") <= F.lit(most_failed) * F.col("checked_count"))
    return joined.select("column_name", F.inline(rules)).where(kept)


def proposed_suite(proposals: Iterable[Row], order_by: str = "row_number") -> list[Rule]:
    """Rules that a validation can apply, from collected rows of `propose_rules`, numbered P01, P02 and so on."""
    suite: list[Rule] = []
    for number, row in enumerate(sorted(proposals, key=lambda r: (r["column_name"], r["rule"])), 1):
        column, kind, detail = row["column_name"], row["rule"], list(row["detail"])
        rule_id, name, value = f"P{number:02d}", f"{column}_{kind}".upper(), F.col(column)
        if kind == "NOT_NULL":
            suite.append(not_null(rule_id, name, "Completeness", column))
        elif kind == "UNIQUE":
            suite.append(keep_first_unique(rule_id, name, "Uniqueness", column, order_by=order_by))
        elif kind == "VALID_DATE":
            suite.append(valid_date(rule_id, name, "Validity", column))
        else:
            fails = {"FORMAT": lambda: shape(value) != detail[0], "ONE_OF": lambda: ~value.isin(detail), "POSITIVE": lambda: _not_positive(value)}[kind]()
            suite.append(RowRule(rule_id, name, "Validity", value.isNotNull() & fails))
    return suite
