"""Validation dataflow: flag every record, then split valid rows from violations.

`flag_rows` adds one never-null boolean per rule in a single projection, so
all row rules share one scan and one whole-stage-codegen stage. The only rule
shape that compares records (`KeepFirstRule`) is evaluated as a pre-aggregated
lookup: the smallest order value of every key carried by two or more eligible
records is computed with a map-side-combined aggregate and joined back. The
heaviest keys of that lookup are broadcast and the rest joined as Spark
chooses (`joins.lookup_join`), so a key on a third of the rows never lands in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlint.operators.joins import lookup_join
from ledgerlint.operators.rules import KeepFirstRule, Rule, RowRule


def _scoped_key(rule: KeepFirstRule) -> Column:
    """The key compared by a keep-first rule, as text; with a scope, each value follows its length, so that no two keys look alike."""
    if not rule.scope:
        return F.col(rule.key).cast("string")
    texts = [F.col(c).cast("string") for c in (*rule.scope, rule.key)]
    return F.concat(*[F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts])


def first_occurrences(population: DataFrame, rule: KeepFirstRule) -> DataFrame:
    """Keys carried by two or more eligible records, with the smallest order value.

    Columns: key, first_order, copies. Combined map-side, so a hot key costs one
    partial row per task before the shuffle.
    """
    return (
        population.where(rule.eligible)
        .groupBy(_scoped_key(rule).alias("key"))
        .agg(F.min(rule.order_by).alias("first_order"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def _keep_first_flag(df: DataFrame, rule: KeepFirstRule, population: DataFrame, tag: str) -> DataFrame:
    """Add the rule's flag by looking up each eligible record's first order value.

    Ineligible records can never match; they get a per-record filler key, so
    they spread over the shuffle instead of all hashing to the partition of
    null, and hot keys are broadcast (see `joins.lookup_join`).
    """
    eligible = F.coalesce(rule.eligible, F.lit(False))
    probe_key = F.when(eligible, _scoped_key(rule)).otherwise(
        F.concat(F.lit("\u0001"), F.col(rule.order_by).cast("string"))
    )
    lookup = first_occurrences(population, rule).withColumnRenamed("first_order", f"_first{tag}")
    joined = lookup_join(df, lookup, probe_key, "key", "copies", F.col(rule.order_by))
    fails = F.coalesce(
        eligible & F.col(f"_first{tag}").isNotNull() & (F.col(rule.order_by) > F.col(f"_first{tag}")), F.lit(False)
    )
    return joined.withColumn(rule.flag_column, fails).drop(f"_first{tag}")


def flag_rows(df: DataFrame, rules: Sequence[Rule], population: DataFrame | None = None) -> DataFrame:
    """Add one boolean column per rule (`rule.flag_column`), true when the row fails.

    Every rule sees every row. Keep-first rules compare against `population`
    (default: `df` itself), so a subset can be judged against a whole table.
    Flags are never null: a test on a missing or unparsed value is false unless
    the rule itself says a missing value fails. The plan is one projection for
    all row rules, one lookup join per keep-first rule and a final projection.
    """
    population = df if population is None else population
    row_flags = [F.coalesce(r.fails, F.lit(False)).alias(r.flag_column) for r in rules if isinstance(r, RowRule)]
    out = df.select("*", *row_flags)
    for i, rule in enumerate(r for r in rules if isinstance(r, KeepFirstRule)):
        out = _keep_first_flag(out, rule, population, str(i))
    return out.select(*[F.col(c) for c in df.columns], *[F.col(r.flag_column) for r in rules])


def any_failed(rules: Sequence[Rule]) -> Column:
    """True when the flagged row fails at least one rule."""
    out = F.lit(False)
    for rule in rules:
        out = out | F.col(rule.flag_column)
    return out


def violations(
    flagged: DataFrame,
    rules: Sequence[Rule],
    payload: Sequence[str],
    key: str = "row_number",
) -> DataFrame:
    """One row per failed (record, rule): key, rule_id, rule_name, dimension, payload.

    Built with one generator over the failing rows only, so the log costs one
    narrow pass and no shuffle.
    """
    entries = F.array_compact(
        F.array(
            *[
                F.when(
                    F.col(r.flag_column),
                    F.struct(
                        F.lit(r.rule_id).alias("rule_id"),
                        F.lit(r.rule_name).alias("rule_name"),
                        F.lit(r.dimension).alias("dimension"),
                    ),
                )
                for r in rules
            ]
        )
    )
    return (
        flagged.where(any_failed(rules))
        .select(key, F.inline(entries), *payload)
    )


def valid_rows(flagged: DataFrame, rules: Sequence[Rule], columns: Sequence[str]) -> DataFrame:
    """Rows that fail no rule, with `columns` unchanged."""
    return flagged.where(~any_failed(rules)).select(*columns)


def rule_summary(flagged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Failed-row count per rule, in suite order, zeros included.

    One global aggregate with a conditional count per rule, turned into one row
    per rule; an empty input still lists every rule with 0.
    """
    counts = flagged.agg(*[F.count_if(F.col(r.flag_column)).alias(r.flag_column) for r in rules])
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(r.rule_id).alias("rule_id"),
                        F.lit(r.rule_name).alias("rule_name"),
                        F.lit(r.dimension).alias("dimension"),
                        F.col(r.flag_column).cast("long").alias("failed_count"),
                    )
                    for r in rules
                ]
            )
        )
    )


def rule_hits(flagged: DataFrame, rule: Rule, payload: Sequence[str], key: str = "row_number") -> DataFrame:
    """The failing rows of one rule in violation-log form."""
    return flagged.where(F.col(rule.flag_column)).select(
        key,
        F.lit(rule.rule_id).alias("rule_id"),
        F.lit(rule.rule_name).alias("rule_name"),
        F.lit(rule.dimension).alias("dimension"),
        *payload,
    )


class ConservationError(AssertionError):
    """Raised when total records differ from valid plus distinct failed records."""


@dataclass
class ValidationResult:
    """The three outputs of a validation, sharing one flagged frame."""

    flagged: DataFrame
    valid: DataFrame
    log: DataFrame
    summary: DataFrame
    rules: Sequence[Rule]

    def release(self) -> None:
        self.flagged.unpersist()


def validate(
    df: DataFrame,
    rules: Sequence[Rule],
    payload: Sequence[str],
    valid_columns: Sequence[str],
    key: str = "row_number",
    population: DataFrame | None = None,
    persist: bool = True,
) -> ValidationResult:
    """Flag `df` once and derive valid rows, violation log and rule summary.

    The input is not changed. With `persist`, the flagged frame is kept in
    memory and on disk so the three outputs reuse it; lost blocks are
    recomputed from the deterministic lineage.
    """
    flagged = flag_rows(df, rules, population)
    if persist:
        flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    return ValidationResult(
        flagged=flagged,
        valid=valid_rows(flagged, rules, valid_columns),
        log=violations(flagged, rules, payload, key),
        summary=rule_summary(flagged, rules),
        rules=rules,
    )


def conservation(source: DataFrame, valid: DataFrame, log: DataFrame, key: str = "row_number") -> DataFrame:
    """One row: total_records, valid_records, failed_records (distinct log keys)."""
    from ledgerlint.operators.combine import one_row

    return one_row(
        source.agg(F.count(F.lit(1)).alias("total_records")),
        valid.agg(F.count(F.lit(1)).alias("valid_records")),
        log.agg(F.count_distinct(key).alias("failed_records")),
    )


def assert_conserved(source: DataFrame, valid: DataFrame, log: DataFrame, key: str = "row_number") -> dict:
    """Fail unless total = valid + distinct failed; returns the three counts."""
    row = conservation(source, valid, log, key).first()
    counts = row.asDict()
    if counts["total_records"] != counts["valid_records"] + counts["failed_records"]:
        raise ConservationError(
            "record counts do not add up: %(total_records)d != %(valid_records)d + %(failed_records)d" % counts
        )
    return counts
