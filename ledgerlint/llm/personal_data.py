"""Find personal data in texts, from known forms to identifiers that only their context gives away.

E-mail addresses, IP addresses, card and phone numbers have known forms. They
are the seeds. The words that stand before seeds become patterns; a pattern is
trusted by the share of identifier-like tokens after it that are known. Tokens
after trusted patterns become known in turn, and the next round scores the
patterns again, until a round finds no new token. All of it is Spark SQL: texts
are read once, in time that grows with their length, and only the tokens that
contain digits go into the graph of patterns and tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.sources.storage import shared_dir

#: Known forms. Each may start only where no longer match can, which keeps long runs of letters or digits linear to search.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
#: A token that could be an identifier: no white space, at least one digit.
TOKEN = r"(?<![A-Za-z0-9._%+@-])[A-Za-z._%+@-]*+[0-9][A-Za-z0-9._%+@-]*+"
DISCOVERED = "identifier"
#: Characters that a discovered identifier has at least. Shorter tokens are mostly plain numbers.
MIN_LENGTH = 6

#: Share of known tokens that makes a pattern, and mean pattern score that makes a token, trusted.
TRUST = 0.8
#: Unknown tokens that every pattern is charged with, so that rare patterns are not trusted.
PRIOR = 2

#: Numbers that are added up together before their total joins those of earlier ones.
BLOCK = 128

_SPAN = "struct<kind: string, start: int, end: int, value: string, pattern: string>"


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number, what `combine` makes of 0 and all numbers before it.

    Spark copies a growing list at each step. So blocks of numbers are combined
    by themselves first, and each block is then joined to what came before it.
    """
    grown = lambda so_far, number: F.concat(so_far, F.array(combine(F.element_at(so_far, -1), number)))
    start = F.array(F.lit(0))

    def in_blocks(held: Column) -> Column:
        places = lambda k: F.filter(F.sequence(k * BLOCK, k * BLOCK + BLOCK - 1), lambda place: place < F.size(held))
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(held) / BLOCK).cast("int")), lambda k: F.aggregate(places(k), start, lambda so_far, place: grown(so_far, F.get(held, place))))

    def joined(blocks: Column) -> Column:
        before = F.aggregate(blocks, start, lambda so_far, block: grown(so_far, F.element_at(block, -1)))
        return _given(before, lambda held: F.flatten(F.transform(blocks, lambda block, k: F.transform(F.slice(block, F.lit(1), F.size(block) - 1), lambda number: combine(F.get(held, k), number)))))

    return _given(_given(numbers, in_blocks), joined)


def find_all(text: Column, pattern: str, kind: str) -> Column:
    """Every match as (kind, start, end, value, pattern), in code points, end exclusive.

    The pattern is the word, or the key and its sign, right before the match, in
    lower case; empty at the beginning of a text. It reaches back to the match before at most.
    """

    def spans(parts: Column) -> Column:
        sizes = F.transform(parts, lambda part: F.length(part["before"]) + F.coalesce(F.length(part["found"]), F.lit(0)))

        def placed(part: Column, k: Column, starts: Column) -> Column:
            start = F.get(starts, k) + F.length(part["before"])
            near = F.concat(F.coalesce(F.get(parts, k - 1)["found"], F.lit("")), part["before"])
            word = F.lower(F.regexp_extract(near, r"(?<!\S)(\S++)\s*+\z", 1))
            return F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(part["found"])).alias("end"), part["found"].alias("value"), word.alias("pattern"))

        return _given(_running(sizes, lambda a, b: a + b), lambda starts: F.transform(parts, lambda part, k: placed(part, k, starts)))

    zipped = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("before"))
    return F.filter(_given(zipped, spans), lambda span: span["value"].isNotNull()).cast(f"array<{_SPAN}>")


def apart_from(tokens: Column, known: Column) -> Column:
    """The tokens that overlap no known span. Tokens don't overlap each other.

    Tokens go by their end and known spans by their start. So all known spans
    that begin before a token ends come before it, and the furthest end among them decides.
    """
    placed = lambda spans, at, is_known: F.transform(spans, lambda s: F.struct(s[at].alias("at"), F.lit(is_known).alias("is_known"), s.alias("span")))

    def free(items: Column) -> Column:
        ends = F.transform(items, lambda item: F.when(item["is_known"], item["span"]["end"]).otherwise(0))
        return _given(_running(ends, F.greatest), lambda covered: F.filter(items, lambda item, k: ~item["is_known"] & (item["span"]["start"] >= F.get(covered, k))))

    merged = F.sort_array(F.concat(placed(tokens, "end", False), placed(known, "start", True)))
    return F.when(F.size(known) > 0, F.transform(_given(merged, free), lambda item: item["span"])).otherwise(tokens)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check."""

    def weighed(digit: Column, place: Column) -> Column:
        number = F.coalesce(digit.try_cast("int"), F.lit(0))
        doubled = number * 2
        return F.when(place % 2 == 0, number).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))

    figures = F.transform(F.split(F.reverse(_digits(value)), ""), weighed)
    return F.aggregate(figures, F.lit(0), lambda total, figure: total + figure) % 10 == 0


def known_spans(text: Column) -> Column:
    """All personal data of known form in a text that is not null, by kind, then start."""
    none = F.array().cast(f"array<{_SPAN}>")
    ips = F.filter(find_all(text, IP, "ip"), lambda s: F.forall(F.split(s["value"], r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False))))
    cards = F.filter(find_all(text, CARD, "card"), lambda s: _luhn(s["value"]))
    phones = F.filter(find_all(text, PHONE, "phone"), lambda s: F.length(_digits(s["value"])).between(8, 15))
    return F.concat(
        F.when(text.contains("@"), find_all(text, EMAIL, "email")).otherwise(none),
        F.when(text.rlike(r"[0-9]\.[0-9]"), ips).otherwise(none),
        F.when(text.rlike(r"[0-9][0-9\x20-]{14}"), cards).otherwise(none),
        F.when(text.contains("+"), phones).otherwise(none),
    )


def _discover(rows: DataFrame, min_length: int) -> DataFrame:
    """Tokens of no known form that trusted patterns lead to. `rows`: id, start, end, value, known, pattern.

    Tokens of fewer than `min_length` characters are never found, but count
    against the patterns before them. Scores never fall from one round to
    the next, so found tokens stay found.
    """
    links = rows.where("pattern != ''").groupBy("pattern", "value").agg(F.count("*").alias("n"), F.max("known").alias("known")).checkpoint()
    scored = links.withColumn("score", F.col("known").cast("double"))
    size, before = 0, -1
    while size > before:
        trusted = scored.groupBy("pattern").agg((F.sum(F.col("n") * F.col("score")) / (F.sum("n") + PRIOR)).alias("trust")).where(F.col("trust") >= TRUST)
        # The key is computed anew, so both sides are shuffled for the join and the rows of a very common pattern can be split.
        fresh = trusted.select(F.concat("pattern", F.lit("")).alias("_pattern"), "trust")
        found = (
            links.join(fresh, F.col("pattern") == F.col("_pattern"), "left")
            .groupBy("value")
            .agg((F.sum(F.col("n") * F.coalesce("trust", F.lit(0.0))) / F.sum("n")).alias("reached"), F.max("known").alias("seed"))
            .where((F.col("reached") >= TRUST) & (F.col("seed") == 0) & (F.length("value") >= min_length))
            .select("value", "reached")
            .checkpoint()
        )
        size, before = found.count(), size
        scored = links.join(found, "value", "left").withColumn("score", F.when(F.col("known") == 1, 1.0).otherwise(F.coalesce("reached", F.lit(0.0))))
    return rows.where((F.col("known") == 0) & (F.length("value") >= min_length)).join(found.select("value"), "value", "left_semi").select("id", "start", "end", "value")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """One row per document: its id, `known` spans and `discovered` spans, each (kind, start, end, value).

    Null and empty texts have no spans. A discovered span never overlaps a
    known one and has at least `min_length` characters. Ids should be unique and not null: rows that share an id share
    their discoveries, and a null id has none.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    read = docs.select(F.col(id_column).alias("id"), text.alias("text"), known_spans(text).alias("known"))
    tokens = F.when(F.col("text").rlike("[0-9]"), find_all(F.col("text"), TOKEN, DISCOVERED)).otherwise(F.array().cast(f"array<{_SPAN}>"))
    read = read.select("id", "known", tokens.alias("tokens")).checkpoint()
    free = apart_from(F.col("tokens"), F.col("known"))
    rows = (
        read.where(F.size("known") + F.size("tokens") > 0)
        .select("id", F.explode(F.concat("known", free)).alias("span"))
        .select("id", "span.*")
        .withColumn("known", (F.col("kind") != DISCOVERED).cast("int"))
    )
    found = _discover(rows, min_length).groupBy("id").agg(F.array_sort(F.collect_set(F.struct("start", "end", "value"))).alias("more"))
    plain = lambda column, kind: F.transform(column, lambda s: F.struct((kind if kind is not None else s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
    return read.join(found, "id", "left").select(
        F.col("id").alias(id_column),
        plain("known", None).alias("known"),
        F.coalesce(plain("more", F.lit(DISCOVERED)), plain(F.array().cast(f"array<{_SPAN}>"), F.lit(DISCOVERED))).alias("discovered"),
    )


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the known spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(_written(F.col("known")), 256).alias("base_sha256"),
        _written(F.concat("known", "discovered")).alias("spans"),
    )
