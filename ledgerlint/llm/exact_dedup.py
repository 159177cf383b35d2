"""Exact deduplication that never shuffles the copies of a very common text.

Texts are compared by the SHA-256 of their lower-cased form. Misra-Gries
summaries, one per task and merged by an ordinary sum, find every digest that
could hold a noticeable share of the rows. Exact figures of those few digests
are broadcast, so that their rows are settled where they are read. All other
rows meet in an ordinary shuffle on the digest, where no group is large.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.sources.storage import shared_dir

#: Counters of a Misra-Gries summary. It bounds the broadcast table to as many rows.
COUNTERS = 1024


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text with A-Z lower-cased; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase), 256)


def summarise(batches: Iterator[pd.DataFrame], counters: int = COUNTERS) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one task's digests: each count is low by at most rows / (counters + 1)."""
    held: Counter = Counter()
    for batch in batches:
        held.update(batch["digest"].value_counts().to_dict())
        if len(held) > counters:
            least = sorted(held.values(), reverse=True)[counters]
            held = Counter({digest: n - least for digest, n in held.items() if n > least})
    yield pd.DataFrame({"digest": list(held), "n": list(held.values())}).astype({"digest": "str", "n": "int64"})


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most `counters` digests, among them every one that holds over 2 / counters of the rows.

    The summed counts are at most the true ones, so no more than `counters`
    digests can reach 1 / counters of all rows.
    """
    sums = (
        digests.select("digest")
        .mapInPandas(lambda batches: summarise(batches, counters), "digest string, n long")
        .groupBy("digest")
        .agg(F.sum("n").alias("n"))
    )
    rows = digests.agg(F.count("*").alias("rows"))
    return sums.join(F.broadcast(rows), F.col("n") * counters >= F.greatest(F.col("rows"), F.lit(2 * counters))).select("digest")


def frequent_winners(digests: DataFrame, id_column: str, counters: int = COUNTERS) -> DataFrame:
    """Exact row count and largest id of each frequent digest; `counters` rows at most."""
    return (
        digests.join(F.broadcast(frequent_digests(digests, counters)), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max(id_column).alias("hot_keep"), F.count("*").alias("hot_size"))
        .withColumnRenamed("digest", "hot_digest")
    )


def label_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", counters: int = COUNTERS) -> DataFrame:
    """One row per document: its id, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Of equal texts the row with the largest id stays. Null and empty texts are
    equal. Rows that share both text and id are all marked alike; a null id
    stays only where no row of the group has an id. An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    digests = docs.select(F.col(id_column), text_digest(F.col(text_column)).alias("digest")).checkpoint()
    hot = digests.join(F.broadcast(frequent_winners(digests, id_column, counters)), F.col("digest") == F.col("hot_digest"), "left")
    same_text = Window.partitionBy("digest")
    settled = hot.where("hot_digest is not null").select(id_column, "digest", F.col("hot_keep").alias("keep_id"), F.col("hot_size").alias("group_size"))
    others = hot.where("hot_digest is null").select(
        id_column, "digest", F.max(id_column).over(same_text).alias("keep_id"), F.count("*").over(same_text).alias("group_size")
    )
    return settled.unionByName(others).select(
        id_column, "keep_id", "group_size", F.col(id_column).eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", counters: int = COUNTERS) -> DataFrame:
    """The rows of `docs` that stay when each text is kept once, with all their columns.

    Copies of frequent texts go where they are read; the rest meet in one
    shuffle. Of rows that share text and id, one stays.
    """
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_column).alias("id"), text_digest(F.col(text_column)).alias("digest"))
    winners = frequent_winners(keyed.select("id", "digest"), "id", counters)
    left = keyed.join(F.broadcast(winners), F.col("digest") == F.col("hot_digest"), "left").where("hot_digest is null or id <=> hot_keep")
    first = F.row_number().over(Window.partitionBy("digest").orderBy(F.desc_nulls_last("id")))
    return left.withColumn("place", first).where("place = 1").select("row.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return label_copies(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
