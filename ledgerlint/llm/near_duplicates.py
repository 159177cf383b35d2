"""Link documents whose sets of word shingles are nearly the same.

Two sets that overlap enough must share at least `need` shingles among the
first ones of each, in any common order, if each side looks at `need - 1` more
than the shortest safe prefix. Here rare shingles come first, as far as every
document lists them. Every document chooses its own `need`: a longer prefix
brings more matches to count, but fewer pairs that reach the count and have to
be compared in full.

Copies with equal sets are one class from the start. A first round compares
each class only with a few others that share a shingle with it, chosen by small
bitmaps that tell how far sets are apart. The second round looks at all pairs of
classes that are then still in different groups, so no link is missed, and a
large group of near copies does not spell out all its pairs. Bitmaps rule out
pairs that are not alike enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.llm.words import SPACED, chunks, find_words, shingle_hashes, utf8
from ledgerlint.operators.components import linked_components, look_up
from ledgerlint.sources.storage import shared_dir

#: Largest number of shared shingles that a document may ask for.
MOST_NEEDED = 4
#: Cost of comparing two documents in full, in matches to be counted.
COMPARISON = 50
#: Bits of the bitmap that bounds from below how much two sets differ.
BITMAP_BITS = 1024
#: Partners with which a class is compared before all remaining pairs are.
PARTNERS = 3
#: Most rows of a lookup that is broadcast, so that texts and shingles stay where they are; with more, both sides are shuffled.
MOST_BROADCAST = 1 << 19
#: Counters of the summary that finds shingles common to a large share of the documents.
COUNTERS = 1 << 14


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes (63 bits) of each text."""
    data, offsets = utf8(texts)
    for lo, hi in chunks(offsets):
        words = find_words(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], SPACED)
        for k in range(hi - lo):
            yield np.unique(shingle_hashes(words.hashes[words.first[k] : words.first[k + 1]], width) >> np.uint64(1)).astype(np.int64)


def _bitmap(found: np.ndarray) -> np.ndarray:
    """Bit i says whether an odd number of shingles fall on i. Two bitmaps differ in at most as many bits as their sets in shingles."""
    odd = np.bincount(found & (BITMAP_BITS - 1), minlength=BITMAP_BITS).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def _summary(batches: Iterator[pa.RecordBatch], width: int, percent: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Per document: set size, a 128-bit key of the set, its bitmap, and its shingles below `limit`, or as many of the smallest as any prefix takes."""
    for batch in batches:
        sizes, first, second, bitmaps, low, ends = [], [], [], [], [], [0]
        for found in _sets(batch.column("text"), width):
            size = len(found)
            prefix = size + percent * size // -100 + MOST_NEEDED
            kept = found[: max(int(np.searchsorted(found, limit)), prefix)]
            sizes.append(size)
            first.append(int(np.bitwise_xor.reduce(found)) if size else 0)
            second.append(int((found * found + (found >> 7)).sum()) if size else 0)
            bitmaps.append(_bitmap(found))
            low.append(kept)
            ends.append(ends[-1] + len(kept))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*low, np.zeros(0, np.int64)])))
        bits = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * (BITMAP_BITS // 64), pa.int32()), pa.array(np.concatenate([*bitmaps, np.zeros(0, np.int64)])))
        columns = [batch.column("id"), pa.array(sizes, pa.int32()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), bits, lists]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n", "key1", "key2", "bits", "low"])


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Misra-Gries summary of one task's shingles."""
    tokens, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        new, times = np.unique(batch.column("low").flatten().to_numpy(), return_counts=True)
        new, times = new[times > 1], times[times > 1]
        tokens, back = np.unique(np.concatenate([tokens, new]), return_inverse=True)
        counts = np.bincount(back, np.concatenate([counts, times]), len(tokens)).astype(np.int64)
        if len(tokens) > COUNTERS:
            counts = counts - np.sort(counts)[-COUNTERS - 1]
            tokens, counts = tokens[counts > 0], counts[counts > 0]
    yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(counts)], ["token", "n"])


def _overlap(sizes: Column, percent: int) -> Column:
    """Shingles that two sets of the given total size must share."""
    return F.ceil(sizes * percent / (100 + percent)).cast("int")


def _matches(classes: DataFrame, common: DataFrame, limit: int, percent: int) -> DataFrame:
    """Prefix shingles that at least two classes share: token, id, n, need and the shingle's place in the class's order.

    The order of shingles is: those below `limit` by how many classes have
    them, then common ones below `limit`, then all others by value. So the
    shingles that a summary leaves out are the last ones of its class. Shingles
    that only one class has take up places in its prefix but are not returned.
    Nor are rows that come too late in their class's order for any partner as
    large as the smallest class with that shingle.
    """
    below = F.filter("low", lambda token: token < limit)
    parts = classes.crossJoin(F.broadcast(common.where(F.col("token") < limit).agg(F.collect_set("token").alias("common")))).select(
        "id", "n", F.array_except(below, "common").alias("rare"), F.array_intersect(below, "common").alias("frequent"), F.filter("low", lambda token: token >= limit).alias("others")
    )
    parts = parts.select("id", "n", F.size("rare").alias("counted"), F.concat("rare", F.array_sort("frequent"), F.array_sort("others")).alias("tokens"))
    longest = F.col("n") - F.ceil(F.col("n") * percent / 100).cast("int") + MOST_NEEDED
    rows = parts.select("id", "n", "counted", F.posexplode(F.slice("tokens", 1, F.greatest("counted", longest))).alias("place", "token"))
    # Most places are about to be worked out anew. They are 0 until then, which makes the largest shuffle smaller.
    rows = rows.withColumn("place", F.greatest(F.col("place") + 1 - F.col("counted"), F.lit(0)))
    rows = rows.withColumn("classes", F.count("*").over(Window.partitionBy("token"))).where("classes > 1")
    own = Window.partitionBy("id")
    ranked = rows.withColumn("ranked", F.col("place") == 0)
    order = own.orderBy(F.desc("ranked"), F.when(F.col("ranked"), F.col("classes")), F.when(F.col("ranked"), F.col("token")), "place")
    single = F.col("counted") - F.sum(F.col("ranked").cast("int")).over(own)
    ranked = ranked.withColumn("place", F.when(F.col("ranked"), single + F.row_number().over(order)).otherwise(F.col("counted") + F.col("place")))
    shortest = F.ceil(F.col("n") * percent / 100).cast("int")
    costs = []
    for need in range(1, MOST_NEEDED + 1):
        inside = F.col("place") <= F.col("n") - _overlap(F.col("n") * 2, percent) + need
        matches = F.sum(F.when(inside, F.col("classes") - 1).otherwise(0)).over(own)
        costs.append(F.when(shortest >= need, F.struct((matches * (1 + COMPARISON / need)).alias("cost"), F.lit(need).alias("need"))))
    chosen = ranked.withColumn("need", F.least(*costs)["need"])
    kept = chosen.where(F.col("place") <= F.col("n") - shortest + F.col("need")).select("token", "id", "n", "need", "place")
    smallest = F.min("n").over(Window.partitionBy("token"))
    in_time = kept.withColumn("in_time", F.col("place") <= F.col("n") - _overlap(F.col("n") + smallest, percent) + F.col("need")).where("in_time")
    several = F.count("*").over(Window.partitionBy("token")) > 1
    return in_time.withColumn("in_time", several).where("in_time").drop("in_time")


def _compared(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough. Only texts that are in a pair leave the task that reads them."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for one, other in zip(_sets(left, width), _sets(right, width), strict=True):
            both = len(np.intersect1d(one, other, assume_unique=True))
            out.append(100 * both >= percent * (len(one) + len(other) - both))
        return pa.array(out, pa.bool_())

    pairs = pairs.checkpoint()
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    texts = texts.join(F.broadcast(ids) if pairs.count() <= MOST_BROADCAST else ids, "id")
    one, other = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(one, "a").join(other, "b").where(similar("text_a", "text_b")).select(pairs.columns)


def _between_groups(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between groups, from the similar ones among pairs of classes."""
    return _compared(pairs, texts, width, percent).select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))


def _differing(one: Column, other: Column) -> Column:
    """Bits in which two bitmaps differ."""
    return reduce(add, [F.bit_count(one[i].bitwiseXOR(other[i])) for i in range(BITMAP_BITS // 64)])


def _likely_partners(matches: DataFrame, summary: DataFrame, percent: int) -> DataFrame:
    """For each class the closest of its neighbours, as far as their bitmaps do not rule them out: a, b.

    The classes with a shingle stand in a circle, in another order for every
    shingle. Classes that are alike share several shingles, and so meet several
    of their kind. A few links each are enough to hold a group together.
    """
    circle = Window.partitionBy("token").orderBy(F.xxhash64("id", "token"))
    pairs = matches.select(F.col("id").alias("one"), F.lead("id").over(circle).alias("other")).where("other is not null")
    pairs = pairs.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct()
    one = summary.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("bits").alias("bits_a"))
    other = summary.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("bits").alias("bits_b"))
    sizes = F.col("n_a") + F.col("n_b")
    measured = pairs.join(one, "a").join(other, "b").select("a", "b", (sizes - 2 * _overlap(sizes, percent)).alias("allowed"), _differing(F.col("bits_a"), F.col("bits_b")).alias("apart"))
    close = measured.where("apart <= allowed").select("apart", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"))
    nearest = F.row_number().over(Window.partitionBy("pair.a").orderBy("apart", "pair.b"))
    chosen = close.withColumn("nearest", nearest).where(F.col("nearest") <= PARTNERS)
    return chosen.select(F.least("pair.a", "pair.b").alias("a"), F.greatest("pair.a", "pair.b").alias("b")).distinct()


def _remaining_pairs(matches: DataFrame, percent: int) -> DataFrame:
    """All pairs of classes of different groups that share enough prefix shingles: a, b, group_a, group_b."""
    one = matches.select(*[F.col(c).alias(f"{c}_a") for c in matches.columns])
    other = matches.select(*[F.col(c).alias(f"{c}_b") for c in matches.columns])
    need, overlap = F.least("need_a", "need_b"), _overlap(F.col("n_a") + F.col("n_b"), percent)
    in_prefixes = (F.col("place_a") <= F.col("n_a") - overlap + need) & (F.col("place_b") <= F.col("n_b") - overlap + need)
    alike = _differing(F.col("bits_a"), F.col("bits_b")) <= F.col("n_a") + F.col("n_b") - 2 * overlap
    return (
        one.join(other, (F.col("token_a") == F.col("token_b")) & (F.col("id_a") < F.col("id_b")) & (F.col("group_a") != F.col("group_b")) & in_prefixes & alike)
        .groupBy(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "group_a", "group_b")
        .agg(F.count("*").alias("found"), F.min(need).alias("need"))
        .where("found >= need")
        .select("a", "b", "group_a", "group_b")
    )


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: id, `n_shingles` and `component_id`, the smallest id reachable over links.

    Two documents are linked if their sets of `width`-word shingles have a
    Jaccard similarity of at least `percent` per cent. A text of fewer words
    has one shingle of all its words. Null and empty texts have none and are
    linked with nothing. Ids must be integers, unique and not null; rows with a
    null id are returned as their own group with a null component.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    limit = int(min(1.0, 2.0 * (1 - percent / 100)) * (2**63 - 1))
    summary = texts.mapInArrow(lambda batches: _summary(batches, width, percent, limit), "id long, n int, key1 long, key2 long, bits array<long>, low array<long>").checkpoint()
    full = summary.where("n > 0 and id is not null")
    keys = full.groupBy("n", "key1", "key2").agg(F.min("id").alias("class"), F.count("*").alias("copies"))
    repeated = keys.where("copies > 1").select(F.expr("n + 0").alias("n"), F.expr("key1 ^ 0").alias("key1"), F.expr("key2 ^ 0").alias("key2"), "class").checkpoint()
    labelled = full.join(F.broadcast(repeated) if repeated.count() <= MOST_BROADCAST else repeated, ["n", "key1", "key2"], "left").select("id", "n", "low", F.coalesce("class", "id").alias("class"))
    classes = labelled.where("id = class")
    total = summary.agg(F.count("*").alias("rows"))
    common = summary.mapInArrow(_common, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).join(F.broadcast(total), F.col("n") * 100 >= F.greatest("rows", F.lit(10000)))
    matches = _matches(classes, common, limit, percent).checkpoint()

    groups = linked_components(_compared(_likely_partners(matches, summary, percent), texts, width, percent)).withColumnRenamed("node", "id")
    placed = matches.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    same = Window.partitionBy("token")
    undecided = placed.withColumn("several", F.min("group").over(same) != F.max("group").over(same)).where("several").drop("several").join(summary.select("id", "bits"), "id").checkpoint()
    joined = linked_components(_between_groups(_remaining_pairs(undecided, percent), texts, width, percent))
    components = labelled.select("id", F.col("class").alias("component_id"))
    components = look_up(components, "component_id", groups.withColumnRenamed("id", "node"), "component")
    components = look_up(components, "component_id", joined, "component")
    return (
        summary.select("id", "n")
        .join(components.where("id != component_id"), "id", "left")
        .select(F.col("id").alias(id_column), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The documents with the smallest id of each group of near duplicates, with all their columns."""
    dropped = near_duplicate_groups(docs, id_column, text_column, width, percent).where(F.col(id_column) != F.col("component_id")).select(F.col(id_column))
    return docs.join(dropped, id_column, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=90)
