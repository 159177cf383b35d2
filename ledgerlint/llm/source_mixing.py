"""Mix documents of several sources so that their shares change over the course of training.

Each source has a schedule: its weight at evenly spaced moments from the start
to the end of training, with straight lines between them. The area below the
line decides how many words the source contributes in all. The line itself
decides when: a document is placed at the moment by which the source is due to
have given as many words as stand before it. Sorted by these positions, the
documents follow the schedules of all sources at once.

A source that is due more words than it has is repeated, up to a limit; what it
can't give is shared out among the others. Documents are taken whole. Those that
hold a noticeable part of their source are chosen first, from the largest on, so
that small ones can make up for what is missing or too much.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlint.sources.storage import shared_dir

#: A document is large if it has more than one in so many words of its source. A source has fewer large documents than this.
LARGE_SHARE = 1000

_WORD = r"[^ \t-\r]+"


def _area(weights: Column, steps: Column) -> Column:
    """Area below the straight lines between the given weights, each of which is one of so many `steps` wide."""
    pairs = F.zip_with(F.slice(weights, F.lit(1), F.size(weights) - 1), F.slice(weights, F.lit(2), F.size(weights) - 1), lambda a, b: (a + b) / 2)
    return F.aggregate(pairs, F.lit(0.0), lambda total, area: total + area) / steps


def _pieces(weights: Column) -> Column:
    """The straight pieces of a schedule: start, the area before it, the weight there and the slope."""
    steps = F.size(weights) - 1
    return F.transform(
        F.sequence(F.lit(1), steps),
        lambda k: F.struct(
            ((k - 1) / steps).alias("start"),
            _area(F.slice(weights, F.lit(1), k), steps).alias("before"),
            F.element_at(weights, k).alias("weight"),
            ((F.element_at(weights, k + 1) - F.element_at(weights, k)) * steps).alias("slope"),
        ),
    )


def _moment(share: Column, pieces: Column, area: Column) -> Column:
    """When a source is due to have given this share of its words: the inverse of the area below its schedule."""
    due = share * area
    piece = F.element_at(F.filter(pieces, lambda p: p["before"] <= due), -1)
    more = due - piece["before"]
    root = F.sqrt(F.greatest(piece["weight"] * piece["weight"] + 2 * piece["slope"] * more, F.lit(0.0)))
    return F.least(piece["start"] + F.coalesce(2 * more / F.nullif(piece["weight"] + root, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))


def _targets(sources: DataFrame, share: float, most: int) -> DataFrame:
    """`sources` (source, source_size, weights) with the words that each is due, and its schedule in pieces.

    Sources reach their limit in the order of limit by weight. So sums over
    this order tell how far the weights of all others can be scaled up.
    """
    limit, area = most * F.col("source_size"), F.coalesce(_area(F.col("weights"), F.size("weights") - 1), F.lit(0.0))
    words = F.sum("source_size").over(Window.partitionBy(F.lit(0)))
    rows = sources.select("*", limit.cast("double").alias("limit"), area.alias("area"), (share * words).alias("budget"))
    order = Window.orderBy("full_at", F.asc_nulls_last("source"))
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    open_rows = rows.where("area > 0").withColumn("full_at", F.col("limit") / F.col("area"))
    open_rows = open_rows.withColumn("scale", (F.col("budget") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("area").over(later))
    scale = open_rows.where("scale <= full_at").agg(F.min_by("scale", F.struct("full_at", "source")).alias("scale"))
    due = F.when(F.col("area") > 0, F.least("limit", F.coalesce(F.col("scale") * F.col("area"), F.col("limit")))).otherwise(0.0)
    return rows.join(F.broadcast(scale)).select("source", "source_size", due.alias("target"), "area", F.when(F.col("area") > 0, _pieces(F.col("weights"))).alias("pieces"))


def _running(rows: DataFrame, values: dict[str, Column]) -> DataFrame:
    """`rows` with running sums within each source, by place. No task reads more than one part of a source.

    Rows have been dealt to parts in order, so a sum is that of all earlier
    parts and that of the rows before in the same part.
    """
    valued = rows.select("*", *[value.alias(name) for name, value in values.items()])
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = valued.groupBy("source", "part").agg(*[F.sum(name).alias(name) for name in values])
    parts = parts.select(F.col("source").alias("_source"), F.col("part").alias("_part"), *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in values])
    inside = Window.partitionBy("source", "part").orderBy("place", "id", "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    summed = valued.select(*rows.columns, *[F.sum(name).over(inside).alias(name) for name in values])
    joined = summed.join(parts, (F.col("part") == F.col("_part")) & F.col("source").eqNullSafe(F.col("_source")))
    return joined.select(*rows.columns, *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in values])


def _choose_large(rows: pa.Table) -> pa.Table:
    """Copies of the large documents of one source, from the largest on; each evens out what the ones before left over."""
    sizes = rows.column("size").to_numpy()
    due = rows.column("target")[0].as_py() / rows.column("source_size")[0].as_py()
    copies, left = np.zeros(len(sizes), np.int32), 0.0
    for k in np.lexsort((rows.column("place").to_numpy(), -sizes)):
        left += due * sizes[k]
        copies[k] = np.clip(np.floor(left / sizes[k] + 0.5), np.floor(due), np.ceil(due))
        left -= float(copies[k] * sizes[k])
    return rows.append_column("copies", pa.array(copies))


def plan_mixture(
    docs: DataFrame, schedules: DataFrame, share: float = 1.5, most: int = 2, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """How often each document is taken, and where: one row per document.

    `schedules` has one row per source (source, weights): two or more weights of
    at least 0, evenly spaced over the training. A source without such a schedule
    is left out of the mix, null is a source like any other. The mix has `share`
    times the words of all documents, as far as no document is taken more than
    `most` times.

    Columns: the document's id, `source`, `size` (words; null and empty texts have
    none), `source_size`, `target` (words due from the source), `copies` and
    `positions`, one for each copy, from 0 to 1. What a source gives differs from
    its target by about half of a small document. Documents are taken in an order
    that depends on their ids only, so every run gives the same mix. Of rows with
    the same id each is placed by itself. An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    size = F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(_WORD)).cast("long")
    sized = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size"), F.xxhash64(id_column).alias("place")).checkpoint()
    dealt = sized.repartitionByRange("source", "place", "id").select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")).checkpoint()

    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    wanted = schedules.select(F.col("source").alias("_source"), F.when(F.size("weights") > 1, F.col("weights").cast("array<double>")).alias("weights"))
    sources = sources.join(wanted, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    targets = _targets(sources, share, most).checkpoint()

    def of_source(rows: DataFrame, figures: DataFrame) -> DataFrame:
        # The key of the figures is computed anew. So both sides are shuffled, and Spark can split the rows of a large source.
        fresh = figures.withColumn("_source", F.concat("source", F.lit(""))).drop("source")
        return rows.join(fresh, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")

    rows = of_source(dealt, targets.select("source", "source_size", "target"))
    large = F.col("size") * LARGE_SHARE > F.col("source_size")
    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    chosen = rows.where(large).groupBy("source").applyInArrow(_choose_large, f"{kinds}, copies int").checkpoint()

    settled = chosen.groupBy("source").agg(F.sum("size").alias("large_size"), F.sum(F.col("size") * F.col("copies")).alias("large_taken"))
    small = of_source(_running(rows.where(~large), {"so_far": F.col("size")}), settled)
    rest = F.col("source_size") - F.coalesce("large_size", F.lit(0))
    due = F.coalesce((F.col("target") - F.coalesce("large_taken", F.lit(0))) / F.nullif(rest, F.lit(0)), F.lit(0.0))
    due = F.least(F.greatest(due, F.lit(0.0)), F.lit(float(most)))
    once_more = F.col("so_far") - F.col("size") / 2 < (due - F.floor(due)) * rest
    small = small.select(*rows.columns, (F.floor(due) + once_more.cast("int")).cast("int").alias("copies"))

    taken = {f"taken_{k}": F.when(F.col("copies") > k, F.col("size")).otherwise(0) for k in range(most)}
    plan = small.unionByName(chosen).checkpoint()
    totals = plan.groupBy("source").agg(*[F.sum(value).alias(f"all_{name}") for name, value in taken.items()])
    placed = of_source(_running(plan, taken), totals.join(targets.select(F.col("source").alias("_of"), "area", "pieces"), F.col("source").eqNullSafe(F.col("_of"))).drop("_of"))
    whole = sum((F.col(f"all_taken_{k}") for k in range(most)), F.lit(0))
    positions = []
    for k in range(most):
        before = sum((F.col(f"all_taken_{j}") for j in range(k)), F.lit(0)) + F.col(f"taken_{k}") - F.col("size") / 2
        positions.append(F.when(F.col("copies") > k, _moment(F.coalesce(before / F.nullif(whole, F.lit(0)), F.lit(0.0)), F.col("pieces"), F.col("area"))))
    return placed.select(F.col("id").alias(id_column), "source", "size", "source_size", "target", "copies", F.array_compact(F.array(*positions)).alias("positions"))


def training_order(docs: DataFrame, plan: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents of a plan, each as often as it is taken, sorted by `position`. Their ids must be unique."""
    copies = plan.select(F.col(id_column).alias("_id"), F.explode("positions").alias("position"))
    rows = docs.join(copies, F.col(id_column) == F.col("_id")).select(*[docs[c] for c in docs.columns], "position")
    return rows.orderBy("position", id_column)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its place in a mix one and a half times as long as all of them, in training order.

    In the order of their names, sources weigh 3, 1 and 2 in turn, on average
    over the training. The first kind fades, the second grows and the third stays.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) % 3
    weights = F.when(number == 1, F.array(F.lit(4.0), F.lit(2.0))).when(number == 2, F.array(F.lit(0.5), F.lit(1.5))).otherwise(F.array(F.lit(2.0), F.lit(2.0)))
    plan = plan_mixture(docs, docs.select("source").distinct().select("source", weights.alias("weights")))
    first = F.get("positions", F.lit(0))
    rows = plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies", first.alias("position"))
    return rows.orderBy(F.asc_nulls_last("position"), "doc_id")
