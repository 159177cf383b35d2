"""Find the documents whose words match a query best.

The documents are read once, for the occurrences of query terms. Then every
task searches its own documents for all queries, and the best of each task are
ranked together. The tasks differ in their documents only, so more of them make
the search faster however common a word is.

Within a task a query goes through its terms from the rarest on, and adds their
scores to one accumulator per document. As soon as all terms still to come
could not lift a new document to the kth best score so far, no accumulators are
added. Those that exist get every further score, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerlint.llm.words import ALPHANUMERIC, chunks, find_words, utf8
from ledgerlint.sources.storage import shared_dir

#: Words of queries that are searched for at a time. It bounds what is broadcast; further queries take another pass.
BLOCK_WORDS = 1 << 18
#: Occurrences that a task holds at a time, in documents with their terms.
HELD_TERMS = 1 << 21

#: How far the length of a document counts, in hundredths.
LENGTH_WEIGHT = 90
_LAST_ID = np.iinfo(np.int64).max


@dataclass
class QueryBlock:
    """Some queries: their names, the sorted hashes of all their terms, and for each query the places of its terms therein.

    `weights` and `lengths` come from the documents: a weight for each term,
    the number of documents with terms, and the number of all their terms.
    """

    names: pa.Array
    terms: np.ndarray
    queries: list[np.ndarray]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    lengths: tuple[int, int] = (0, 0)


def query_blocks(queries: DataFrame, id_column: str, text_column: str, block_words: int) -> Iterator[QueryBlock]:
    """The queries in blocks of bounded size; one block at a time is made here."""
    kind = to_arrow_type(queries.schema[id_column].dataType)

    def block(names: list, words: list[np.ndarray]) -> QueryBlock:
        terms = np.unique(np.concatenate(words))
        return QueryBlock(pa.array(names, kind), terms, [np.searchsorted(terms, w) for w in words])

    names, words, size = [], [], 0
    for name, text in queries.select(id_column, text_column).toLocalIterator():
        found = np.unique(find_words(*utf8(pa.array([text], pa.string())), ALPHANUMERIC).hashes)
        if names and size + len(found) > block_words:
            yield block(names, words)
            names, words, size = [], [], 0
        names.append(name)
        words.append(found)
        size += len(found)
    if names:
        yield block(names, words)


def _occurrences(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per document: id, number of all its terms, and the query terms in it with their counts."""
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        for lo, hi in chunks(offsets):
            words = find_words(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], ALPHANUMERIC)
            lengths = np.diff(words.first)
            place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
            wanted = terms[place] == words.hashes
            found, counts = np.unique(np.repeat(np.arange(hi - lo), lengths)[wanted] * len(terms) + place[wanted], return_counts=True)
            ends = pa.array(np.searchsorted(found, np.arange(hi - lo + 1) * len(terms)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())) for values in (found % len(terms), counts)]
            yield pa.RecordBatch.from_arrays([batch.column("id").slice(lo, hi - lo), pa.array(lengths, pa.int64()), *lists], ["id", "n", "terms", "counts"])


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, equal ones by ascending id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))][:k]


class _Index:
    """Occurrences of query terms in some documents, sorted by term, with their scores before weighting."""

    def __init__(self, batches: list[pa.RecordBatch], block: QueryBlock) -> None:
        table = pa.Table.from_batches(batches)
        column = {name: table.column(name).combine_chunks() for name in table.column_names}
        lengths, doc_terms = column["n"].to_numpy(), column["terms"].value_lengths().to_numpy()
        terms, counts = column["terms"].flatten().to_numpy(), column["counts"].flatten().to_numpy().astype(np.int64)
        n_docs, n_terms = block.lengths
        factor = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths * n_docs // max(n_terms, 1)
        order = np.argsort(terms, kind="stable")
        self.docs = np.repeat(np.arange(len(lengths)), doc_terms)[order]
        counts = counts[order]
        self.scores = 1_000_000_000 * counts // (1000 * counts + 8 * factor[self.docs])
        self.starts = np.searchsorted(terms[order], np.arange(len(block.terms) + 1))
        present = np.flatnonzero(np.diff(self.starts))
        self.most = np.zeros(len(block.terms), np.int64)
        if len(present):
            self.most[present] = np.maximum.reduceat(self.scores, self.starts[present])
        self.ids = column["id"]
        self.order = self.ids.cast(pa.int64()).fill_null(_LAST_ID).to_numpy()
        self.sums = np.zeros(len(lengths), np.int64)
        self.counted = np.zeros(len(lengths), bool)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents for terms given from the rarest on, and their scores. None below `least` is needed."""
        left = np.cumsum((weights * self.most[terms])[::-1])[::-1]
        held, adding = np.zeros(0, np.int64), True
        for term, weight, bound in zip(terms, weights, left, strict=True):
            here = slice(self.starts[term], self.starts[term + 1])
            docs, scores = self.docs[here], weight * self.scores[here]
            adding = adding and bound >= least
            old = self.counted[docs]
            if adding:
                held = np.concatenate([held, docs[~old]])
                self.counted[docs] = True
            else:
                docs, scores = docs[old], scores[old]
            self.sums[docs] += scores
            if adding and len(held) >= k:
                least = max(least, int(np.partition(self.sums[held], -k)[-k]))
        found = self.sums[held]
        best = _best(found, self.order[held], k)
        self.sums[held], self.counted[held] = 0, False
        return held[best], found[best]


def _search(batches: Iterator[pa.RecordBatch], shared, first: int, k: int, held_terms: int) -> Iterator[pa.RecordBatch]:
    """For each query the k best of this task's documents, or more: query number, name, id and score."""
    block: QueryBlock = shared.value
    plans = []
    for terms in block.queries:
        terms = terms[block.weights[terms] > 0]
        terms = terms[np.argsort(-block.weights[terms], kind="stable")]
        plans.append((terms, block.weights[terms]))
    least = [1] * len(plans)

    def ranked(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(held, block)
        for number, (terms, weights) in enumerate(plans):
            docs, scores = index.search(terms, weights, k, least[number])
            if len(docs) == k:
                least[number] = max(least[number], int(scores[-1]))
            columns = [pa.array(np.full(len(docs), first + number), pa.int64()), block.names.take(pa.array(np.full(len(docs), number))), index.ids.take(pa.array(docs)), pa.array(scores, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["query", "name", "id", "score"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= held_terms:
            yield from ranked(held)
            held, size = [], 0
    if held:
        yield from ranked(held)


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    block_words: int = BLOCK_WORDS,
    held_terms: int = HELD_TERMS,
) -> DataFrame:
    """The `k` best documents for each query: the query's id, `rank` from 1, the document's id and `score`.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. Of N documents with terms, df hold a given one; it weighs
    floor(1000 * ln((2N + 2) / (2df + 1))). A document with tf occurrences gets
    that weight times 1e9 * tf div (1000 * tf + 8 * m), where m is 10 plus 90
    times its length by the average length, rounded down. A query's terms count
    once each. Only scores above 0 are listed; equal ones go by ascending id.

    Document ids are integers, and a null id comes last among equals. Null and
    empty texts have no terms. Repeated rows are ranked one by one, and so are
    repeated queries. Without documents or queries there are no rows.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    kind, name_kind = dict(docs.dtypes)[id_column], dict(queries.dtypes)[query_id]
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found, first = [], 0
    for block in query_blocks(queries, query_id, query_text, block_words):
        if len(block.terms):
            terms = spark.sparkContext.broadcast(block.terms)
            read = texts.mapInArrow(lambda batches, terms=terms: _occurrences(batches, terms.value), f"id {kind}, n long, terms array<int>, counts array<int>").checkpoint()
            n_docs, n_terms = read.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
            with_term = np.zeros(len(block.terms), np.int64)
            for term, count in read.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
                with_term[term] = count
            block.weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in with_term], np.int64)
            block.lengths = (n_docs, n_terms)
            shared = spark.sparkContext.broadcast(block)
            best = read.mapInArrow(lambda batches, shared=shared, first=first: _search(batches, shared, first, k, held_terms), f"query long, name {name_kind}, id {kind}, score long")
            found.append(best)
        first += len(block.queries)
    if not found:
        found = [spark.createDataFrame([], f"query long, name {name_kind}, id {kind}, score long")]
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("name").alias(query_id), "rank", F.col("id").alias(id_column), "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item, by the words that they share."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
