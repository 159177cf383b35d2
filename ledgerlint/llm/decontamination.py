"""Find and remove passages of benchmark items in training documents.

All items go into one generalised suffix automaton over words. Reading a
document's words through it gives, at each word, the longest run ending there
that some item contains, so a run of `width` words is found in one step per
word. Most documents share no run with any item: a quick test of their word
runs against a bitmap decides which stretches are read through the automaton.

Items are taken in blocks with a bounded number of words, so what is broadcast
never grows with the item table; documents are read once for each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.words import ALPHANUMERIC, Words, chunks, find_words, shingle_hashes, utf8
from ledgerlint.sources.storage import shared_dir

#: Consecutive item words that count as leaked.
WIDTH = 10
#: Item words in one automaton. A block with one longer item holds just that item.
BLOCK_WORDS = 1 << 17
#: Documents with a larger share of leaked words are dropped whole.
MAX_COVERAGE = 0.5


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items in which each leaked window occurs."""

    def __init__(self, items: Sequence[tuple[str, np.ndarray]], width: int = WIDTH) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if len(words)]
        for _, words in items:
            last = 0
            for word in words.tolist():
                last = self._extend(last, word)
        self.sizes = sorted({min(width, len(words)) for _, words in items}, reverse=True)
        self.windows: dict[tuple[int, int], set[str]] = {}
        for name, words in items:
            size = min(width, len(words))
            for position, found in enumerate(self.suffixes(words.tolist(), (size,))):
                if position >= size - 1:
                    self.windows.setdefault(found[0], set()).add(name)
        self.gram = min([4, *self.sizes])
        grams = [shingle_hashes(words, self.gram) for _, words in items]
        self.grams = np.unique(np.concatenate(grams)) if grams else np.zeros(0, np.uint64)
        self.bitmap = np.zeros(1 << 20, bool)
        self.bitmap[self.grams & np.uint64(len(self.bitmap) - 1)] = True

    def _state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, target: int, word: int) -> int:
        """The state of exactly the word runs that follow `state`; it is cut out of `target` if that holds longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, self.next[last][word], word)
        new = self._state(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, self.next[state][word], word)
        return new

    def suffixes(self, words: Sequence[int], sizes: Sequence[int]) -> Iterator[list[tuple[int, int]]]:
        """After each word: (state, size) of every matching run of the given sizes (largest first) that ends there."""
        state = matched = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            found, part = [], state
            for size in sizes:
                if size <= matched:
                    while self.length[self.link[part]] >= size:
                        part = self.link[part]
                    found.append((part, size))
            yield found

    def stretches(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Word ranges, within one text each, that may hold a leaked window."""
        if len(hashes) < self.gram or not len(self.grams):
            return np.zeros((0, 2), np.int64)
        grams = shingle_hashes(hashes, self.gram)
        known = np.flatnonzero(self.bitmap[grams & np.uint64(len(self.bitmap) - 1)])
        place = np.minimum(np.searchsorted(self.grams, grams[known]), len(self.grams) - 1)
        known = known[self.grams[place] == grams[known]]
        text = np.searchsorted(first, known, "right")
        known, text = known[(inside := known + self.gram <= first[text])], text[inside]
        if not len(known):
            return np.zeros((0, 2), np.int64)
        cuts = np.flatnonzero((np.diff(known) != 1) | (np.diff(text) != 0)) + 1
        found = np.stack([known[np.r_[0, cuts]], known[np.r_[cuts - 1, len(known) - 1]] + self.gram], axis=1)
        return found[found[:, 1] - found[:, 0] >= self.sizes[-1]]

    def leaks(self, words: Words) -> dict[int, tuple[set[int], set[str]]]:
        """Leaked word numbers and the items they come from, for each text that has any."""
        out: dict[int, tuple[set[int], set[str]]] = {}
        for start, end in self.stretches(words.hashes, words.first).tolist():
            text = int(np.searchsorted(words.first, start, "right")) - 1
            for position, found in enumerate(self.suffixes(words.hashes[start:end].tolist(), self.sizes), start):
                for window in found:
                    if window in self.windows:
                        hit, names = out.setdefault(text, (set(), set()))
                        hit.update(range(position - window[1] + 1, position + 1))
                        names |= self.windows[window]
        return out


def item_blocks(items: DataFrame, id_column: str, text_column: str, width: int, block_words: int) -> Iterator[ItemAutomaton]:
    """Automata of the items, each over a bounded number of words; one block at a time is held here."""
    block, size = [], 0
    for name, text in items.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")), F.col(text_column)).toLocalIterator():
        words = find_words(*utf8(pa.array([text], pa.string())), ALPHANUMERIC).hashes
        if block and size + len(words) > block_words:
            yield ItemAutomaton(block, width)
            block, size = [], 0
        block.append((name, words))
        size += len(words)
    yield ItemAutomaton(block, width)


def _scan(batches: Iterator[pa.RecordBatch], automaton: ItemAutomaton, text_column: str) -> Iterator[tuple[pa.RecordBatch, Words, dict]]:
    for batch in batches:
        data, offsets = utf8(batch.column(text_column))
        for lo, hi in chunks(offsets):
            words = find_words(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], ALPHANUMERIC)
            yield batch.slice(lo, hi - lo), words, automaton.leaks(words)


def _reader(automaton) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, leaks in _scan(batches, automaton.value, "text"):
            none: tuple[set, set] = (set(), set())
            found = [leaks.get(t, none) for t in range(part.num_rows)]
            first = words.first[:-1].tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(np.diff(words.first), pa.int64()),
                    pa.array([sorted(w - start for w in hit) for (hit, _), start in zip(found, first, strict=True)], pa.list_(pa.int64())),
                    pa.array([sorted(names) for _, names in found], pa.list_(pa.string())),
                ],
                ["id", "n_words", "hits", "items"],
            )

    return read


def find_leaks(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_id: str = "item_id", item_text: str = "text", width: int = WIDTH, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """One row per document: id, `n_words`, the leaked word numbers (`hits`) and the ids of the `items` they come from.

    An item of fewer than `width` words leaks only as a whole. Null and empty
    texts have no words; an empty item table gives no hits. Items with equal
    ids count as one, a null id counts as ''. Document ids should be unique.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(block) for block in item_blocks(items, item_id, item_text, width, block_words)]
    return _merged_leaks(docs, blocks, id_column, text_column)


def _merged_leaks(docs: DataFrame, blocks: list[Broadcast], id_column: str, text_column: str) -> DataFrame:
    """The result of `find_leaks` for items in the given blocks."""
    rows, kind = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), dict(docs.dtypes)[id_column]
    found = [rows.mapInArrow(_reader(block), f"id {kind}, n_words long, hits array<long>, items array<string>") for block in blocks]
    if len(found) > 1:
        merged = {c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "items")}
        found = [reduce(DataFrame.unionByName, found).groupBy("id").agg(F.max("n_words").alias("n_words"), *merged.values())]
    return found[0].withColumnRenamed("id", id_column)


def _cleaner(automaton, text_column: str, max_coverage: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words, leaks in _scan(batches, automaton.value, text_column):
            if leaks:
                texts, place = part.column(text_column).to_pylist(), part.schema.get_field_index(text_column)
                keep = np.ones(part.num_rows, bool)
                for text, (hit, _) in leaks.items():
                    keep[text] = len(hit) <= max_coverage * (words.first[text + 1] - words.first[text])
                    if keep[text]:
                        texts[text] = _without(texts[text].encode(), words, text, sorted(hit))
                part = part.set_column(place, part.schema.field(place), pa.array(texts, part.schema.field(place).type)).filter(pa.array(keep))
            yield part

    return clean


def _without(raw: bytes, words: Words, text: int, hit: list[int]) -> str:
    """The text without its leaked words and what stands between them."""
    whole, pieces, at = int(words.offsets[text]), [], 0
    runs = np.split(np.array(hit), np.flatnonzero(np.diff(hit) != 1) + 1)
    for run in runs:
        pieces.append(raw[at : words.starts[run[0]] - whole])
        at = int(words.ends[run[-1]] - whole)
    return b"".join([*pieces, raw[at:]]).decode()


def _cut(texts: pa.Array, hits: pa.Array) -> pa.Array:
    """Texts without the words of the given numbers; null where there are none."""
    out = []
    for text, hit in zip(texts.to_pylist(), hits.to_pylist(), strict=True):
        out.append(_without(text.encode(), find_words(*utf8(pa.array([text])), ALPHANUMERIC), 0, hit) if hit else None)
    return pa.array(out, pa.string())


def remove_leaks(
    docs: DataFrame, items: DataFrame, text_column: str = "text", item_id: str = "item_id", item_text: str = "text", width: int = WIDTH, max_coverage: float = MAX_COVERAGE, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """The documents without leaked passages; those with more than `max_coverage` of their words leaked go.

    All other rows and columns stay as they are, null and empty texts too. With
    several blocks of items, the rows are written to a checkpoint, so that the
    leaks of all blocks are found in the original texts and removed at once.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(block) for block in item_blocks(items, item_id, item_text, width, block_words)]
    if len(blocks) == 1:
        return docs.mapInArrow(_cleaner(blocks[0], text_column, max_coverage), docs.schema)
    shared_dir(docs.sparkSession)
    numbered = docs.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    leaks = _merged_leaks(numbered, blocks, "_row", text_column).where(F.size("hits") > 0)
    found = leaks.select("_row", F.col("hits").alias("_hits"), (F.size("hits") <= max_coverage * F.col("n_words")).alias("_kept"))
    text, leaked = F.col(f"`{text_column}`"), F.col("_hits").isNotNull()
    clean = F.when(leaked, F.arrow_udf(_cut, "string")(F.when(leaked, text), F.col("_hits"))).otherwise(text).alias(text_column)
    rows = numbered.join(found, "_row", "left").where(F.coalesce("_kept", F.lit(True)))
    return rows.select(*[clean if c == text_column else F.col(f"`{c}`") for c in docs.columns])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words repeat a benchmark passage, and a digest of the items concerned."""
    found = find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
