"""Score texts with an n-gram language model that is too large for any one machine.

Documents are dealt into blocks of bounded size. Each block lists its distinct
n-grams with their counts in learning texts; shards of the n-gram space add up
what all blocks list and answer each block with the totals. A block then builds
a trie of just the n-grams that occur in it and scores its documents. So the
whole corpus counts, nothing is pruned, and no task holds more than a block.

A trie has one level per n-gram length. An Elias-Fano sequence of pointers
gives each context's range of successors; within the range, words are searched
in order. Probabilities and back-off weights are 16-bit codes. The levels lie
in memory-mapped files without a name, which vanish with the task.
"""

from __future__ import annotations

import tempfile
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.samples import fold
from ledgerlint.llm.words import SPACED, chunks, find_words, mix, utf8

#: Longest n-gram.
ORDER = 3
#: Bytes of text in a block, on average.
BLOCK_BYTES = 6_000_000
#: Bits of the keys under which blocks and shards exchange words, and the fewest bits for longer n-grams.
WORD_BITS, LEAST_BITS = 62, 40
#: Share of a context's probability that goes to the shorter context: OPEN * count ** -FADE.
OPEN, FADE = 0.95, 0.05
#: Steps per unit of log10 in stored probabilities.
STEPS = 4000
END = np.uint64(0x5851F42D4C957F2D)


def ngram_bits(size: int) -> int:
    """Bits of the keys of longer n-grams for `size` bytes of text.

    A text has no more n-grams than bytes. So an unseen n-gram takes on the count
    of another in less than one of 65,536 cases, up to 70 TB of text. Beyond
    that, keys have 62 bits and the share grows with the text: 1 in 46,000 at
    100 TB.
    """
    return min(WORD_BITS, max(LEAST_BITS, 16 + size.bit_length()))


class EliasFano:
    """A rising sequence of integers below `limit`: low bytes as they are, the rest as gaps in unary."""

    def __init__(self, values: np.ndarray, limit: int) -> None:
        self.size, self.width = len(values), 0
        while (limit >> 8 * self.width) > 4 * self.size + 64:
            self.width += 1
        self.low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.width].copy()
        high = (values.astype(np.uint64) >> np.uint64(8 * self.width)).astype(np.int64)
        bits = np.zeros(self.size + (int(high[-1]) if self.size else 0) + 1, bool)
        bits[high + np.arange(self.size)] = True
        self.high = np.packbits(bits)

    def values(self) -> np.ndarray:
        out = np.zeros((self.size, 8), np.uint8)
        out[:, : self.width] = self.low
        high = np.flatnonzero(np.unpackbits(self.high))[: self.size] - np.arange(self.size)
        return out.view("<u8").ravel() | high.astype(np.uint64) << np.uint64(8 * self.width)

    def to_bytes(self) -> bytes:
        return np.array([self.size, self.width], "<i8").tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, raw: bytes) -> EliasFano:
        out = cls.__new__(cls)
        out.size, out.width = np.frombuffer(raw, "<i8", 2).tolist()
        out.low = np.frombuffer(raw, np.uint8, out.size * out.width, 16).reshape(out.size, out.width)
        out.high = np.frombuffer(raw, np.uint8, offset=16 + out.size * out.width)
        return out


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts in a byte each; those from 255 on follow in full."""
    return np.int64(len(counts)).tobytes() + np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].astype("<i8").tobytes()


def unpack_counts(raw: bytes) -> np.ndarray:
    size = int(np.frombuffer(raw, "<i8", 1)[0])
    counts = np.frombuffer(raw, np.uint8, size, 8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(raw[8 + size :], "<i8")
    return counts


def _mapped(array: np.ndarray) -> np.ndarray:
    """The array in a memory-mapped file that has no name."""
    if not array.size:
        return array
    with tempfile.TemporaryFile() as file:
        array.tofile(file)
        file.flush()
        return np.memmap(file, array.dtype, "r", shape=array.shape)


@dataclass
class Level:
    """N-grams of one length, sorted by context and word.

    `pointers` gives the first successor of each context; `scores` and
    `backoffs` are codes of log10 values.
    """

    pointers: EliasFano
    words: np.ndarray
    scores: np.ndarray
    backoffs: np.ndarray

    def find(self, contexts: np.ndarray, words: np.ndarray, vocabulary: int) -> np.ndarray:
        """Place of each word among its context's successors, or -1. A context of -1 has none.

        Counted from its context's share of the vocabulary, each successor is
        larger than the one before, so one search serves all contexts.
        """
        if not len(self.words):
            return np.full(len(words), -1)
        successors = np.repeat(np.arange(self.pointers.size - 1) * vocabulary, np.diff(self.pointers.values().astype(np.int64))) + self.words
        wanted = contexts * vocabulary + words
        place = np.minimum(np.searchsorted(successors, wanted), len(successors) - 1)
        return np.where(successors[place] == wanted, place, -1)


@dataclass
class Grams:
    """Distinct n-grams of one length in a block, sorted by context (a place in the list one shorter) and word.

    `counts` are those in learning texts, `keys` name the n-grams to other
    blocks, `numbers` has the n-gram that ends at each token (-1: none) and
    `sample` a token at which each n-gram ends.
    """

    contexts: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    keys: np.ndarray
    numbers: np.ndarray
    sample: np.ndarray


def _codes(logs: np.ndarray) -> np.ndarray:
    return np.minimum(np.rint(-logs * STEPS), 65535).astype(np.uint16)


class Tokens:
    """Words and closing ends of a block's texts, numbered by their place in the block's sorted vocabulary."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, learned: np.ndarray) -> None:
        data, offsets = utf8(texts)
        parts, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for lo, hi in chunks(offsets):
            found = find_words(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], SPACED)
            parts.append(np.insert(found.hashes, found.first[1:], END))
            counts.append(np.diff(found.first) + 1)
        self.sizes = np.concatenate(counts)
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.place = np.arange(len(self.text)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.learned = learned[self.text]
        numbers, distinct = pd.factorize(np.concatenate(parts) >> np.uint64(64 - WORD_BITS))
        order = np.argsort(distinct)
        self.vocabulary = distinct[order]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.words = rank[numbers]

    def ngrams(self, bits: int) -> list[Grams]:
        """The distinct n-grams of every length; keys of those longer than a word have `bits` bits."""
        size, hashes, numbers = len(self.vocabulary), self.vocabulary, self.words
        sample = np.zeros(size, np.int64)
        sample[numbers] = np.arange(len(numbers))
        out = [Grams(np.zeros(size, np.int64), np.arange(size), np.bincount(numbers[self.learned], minlength=size), hashes, numbers, sample)]
        for length in range(2, ORDER + 1):
            ends = np.flatnonzero(self.place >= length - 1)
            codes = numbers[ends - 1] * size + self.words[ends]
            order = np.argsort(codes)
            codes, learned = codes[order], np.append(0, np.cumsum(self.learned[ends[order]]))
            new = np.append(True, codes[1:] != codes[:-1])[: len(codes)]
            starts = np.flatnonzero(new)
            contexts, words = np.divmod(codes[starts], size)
            hashes = mix(hashes[contexts] * np.uint64(0x9E3779B97F4A7C15) + self.vocabulary[words])
            numbers = np.full(len(self.words), -1)
            numbers[ends[order]] = np.cumsum(new) - 1
            counts = learned[np.append(starts[1:], len(codes))[: len(starts)]] - learned[starts]
            out.append(Grams(contexts, words, counts, hashes >> np.uint64(64 - bits), numbers, ends[order[starts]]))
        return out


def _listed(key: tuple, table: pa.Table, shards: int, bits: int) -> pa.Table:
    """A block's distinct keys and counts, one row per shard and length; a shard covers a range of keys."""
    rows = []
    for length, grams in enumerate(Tokens(table["text"], ~table["held_out"].to_numpy()).ngrams(bits), 1):
        order = np.argsort(grams.keys)
        keys, counts = grams.keys[order], grams.counts[order]
        step = -(-(1 << (WORD_BITS if length == 1 else bits)) // shards)
        cuts = np.searchsorted(keys, np.arange(shards + 1, dtype=np.uint64) * np.uint64(step))
        for shard in range(shards):
            part = slice(cuts[shard], cuts[shard + 1])
            packed = EliasFano(keys[part] - np.uint64(shard * step), step)
            rows.append((shard, key[0].as_py(), length, packed.to_bytes(), pack_counts(counts[part])))
    return pa.table(dict(zip(("shard", "block", "length", "keys", "counts"), map(list, zip(*rows, strict=True)), strict=True)), _LISTED)


_LISTED = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("length", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
_TOTALS = pa.schema([("block", pa.int32()), ("shard", pa.int32()), ("length", pa.int32()), ("totals", pa.binary()), ("tokens", pa.int64()), ("types", pa.int64())])


def _totals(table: pa.Table) -> pa.Table:
    """Answers of one shard: for every block the total counts of the keys that it listed, in the same order."""
    out = {name: [] for name in _TOTALS.names}
    for length in range(1, ORDER + 1):
        rows = table.filter(pa.array(table["length"].to_numpy() == length))
        keys = [EliasFano.from_bytes(raw.as_py()).values() for raw in rows["keys"]]
        counts = np.concatenate([unpack_counts(raw.as_py()) for raw in rows["counts"]]) if keys else np.zeros(0)
        numbers, distinct = pd.factorize(np.concatenate([*keys, np.zeros(0, np.uint64)]))
        sums = np.bincount(numbers, counts, len(distinct)).astype(np.int64)
        answers = np.split(sums[numbers], np.cumsum([len(k) for k in keys])[:-1])
        for block, answer in zip(rows["block"].to_pylist(), answers, strict=True):
            row = (block, table["shard"][0].as_py(), length, pack_counts(answer), int(sums.sum()), int((sums > 0).sum()))
            for name, value in zip(_TOTALS.names, row, strict=True):
                out[name].append(value)
    return pa.table(out, _TOTALS)


def build_trie(ngrams: list[Grams], totals: list[np.ndarray], n_tokens: int, n_types: int) -> list[Level]:
    """Levels of all words of a block, and of its longer n-grams that occur in learning texts.

    `totals` are counts over all blocks, in the order of the n-grams' keys.
    Words have the probability (count + 0.5) / (tokens + 0.5 * (types + 1)). A
    longer n-gram mixes its share of its context's count with the probability
    after the shorter context.
    """
    levels: list[Level] = []
    for length, (grams, total) in enumerate(zip(ngrams, totals, strict=True), 1):
        counts = np.empty(len(total), np.int64)
        counts[np.argsort(grams.keys)] = total
        if length == 1:
            kept, n_contexts, place = np.arange(len(counts)), 1, grams.contexts
            chances = (counts + 0.5) / (n_tokens + 0.5 * (n_types + 1))
        else:
            n_contexts = len(before)
            place = nodes[grams.contexts]
            kept = np.flatnonzero((counts > 0) & (place >= 0))
            place, counts, above = place[kept], counts[kept], before[place[kept]]
            share = OPEN * np.maximum(above, 1) ** -FADE
            shorter = nodes[ngrams[length - 2].numbers[grams.sample[kept]]]
            chances = (1 - share) * counts / np.maximum(above, counts) + share * weights[shorter]
        backoffs = np.log10(OPEN * np.maximum(counts, 1.0) ** -FADE) * (counts > 0)
        pointers = EliasFano(np.searchsorted(place, np.arange(n_contexts + 1)), len(kept) + 1)
        levels.append(Level(pointers, _mapped(grams.words[kept].astype(np.uint32)), _mapped(_codes(np.log10(chances))), _mapped(_codes(backoffs))))
        nodes = np.full(len(total), -1)
        nodes[kept] = np.arange(len(kept))
        weights, before = chances, counts
    return levels


def text_scores(tokens: Tokens, ngrams: list[Grams], levels: list[Level]) -> np.ndarray:
    """log10 probability of each text: each word after its longest known context, with the back-off weights of longer ones."""
    vocabulary, nodes = len(tokens.vocabulary), np.arange(len(tokens.vocabulary))
    score = levels[0].scores[tokens.words].astype(np.int64)
    for shorter, longer, grams in zip(levels, levels[1:], ngrams[1:], strict=False):
        contexts = nodes[grams.contexts]
        nodes = longer.find(contexts, grams.words, vocabulary)
        backoff = np.where(contexts >= 0, shorter.backoffs[contexts], 0).astype(np.int64)
        known = longer.scores[nodes].astype(np.int64) if len(longer.scores) else nodes
        at = np.flatnonzero(grams.numbers >= 0)
        number = grams.numbers[at]
        score[at] = np.where(nodes[number] >= 0, known[number], score[at] + backoff[number])
    return np.bincount(tokens.text, -score / STEPS, len(tokens.sizes))


def _scored(docs: pa.Table, answers: pa.Table, bits: int) -> pa.Table:
    tokens = Tokens(docs["text"], ~docs["held_out"].to_numpy())
    answers = answers.sort_by("shard")
    length = answers["length"].to_numpy()
    totals = [np.concatenate([unpack_counts(raw.as_py()) for raw in answers["totals"].filter(pa.array(length == n))]) for n in range(1, ORDER + 1)]
    n_tokens, n_types = (int(answers[name].to_numpy()[length == 1].sum()) for name in ("tokens", "types"))
    ngrams, counts = tokens.ngrams(bits), totals[0][tokens.words]
    base = np.bincount(tokens.text, np.log10((counts + 0.5) / (n_tokens + 0.5 * (n_types + 1))), docs.num_rows)
    known = np.bincount(tokens.text, counts > 0, docs.num_rows).astype(np.int64)
    scores = text_scores(tokens, ngrams, build_trie(ngrams, totals, n_tokens, n_types))
    columns = [docs["id"], docs["held_out"], tokens.sizes, known, np.full(docs.num_rows, n_tokens), base, scores]
    return pa.table(dict(zip(("id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"), columns, strict=True)))


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """log10 probability of every text under a model of the texts that are not held out.

    Returns the id, `held_out`, `n_tokens` (words and one end), `n_known` (of
    them, those in learning texts), `train_tokens`, `base_score` (single words
    only) and `score`. Null and empty texts consist of their end. A null
    `held_out` counts as false. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks, bits = 1 + size // block_bytes, ngram_bits(size)
    dealt = docs.select(
        F.col(id_column).alias("id"), text.alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.pmod(F.xxhash64(id_column, F.length(text)), F.lit(blocks)).cast("int").alias("block")
    )
    listed = dealt.groupBy("block").applyInArrow(lambda key, table: _listed(key, table, blocks, bits), "shard int, block int, length int, keys binary, counts binary")
    totals = listed.groupBy("shard").applyInArrow(_totals, "block int, shard int, length int, totals binary, tokens long, types long")
    kind = dict(docs.dtypes)[id_column]
    scored = dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        lambda docs, answers: _scored(docs, answers, bits), f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scored.withColumnRenamed("id", id_column)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document. A fifth of the ids is held out from learning."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"), fold(F.col("doc_id"), 5) == 1)
