"""Score texts for toxicity with logistic regression, learned by FTRL-proximal updates.

Features are hashed single words, word beginnings (which many insults in one
language share), word pairs and pairs with one word between them, each counted
once per text. FTRL-proximal keeps a learning rate per
feature and sets the weights of uninformative ones to exactly zero, so the
model is a short list that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.samples import bounded_sample, fold
from ledgerlint.llm.words import ALPHANUMERIC, Words, chunks, find_words, mix, utf8

#: Hashed features; the dense weights take 4 bytes each.
FEATURES = 1 << 20
#: Labelled texts of each class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 4000
#: Scores from here on count as toxic.
THRESHOLD = 0.7


def word_beginnings(words: Words) -> np.ndarray:
    """Hash of the first four bytes of each word."""
    data = np.append(words.data, np.zeros(4, np.uint8)).astype(np.uint64)
    code = np.ones(len(words.starts), np.uint64)
    for k in range(4):
        code = code << np.uint64(8) | np.where(words.starts + k < words.ends, data[words.starts + k], np.uint64(0))
    return mix(code)


def feature_numbers(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Features of every word, word pair and skip pair, and the text each is in; repeats are kept."""
    text = np.repeat(np.arange(len(words.first) - 1, dtype=np.int32), np.diff(words.first))
    found, owners = [words.hashes, word_beginnings(words)], [text, text]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        found.append(mix(words.hashes[:-gap] * np.uint64(2 * gap + 1) + words.hashes[gap:])[same])
        owners.append(text[gap:][same])
    return (np.concatenate(found) & np.uint64(FEATURES - 1)).astype(np.int32), np.concatenate(owners)


class FtrlProximal:
    """Per-feature FTRL-proximal state; the last coordinate is the intercept, which has no penalty."""

    def __init__(self, rate: float = 1.0, smoothing: float = 1.0, l1: float = 3.0, l2: float = 0.5) -> None:
        self.rate, self.smoothing, self.l2 = rate, smoothing, l2
        self.l1 = np.full(FEATURES + 1, l1, np.float32)
        self.l1[-1] = 0
        self.pull, self.squares = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[at]
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - self.l1[at], 0)
        return -shrunk / ((self.smoothing + np.sqrt(self.squares[at])) / self.rate + self.l2)

    def learn(self, features: np.ndarray, label: int) -> None:
        """One step on a text whose distinct features are given."""
        at = np.append(features, FEATURES)
        weights = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        squares = self.squares[at]
        self.pull[at] += error - (np.sqrt(squares + error * error) - np.sqrt(squares)) / self.rate * weights
        self.squares[at] = squares + error * error


def _fit(batches: Iterator[pa.RecordBatch], passes: int) -> Iterator[pa.RecordBatch]:
    texts, labels = [], []
    for batch in batches:
        data, offsets = utf8(batch.column("text"))
        labels += batch.column("label").to_pylist()
        for lo, hi in chunks(offsets):
            features, owners = feature_numbers(find_words(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], ALPHANUMERIC))
            pairs = np.unique(owners.astype(np.int64) * FEATURES + features)
            texts += np.split((pairs % FEATURES).astype(np.int32), np.searchsorted(pairs, np.arange(1, hi - lo) * FEATURES))
    model = FtrlProximal()
    for turn in range(passes):
        for k in np.random.default_rng(turn).permutation(len(texts)):
            model.learn(texts[k], labels[k])
    weights = model.weights()
    kept = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(kept, pa.int32()), pa.array(weights[kept], pa.float64())], ["feature", "weight"])


def fit_weights(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", per_class: int = SAMPLE_PER_CLASS, passes: int = 5) -> dict[int, float]:
    """Non-zero weights by feature, learned from at most `per_class` texts with label 1 and as many with label 0.

    The intercept is shifted to the share of label 1 among all labels, so that
    scores are probabilities for the whole table. Rows without id or label are
    not used. Without any labelled text every score is 0.5.
    """
    known = labels.where(F.col(label_column).isin(0, 1)).select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    chosen = None
    for label in sizes:
        ids = bounded_sample(known.where(F.col("label") == label), "id", per_class).withColumn("label", F.lit(label))
        chosen = ids if chosen is None else chosen.unionByName(ids)
    if chosen is None:
        return {}
    sample = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id").select("id", "text", "label")
    rows = sample.repartition(1).sortWithinPartitions("id", "label").mapInArrow(lambda batches: _fit(batches, passes), "feature int, weight double").collect()
    weights = {row["feature"]: row["weight"] for row in rows}
    if len(sizes) == 2:
        used = {label: min(n, per_class) for label, n in sizes.items()}
        weights[FEATURES] = weights.get(FEATURES, 0.0) + float(np.log(sizes[1] / sizes[0]) - np.log(used[1] / used[0]))
    return weights


def toxicity_score(text: Column, weights: dict[int, float]) -> Column:
    """Probability that a text is toxic; null and empty texts get the intercept's."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        dense = np.zeros(FEATURES + 1, np.float32)
        dense[list(weights)] = list(weights.values())
        data, offsets = utf8(texts)
        out = np.zeros(len(texts))
        for lo, hi in chunks(offsets):
            features, owners = feature_numbers(find_words(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], ALPHANUMERIC))
            used = np.flatnonzero(dense[features])
            pairs = np.unique(owners[used].astype(np.int64) * FEATURES + features[used])
            out[lo:hi] = np.bincount(pairs // FEATURES, dense[pairs % FEATURES], hi - lo)
        return pa.array(1 / (1 + np.exp(-np.clip(out + dense[-1], -30, 30))))

    return score(text)


def drop_toxic(docs: DataFrame, weights: dict[int, float], text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    return docs.where(toxicity_score(F.col(text_column), weights) < threshold)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A third of the ids is held out from learning."""
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    weights = fit_weights(docs, labels.where(fold(F.col("doc_id"), 3) != 1))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), toxicity_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))
