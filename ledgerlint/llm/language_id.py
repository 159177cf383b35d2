"""Name the language of every stretch of a text.

Each word gets a score per language from its letter groups. The scripts of a
word's letters narrow the languages that come into question. A Viterbi pass
then labels all words at once, with a price for every change of language, so
that a lone loan word does not start a new span but a quoted sentence does.
The pass runs over many texts side by side, one word of each at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.samples import fold, sample_per_group
from ledgerlint.llm.words import Words, chunks, find_words, utf8

#: Labelled texts of each language that the letter statistics come from: all of a rarer language, about as many of others.
SAMPLE_PER_LANGUAGE = 2000
#: Hashed groups of three bytes.
GROUPS = 1 << 16
#: Log-likelihood that a change of language costs.
SWITCH = 12.0
#: Bytes of text whose words are labelled together, times languages.
TOGETHER = 1 << 26
UNKNOWN = "und"

LETTERS = np.zeros(256, bool)
LETTERS[97:123] = LETTERS[128:] = True

#: First UTF-8 bytes of the Unicode blocks of each script; other bytes are Latin or belong to no script.
SCRIPT_RANGES = {
    "greek": (0xCD, 0xCF),
    "cyrillic": (0xD0, 0xD4),
    "hebrew": (0xD6, 0xD7),
    "arabic": (0xD8, 0xDB),
    "indic": (0xE0, 0xE0),
    "southeast_asian": (0xE1, 0xE1),
    "east_asian": (0xE3, 0xE9),
    "hangul": (0xEA, 0xED),
}
_SCRIPT = np.zeros(256, np.uint8)
for _number, (_low, _high) in enumerate(SCRIPT_RANGES.values(), 1):
    _SCRIPT[_low : _high + 1] = _number


@dataclass
class LanguageModel:
    """Languages, log-probability of each byte group per language, and which scripts each language uses."""

    names: list[str]
    groups: np.ndarray
    scripts: np.ndarray


def byte_groups(words: Words) -> np.ndarray:
    """Hash of each byte with up to two bytes before it in the same word."""
    data = words.data.astype(np.uint32)
    before, earlier = np.zeros_like(data), np.zeros_like(data)
    before[1:], earlier[2:] = data[:-1], data[:-2]
    before[words.starts] = earlier[words.starts] = 0
    earlier[words.starts[words.ends - words.starts > 1] + 1] = 0
    return ((data | before << 8 | earlier << 16) * np.uint32(0x9E3779B1)) >> np.uint32(16)


def word_scripts(words: Words) -> np.ndarray:
    """Script number of each word: that of its highest-numbered letter, 0 for Latin."""
    if not len(words.starts):
        return np.zeros(0, np.uint8)
    scripts = np.append(_SCRIPT[words.data], np.uint8(0))
    return np.maximum.reduceat(scripts, np.stack([words.starts, words.ends], axis=1).ravel())[::2]


def _count(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    counts, scripts = np.zeros((len(names), GROUPS)), np.zeros((len(names), len(SCRIPT_RANGES) + 1))
    for batch in batches:
        languages = np.array([names.index(x) for x in batch.column("lang").to_pylist()], np.int64)
        data, offsets = utf8(batch.column("text"))
        for lo, hi in chunks(offsets):
            words = find_words(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], LETTERS)
            groups, kinds = byte_groups(words), word_scripts(words)
            inside = LETTERS[words.data]
            for k in range(lo, hi):
                span = slice(words.offsets[k - lo], words.offsets[k - lo + 1])
                counts[languages[k]] += np.bincount(groups[span][inside[span]], minlength=GROUPS)
                scripts[languages[k]] += np.bincount(kinds[words.first[k - lo] : words.first[k - lo + 1]], minlength=scripts.shape[1])
    # Most languages use few of the letter groups, so the counts are small once compressed.
    yield pa.RecordBatch.from_arrays([pa.array([zlib.compress(counts.tobytes(), 1)]), pa.array([scripts.tobytes()])], ["counts", "scripts"])


def fit_languages(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Letter statistics of every language that is given for any text, from about `per_language` texts each, or all if there are fewer."""
    rows = labelled.where(F.col(language_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    names = sorted(sizes)
    sample = sample_per_group(rows, "lang", sizes, per_language).select("text", "lang")
    found = sample.repartition(1).mapInArrow(lambda batches: _count(batches, names), "counts binary, scripts binary").collect()
    counts = np.frombuffer(zlib.decompress(found[0]["counts"])).reshape(len(names), GROUPS) if found and names else np.zeros((0, GROUPS))
    scripts = np.frombuffer(found[0]["scripts"]).reshape(len(names), -1) if found and names else np.zeros((0, len(SCRIPT_RANGES) + 1))
    shares = (counts + 0.1) / (counts.sum(axis=1, keepdims=True) + 0.1 * GROUPS)
    return LanguageModel(names, np.log(shares).astype(np.float32), scripts >= 0.01 * scripts.sum(axis=1, keepdims=True).clip(1))


def word_scores(words: Words, model: LanguageModel) -> np.ndarray:
    """Log-likelihood of each word per language, relative to its best one; languages of another script are out."""
    groups, out = byte_groups(words), np.empty((len(words.starts), len(model.names)), np.float32)
    total = np.zeros(len(groups) + 1)
    for k, table in enumerate(model.groups):
        np.cumsum(table[groups], out=total[1:])
        out[:, k] = total[words.ends] - total[words.starts]
    fits = model.scripts.T[word_scripts(words)]
    fits |= ~fits.any(axis=1, keepdims=True)
    out[~fits] -= 50
    return out - out.max(axis=1, keepdims=True)


def best_labels(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The labels with the highest total score per text, where each change of label costs `switch`."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), "left")
    came = np.empty(scores.shape, np.int16)
    totals = np.zeros((len(sizes), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for step in range(steps):
        now = totals[: active[step]]
        best = now.argmax(axis=1).astype(np.int16)
        moved = now.max(axis=1, keepdims=True) - np.float32(switch)
        at = begin[: active[step]] + step
        came[at] = np.where(now >= moved, own, best[:, None])
        now = np.maximum(now, moved) + scores[at]
        totals[: active[step]] = now - now.max(axis=1, keepdims=True)
    labels = np.zeros(len(scores), np.int16)
    here = totals.argmax(axis=1).astype(np.int16)
    for step in range(steps - 1, -1, -1):
        at = begin[: active[step]] + step
        labels[at] = here[: active[step]]
        here[: active[step]] = came[at, here[: active[step]]]
    return labels


def label_texts(texts: pa.Array, model: LanguageModel, switch: float = SWITCH) -> list[tuple[str, float, list[dict]]]:
    """Main language, its share of the letters, and the spans (code points) of each text."""
    data, offsets = utf8(texts)
    out: list[tuple[str, float, list[dict]]] = []
    for lo, hi in chunks(offsets, TOGETHER // max(1, len(model.names))):
        scores, firsts, places, sizes = [], [np.zeros(1, np.int64)], [], []
        for a, b in chunks(offsets[lo : hi + 1]):
            words = find_words(data[offsets[lo + a] : offsets[lo + b]], offsets[lo + a : lo + b + 1] - offsets[lo + a], LETTERS)
            scores.append(word_scores(words, model))
            points = np.append(0, np.cumsum(words.data & 0xC0 != 0x80))
            owner = np.repeat(np.arange(b - a), np.diff(words.first))
            base = points[words.offsets[:-1]][owner]
            places.append(np.stack([points[words.starts] - base, points[words.ends] - base], axis=1))
            sizes.append(words.ends - words.starts)
            firsts.append(words.first[1:] + firsts[-1][-1])
        first, place, size = np.concatenate(firsts), np.concatenate(places), np.concatenate(sizes)
        labels = best_labels(np.concatenate(scores), first, switch)
        changes = np.flatnonzero(np.append(True, np.diff(labels) != 0)) if len(labels) else np.zeros(0, np.int64)
        changes = np.unique(np.concatenate([changes, first[:-1][np.diff(first) > 0]]))
        for text in range(hi - lo):
            begin, end = int(first[text]), int(first[text + 1])
            if begin == end or not model.names or not _has_letter(texts[lo + text].as_py()):
                out.append((UNKNOWN, 0.0, []))
                continue
            letters = np.bincount(labels[begin:end], size[begin:end], len(model.names))
            starts = changes[np.searchsorted(changes, begin) : np.searchsorted(changes, end)]
            ends = np.append(starts[1:], end) - 1
            spans = [{"start": int(place[s, 0]), "end": int(place[e, 1]), "lang": model.names[labels[s]]} for s, e in zip(starts, ends, strict=True)]
            out.append((model.names[int(letters.argmax())], float(letters.max() / letters.sum()), spans))
    return out


def _has_letter(text: str) -> bool:
    return any(c.isalpha() for c in text)


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text", switch: float = SWITCH) -> DataFrame:
    """`docs` with `lang_pred`, `score` (the share of letters in that language) and the labelled spans.

    Null texts and texts without a letter are `und` with score 0 and no span.
    Columns of the input that have the name of a new one are replaced.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double, spans: array<struct<start: int, end: int, lang: string>>>")
    def found(texts: pa.Array) -> pa.Array:
        names, scores, spans = zip(*label_texts(texts, model, switch), strict=True) if len(texts) else ((), (), ())
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, kind)], ["lang_pred", "score", "spans"])

    made = docs.withColumn("_found", found(F.col(text_column)))
    new = ["lang_pred", "score", "spans"]
    return made.select(*[F.col(f"`{c}`") for c in docs.columns if c not in new], *[F.col(f"_found.{c}").alias(c) for c in new])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document. A quarter of the ids is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
