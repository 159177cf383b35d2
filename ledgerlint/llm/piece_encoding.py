"""Encode texts as the pieces of a SentencePiece model, and decode them again.

The model is compiled into three small transducers: the normaliser rewrites
characters, the pieces map character runs to ids at the cost of their score,
and byte fallback spells any other character as bytes at a higher cost. A
text composed with them is a lattice, and its encoding is the path of least
total cost (the shortest path of the tropical semiring).

A unigram model means exactly that. In a model of merges, a score says only
which merge comes first. There a state also remembers the piece that led to it,
and lets a next piece follow only if merging would leave the two apart. One path
remains, at no cost: the pieces that merging itself gives.

No path crosses a word start, as no piece has a space mark after another
character. So each distinct word is solved once and then looked up. The new words of
some texts are composed and solved together, one character further at a time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.llm.words import chunks

SPACE = "▁"
#: Cost of byte fallback above that of the dearest piece.
FALLBACK_COST = 10.0
#: Solved words that a task remembers before it starts afresh.
REMEMBERED = 200_000
#: Characters of the new words that are solved together; a longer word is solved alone.
SOLVED_TOGETHER = 1 << 18
#: Characters that are normalised together when a model is read. All of Unicode at once takes hundreds of megabytes.
NORMALISED_TOGETHER = 1 << 14


@dataclass(frozen=True)
class PieceModel:
    """What the transducers are compiled from: rewriting rules for characters other than the space, ids and costs of the pieces, ids of the 256 bytes, and the bytes of each id.

    For a model of merges, `halves` has the two parts that each piece was last
    merged from; none for a character, and no entry for a piece that merging never gives.
    """

    rewrites: dict[str, str]
    costs: dict[str, tuple[int, float]]
    bytes_at: list[int]
    spelled: list[bytes]
    leading_space: bool
    halves: dict[str, tuple[str, str] | None] | None = None


def merge(text: str, costs: dict[str, tuple[int, float]]) -> tuple[list[str], tuple[str, str] | None]:
    """The pieces that merging gives for a short text, and the last two that were merged. The cheapest merge comes first, of equal ones the leftmost."""
    parts, last = list(text), None
    while found := [(costs[one + other][1], k) for k, (one, other) in enumerate(zip(parts, parts[1:])) if one + other in costs]:
        k = min(found)[1]
        last = parts[k], parts[k + 1]
        parts[k : k + 2] = ["".join(last)]
    return parts, last


def read_model(path: str, merges: bool | None = None) -> PieceModel:
    """Pieces of a SentencePiece file with byte fallback, with its normaliser's rules for single characters.

    `merges` says whether it is a model of merges. If it isn't given, a model
    whose scores are all whole numbers counts as one, as these are ranks.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    costs, bytes_at, spelled = {}, [0] * 256, []
    for number in range(model.get_piece_size()):
        piece = model.id_to_piece(number)
        if model.is_byte(number):
            bytes_at[int(piece[3:5], 16)] = number
            spelled.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(number) or model.is_unknown(number):
            spelled.append(b"")
        else:
            costs[piece] = (number, -model.get_score(number))
            spelled.append(piece.replace(SPACE, " ").encode())
    if not all(bytes_at):
        raise ValueError("the model has no byte fallback")
    leading = model.id_to_piece(model.encode("a")[0]).startswith(SPACE)
    rewrites = {}
    for start in range(1, 0x110000, NORMALISED_TOGETHER):
        codes = range(start, min(start + NORMALISED_TOGETHER, 0x110000))
        characters = [chr(code) for code in codes if not 0xD800 <= code < 0xE000 and chr(code) not in (" ", SPACE)]
        normal = [text.removeprefix(SPACE if leading else "") for text in model.normalize(characters)]
        rewrites.update((old, new) for old, new in zip(characters, normal, strict=True) if old != new)
    if merges is None:
        merges = all(cost == int(cost) for _, cost in costs.values())
    halves = {piece: last for piece in costs for parts, last in [merge(piece, costs)] if len(parts) == 1} if merges else None
    return PieceModel(rewrites, costs, bytes_at, spelled, leading, halves)


class Transducer:
    """The compiled model: arcs sorted by state and character, and for each state the piece that ends there with its cost. It remembers the ids (int32 bytes) of normalised words."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.rewritten = re.compile(f"[{re.escape(''.join(model.rewrites))}]") if model.rewrites else None
        arcs, finals = {}, {}
        for piece, final in model.costs.items():
            if model.halves is not None and piece not in model.halves:
                continue
            state = 0
            for character in piece:
                state = arcs.setdefault(state << 21 | ord(character), len(arcs) + 1)
            finals[state] = final
        self.arcs = np.array(sorted(arcs), np.int64)
        self.targets = np.array([arcs[arc] for arc in self.arcs.tolist()])
        self.pieces, self.costs = np.full(len(arcs) + 1, -1), np.zeros(len(arcs) + 1)
        ends = list(finals)
        self.pieces[ends], self.costs[ends] = zip(*finals.values())
        self.fallback = self.costs[ends].max() + FALLBACK_COST
        self.bytes_at = np.array(model.bytes_at)
        self.solved: dict[str, bytes] = {}
        self.names = {number: piece for piece, (number, _) in model.costs.items()}
        self.apart: dict[int, bool] = {}
        self.ranks = {piece: cost for piece, (_, cost) in model.costs.items()}
        halves = model.halves or {}
        # For each piece the rank of its last merge (-1 for a character), and the two parts.
        self.made = {piece: (self.ranks[piece], *half) if half else (-1.0, "", "") for piece, half in halves.items()}
        # Pieces that rank before a part of theirs, so that ranks do not tell the order of their merges.
        self.early = {piece for piece, half in halves.items() if half and any(halves.get(part) and self.ranks[part] > self.ranks[piece] for part in half)}
        if any(SPACE in piece.lstrip(SPACE) for piece in model.costs):
            self.words = re.compile(r"(?s).+")
        else:
            alone = "".join(sorted(c for c in "\n\t\r" if not any(c in piece and piece != c for piece in model.costs)))
            apart = re.escape(alone)
            self.words = re.compile(f"{SPACE}*[^{SPACE}{apart}]+|{SPACE}+" + (f"|[{apart}]" if alone else ""))

    def _stay_apart(self, one: str, other: str) -> bool:
        """Whether merging the text of two pieces gives these two.

        Their merges are undone from the last one back. If at any moment the two
        pieces that touch would have merged with each other first, they can't stay apart.
        """
        if one in self.early or other in self.early:
            return merge(one + other, self.model.costs)[0] == [one, other]
        ranks, made, before = self.ranks, self.made, np.inf
        (left, _, inner), (right, outer, _) = made[one], made[other]
        while True:
            if ranks.get(one + other, np.inf) < before:
                return False
            if left > right:
                one, before = inner, left
                left, _, inner = made[one]
            elif right < 0:
                return True
            else:  # of equal merges the left one comes first
                other, before = outer, right + 0.5
                right, outer, _ = made[other]

    def _may_follow(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """For pairs of piece ids (-1: bytes or the start of a word), whether they can stand side by side."""
        allowed = (before < 0) | (after < 0)
        pairs, back = np.unique((before << 32 | after)[~allowed], return_inverse=True)
        for pair in pairs.tolist():
            if pair not in self.apart:
                self.apart[pair] = self._stay_apart(self.names[pair >> 32], self.names[pair & 0xFFFFFFFF])
        allowed[~allowed] = np.array([self.apart[pair] for pair in pairs.tolist()], bool)[back]
        return allowed

    def _lattice(self, characters: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, width, piece (-1: bytes) and cost of every arc of some words. `room` is the number of characters from each one to its word's end."""
        live, state, width, found = np.arange(len(characters)), np.zeros(len(characters), np.int64), 0, []
        single = np.zeros(len(characters), bool)
        while len(live):
            arc = state << 21 | characters[live + width]
            at = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            known = self.arcs[at] == arc
            live, state, width = live[known], self.targets[at[known]], width + 1
            ends = self.pieces[state] >= 0
            found.append((live[ends], np.full(ends.sum(), width), self.pieces[state[ends]], self.costs[state[ends]]))
            if width == 1:
                single[live[ends]] = True
            longer = room[live] > width
            live, state = live[longer], state[longer]
        spelled = np.flatnonzero(~single)
        found.append((spelled, np.ones_like(spelled), np.full(len(spelled), -1), np.full(len(spelled), self.fallback)))
        return tuple(map(np.concatenate, zip(*found)))

    def shortest_paths(self, words: list[str]) -> list[bytes]:
        """Ids along the cheapest path through each word (none empty); of equal paths, the one whose last piece starts first."""
        characters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.array([len(word) for word in words])
        last = np.cumsum(sizes)
        word = np.repeat(np.arange(len(words)), sizes)
        starts, widths, pieces, costs = self._lattice(characters, last[word] - np.arange(len(characters)))
        # Node i + w lies before character i of word w, so that each word has one node more than characters.
        place = starts - (last - sizes)[word[starts]]
        order = np.argsort(place, kind="stable")
        sources, widths, pieces, costs = (starts + word[starts])[order], widths[order], pieces[order], costs[order]
        first = last - sizes + np.arange(len(words))
        nodes = len(characters) + len(words)
        cost, came, piece = np.full(nodes, np.inf), np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
        cost[first], piece[first] = 0, -1
        steps = np.append(0, np.cumsum(np.bincount(place)))
        for lo, hi in zip(steps[:-1].tolist(), steps[1:].tolist()):
            # Arcs of one step that start in the same word end at different nodes.
            source, target = sources[lo:hi], sources[lo:hi] + widths[lo:hi]
            if self.model.halves is None:
                total = cost[source] + costs[lo:hi]
            else:
                total = np.where(self._may_follow(piece[source], pieces[lo:hi]), cost[source], np.inf)
            better = total < cost[target]
            target = target[better]
            cost[target], came[target], piece[target] = total[better], source[better], pieces[lo:hi][better]
        on_path, is_first = np.zeros(nodes, bool), np.zeros(nodes, bool)
        is_first[first] = True
        at = last + np.arange(len(words))
        while len(at):
            on_path[at] = True
            at = came[at]
            at = at[~is_first[at]]
        path = np.flatnonzero(on_path)
        ids, owner = piece[path], np.searchsorted(first, path, "right") - 1
        spelled = characters[path - owner - 1][ids < 0]
        long = np.ones(len(ids), np.int64)
        long[ids < 0] = 1 + (spelled > 0x7F) + (spelled > 0x7FF) + (spelled > 0xFFFF)
        out = np.repeat(ids, long)
        out[out < 0] = self.bytes_at[np.frombuffer(spelled.astype(np.uint32).tobytes().decode("utf-32-le").encode(), np.uint8)]
        ends = np.cumsum(np.bincount(owner, long, len(words)).astype(np.int64)) * 4
        data = out.astype(np.int32).tobytes()
        return [data[lo:hi] for lo, hi in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as int32 bytes; none for a null or empty text."""
        split = []
        for text in texts:
            if text and self.rewritten:
                text = self.rewritten.sub(lambda found: self.model.rewrites[found[0]], text)
            text = (text or "").replace(" ", SPACE)
            split.append(self.words.findall(SPACE + text if text and self.model.leading_space else text))
        if len(self.solved) >= REMEMBERED:
            self.solved.clear()
            self.apart.clear()
        new = list(set().union(*split).difference(self.solved))
        for lo, hi in chunks(np.append(0, np.cumsum([len(word) for word in new])), SOLVED_TOGETHER):
            self.solved.update(zip(new[lo:hi], self.shortest_paths(new[lo:hi])))
        return [b"".join(map(self.solved.__getitem__, words)) for words in split]


def decode_ids(ids: pa.Array, model: PieceModel, spelled: pa.Array) -> pa.Array:
    """The text that each list of ids spells, without the space that encoding put in front. `spelled` holds the model's bytes of each id."""
    ends = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)))
    _, starts, data = spelled.take(ids.flatten()).buffers()
    starts = np.frombuffer(starts, np.int64) if starts and starts.size else np.zeros(1, np.int64)
    texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(starts[ends]), data or pa.py_buffer(b"")])
    try:
        texts = texts.cast(pa.string())
    except pa.ArrowInvalid:  # ids that no text was encoded to
        texts = pa.array([text.as_py().decode("utf-8", "replace") for text in texts], pa.string())
    if model.leading_space:
        texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
    return pc.if_else(ids.is_valid(), texts, None)


def _encoder(compiled, text_column: str, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks that run in the same process share it, with the words that are solved already.
        transducer: Transducer = compiled.value
        for batch in batches:
            texts = batch.column(text_column)
            sizes = np.append(0, np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in texts]))
            for lo, hi in chunks(sizes):
                part = batch.slice(lo, hi - lo)
                found = transducer.encode(part.column(text_column).to_pylist())
                ends = np.append(0, np.cumsum([len(ids) // 4 for ids in found])).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
                kept = [part.column(name) for name in schema.names[:-1]]
                yield pa.RecordBatch.from_arrays([*kept, ids], schema.names)

    return encode


def encode_pieces(docs: DataFrame, model: PieceModel, text_column: str = "text", ids_column: str = "piece_ids") -> DataFrame:
    """`docs` with the ids of each text, last; an input column of that name is replaced. Null and empty texts have no ids."""
    rows = docs.drop(ids_column)
    out = rows.withColumn(ids_column, F.array().cast("array<int>")).schema
    names = pa.schema([(field.name, pa.null()) for field in out])
    return rows.mapInArrow(_encoder(docs.sparkSession.sparkContext.broadcast(Transducer(model)), text_column, names), out)


def decode_pieces(docs: DataFrame, model: PieceModel, ids_column: str = "piece_ids", text_column: str = "decoded") -> DataFrame:
    """`docs` with the text that the ids spell; null ids give a null text."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelled = pa.array(held.value.spelled, pa.large_binary())
        for ids in batches:
            yield decode_ids(ids, held.value, spelled)

    return docs.withColumn(text_column, decoded(F.col(ids_column)))


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives back the text."""
    model = read_model(model_path or default_model())
    encoded = encode_pieces(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), model)
    exact = F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), SPACE, " ")
    return decode_pieces(encoded, model).select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), exact.alias("decodes_exactly"), "piece_ids")
