"""Turn conversations into training text, with a loss mask and references to attachments.

A turn's content is plain text or a list of typed parts. A visitor flattens
the parts in order: text is escaped, every other part leaves a placeholder,
its reference and the number of tokens that it takes once expanded. Each turn
becomes one segment; a conversation's text is its segments in turn order, so
that no conversation has to fit into memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
#: Strings that could be read as the template's own marks; a backslash goes before each in a text.
CONTROL = re.compile(r"\\|###|</turn>|<(?=(?:image|audio|document)>)")
TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|(?!</turn>\n)[^\\])*)</turn>\n", re.DOTALL)
PART_TYPE = "struct<type: string, text: string, ref: string, tokens: int>"
SEGMENT_TYPE = "segment string, loss array<struct<start: int, end: int>>, attachments array<struct<type: string, ref: string, at: int, tokens: int>>, expanded_tokens long"
#: The role whose text the model learns to write.
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: "\\" + m.group(), text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


@dataclass
class PartVisitor:
    """Collects a turn's segment part by part. Positions count code points of the segment."""

    written: str
    learned: bool
    loss: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        """An unknown or missing type is read as text; missing text counts as empty."""
        kind = part.get("type")
        (self.attachment if kind in ("image", "audio", "document") else self.text)(part)

    def text(self, part: dict) -> None:
        start = len(self.written)
        self.written += escape(part.get("text") or "")
        if self.learned and len(self.written) > start:
            self.loss.append({"start": start, "end": len(self.written)})

    def attachment(self, part: dict) -> None:
        self.attachments.append({"type": part["type"], "ref": part.get("ref"), "at": len(self.written), "tokens": int(part.get("tokens") or 0)})
        self.written += f"<{part['type']}>"


def render(role: str | None, parts: list[dict] | None) -> tuple[str, list[dict], list[dict], int]:
    """A turn's segment, its loss spans, its attachments and their expanded tokens."""
    visitor = PartVisitor(TURN_START + escape(role or "").replace(":", "\\:") + ROLE_END, role == LEARNED_ROLE)
    for part in parts or []:
        if part is not None:
            visitor.visit(part)
    return visitor.written + TURN_END, visitor.loss, visitor.attachments, sum(a["tokens"] for a in visitor.attachments)


def format_turns(turns: DataFrame, role_column: str = "role", content_column: str = "text") -> DataFrame:
    """`turns` with a segment, loss spans, attachments and expanded tokens for each row.

    The content is a string, or an array of parts (type, text, ref, tokens).
    A null role or content counts as empty. Columns of the input that have the
    name of a new one are replaced.
    """
    content = F.col(content_column)
    if dict(turns.dtypes)[content_column] == "string":
        content = F.array(F.struct(F.lit("text").alias("type"), content.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(0).alias("tokens")))

    @F.pandas_udf(SEGMENT_TYPE)
    def rendered(roles: pd.Series, contents: pd.Series) -> pd.DataFrame:
        rows = [render(role if isinstance(role, str) else None, parts if parts is None else list(parts)) for role, parts in zip(roles, contents, strict=True)]
        return pd.DataFrame(rows, columns=["segment", "loss", "attachments", "expanded_tokens"])

    names = ["segment", "loss", "attachments", "expanded_tokens"]
    made = turns.withColumn("_rendered", rendered(F.col(role_column), content.cast(f"array<{PART_TYPE}>")))
    return made.select(*[F.col(f"`{c}`") for c in turns.columns if c not in names], *[F.col(f"_rendered.{n}").alias(n) for n in names])


def read_segment(segment: str) -> tuple[str, str]:
    """Role and text of a segment of plain text."""
    found = TURN.fullmatch(segment)
    if not found:
        raise ValueError(f"not one whole turn: {segment[:80]!r}")
    return unescape(found[1]), unescape(found[2])


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Running digests over segments sorted by conversation; only one segment at a time is looked at."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conversation, row = object(), None
    for batch in batches:
        done = []
        for conv, segment, loss in zip(batch["conv"], batch["segment"], batch["loss"], strict=True):
            if row is None or conv != conversation:
                if row:
                    done.append(row)
                conversation, row = conv, [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = read_segment(segment)
            learned = "".join(unescape(segment[span["start"] : span["end"]]) for span in loss)
            row[1] += 1
            row[2].update(f"{role}\n{text}\n".encode())
            row[3] += len(learned)
            row[4].update(learned.encode())
            row[5] += len(segment)
        yield _finished(done, names)
    yield _finished([row] if row else [], names)


def _finished(rows: list[list], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame([[r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5]] for r in rows], columns=names)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from the segments: turns, learned text and length.

    Turns go by `turn`; equal turn numbers go by segment. The digest of a
    conversation needs its turns one after the other, so each conversation is
    read by one task, but as a stream: its size does not matter to memory.
    Turns without an id form one conversation.
    """
    # As text, since pandas rounds large ids that stand beside a null.
    ordered = (
        formatted.select(F.col("conv_id").cast("string").alias("conv"), "turn", "segment", "loss")
        .repartition("conv")
        .sortWithinPartitions("conv", "turn", "segment")
    )
    read = ordered.select("conv", "segment", "loss").mapInPandas(
        _digests, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return read.withColumn("conv_id", F.col("conv_id").cast("long"))
