"""Chat formatting with typed content parts and a loss mask.

A conversation becomes one string of marked turns. A visitor flattens each turn's
parts: text is escaped so that no text can imitate a mark, and an image, audio clip
or document becomes a numbered placeholder, with its reference and the number of
tokens that it expands to recorded beside the string. The string can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Tokens that one unit of an attachment expands to: an image tile, a second of
#: audio, a page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}
PART_TYPE = "struct<kind: string, text: string, ref: string, units: bigint>"

_MARK = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    """Put one more backslash into everything that is, or escapes, the start of a mark."""
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


class Attachment(NamedTuple):
    placeholder: int
    kind: str
    ref: str | None
    tokens: int


class PartVisitor:
    """Flattens the parts of one conversation, in order."""

    def __init__(self) -> None:
        self.attachments: list[Attachment] = []

    def visit(self, part: dict) -> str:
        return getattr(self, f"visit_{part['kind'] or 'text'}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> str:
        return escape(part["text"] or "")

    def visit_image(self, part: dict) -> str:
        return self._attach(part)

    visit_audio = visit_document = visit_image

    def visit_unknown(self, part: dict) -> str:
        raise ValueError(f"unknown kind of content part: {part['kind']!r}")

    def _attach(self, part: dict) -> str:
        n = len(self.attachments)
        units = 1 if part["units"] is None else part["units"]
        self.attachments.append(Attachment(n, part["kind"], part["ref"], units * TOKENS_PER_UNIT[part["kind"]]))
        return f"<|{part['kind']}:{n}|>"


class Formatted(NamedTuple):
    text: str
    loss_spans: list[list[int]]
    attachments: list[Attachment]


def _runs(parts: list[dict]) -> Iterator[dict]:
    """``parts`` with neighbouring texts joined, as a mark could be split over several."""
    for is_text, run in groupby(parts, key=lambda part: (part["kind"] or "text") == "text"):
        if is_text:
            yield {"kind": "text", "text": "".join(part["text"] or "" for part in run)}
        else:
            yield from run


def format_conversation(turns: list[dict]) -> Formatted:
    """One string for ``turns`` (role, parts). ``loss_spans`` are the code points of
    the assistant's texts, which a model learns to write; marks and placeholders are outside."""
    visitor, pieces, spans, at = PartVisitor(), [], [], 0
    for turn in turns:
        role = turn["role"] or ""
        pieces.append(f"{TURN}{escape(role)}{TEXT}")
        at += len(pieces[-1])
        for part in _runs(turn["parts"] or []):
            pieces.append(visitor.visit(part))
            if role == "assistant" and part["kind"] == "text":
                spans.append([at, at + len(pieces[-1])])
            at += len(pieces[-1])
        pieces.append(END)
        at += len(END)
    return Formatted("".join(pieces), spans, visitor.attachments)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted string; placeholders stay in the text."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(rows: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans, attachments), one row for each conversation.

    ``rows`` has conv_id, turn, role and either ``text`` or ``parts`` (an array of
    ``PART_TYPE``; a column of that name that is no array is ignored), one row for each turn. Turns go by number, equal numbers by role
    and content, null first; repeated rows are turns of their own. Null roles and
    texts are empty. Rows with a null conv_id form one conversation. A conversation
    is one string, so it is put together in one task.
    """
    given = "parts" in rows.columns and isinstance(rows.schema["parts"].dataType, T.ArrayType)
    parts = F.col("parts") if given else F.array(F.struct(
        F.lit("text").alias("kind"), F.col("text"), F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("long").alias("units")))
    turns = (rows.select("conv_id", F.struct("turn", "role", parts.cast(f"array<{PART_TYPE}>").alias("parts")).alias("row"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [format_conversation(t) for t in batch["turns"].to_pylist()]
            yield pa.record_batch({
                "conv_id": batch["conv_id"], "formatted": pa.array([d.text for d in done], pa.string()),
                "loss_spans": pa.array([d.loss_spans for d in done], pa.list_(pa.list_(pa.int64()))),
                "attachments": pa.array([[a._asdict() for a in d.attachments] for d in done], pa.list_(pa.struct(
                    {"placeholder": pa.int32(), "kind": pa.string(), "ref": pa.string(), "tokens": pa.int64()}.items())))})

    return turns.mapInArrow(run, "conv_id long, formatted string, loss_spans array<array<long>>, attachments "
                                 "array<struct<placeholder: int, kind: string, ref: string, tokens: long>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What ``format_conversations`` wrote, read back from its strings and summed up:
    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars).

    ``turns_sha256`` covers role, line feed, text, line feed of each turn, and
    ``loss_sha256`` all text under the loss mask.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["formatted"].to_pylist(), batch["loss_spans"].to_pylist(), strict=True):
                turns = read_turns(text)
                loss = "".join(unescape(text[a:b]) for a, b in spans)
                rows.append((len(turns), _sha256("".join(f"{role}\n{said}\n" for role, said in turns)),
                             len(loss), _sha256(loss), len(text)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            names = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.record_batch({"conv_id": batch["conv_id"],
                                   **{n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=True)}})

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
