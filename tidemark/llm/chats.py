"""Chat formatting: turns of typed content parts as one training text per conversation.

A turn is a list of parts: text, images, audio and documents. A visitor flattens them in order;
text stays text, everything else becomes a placeholder, with its reference and the number of
tokens it will take recorded beside the conversation. Turns are framed by control strings. Where
a text holds such a string itself, a backslash is put behind its bracket, one more than is there
already, so that no text can forge a turn and every text can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from math import ceil
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, TURN, TEXT, END = "<s>", "[TURN]", "[TEXT]", "</s>"
PLACEHOLDERS = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}
#: Control strings of this template and of common instruction templates, without their first bracket.
TAILS = r"/?(?:s>|SYS>>|(?:TURN|TEXT|INST|SYS|IMAGE|AUDIO|DOCUMENT)\])"
PLAIN = re.compile(rf"([<\[]\\*)(?={TAILS})")
ESCAPED = re.compile(rf"([<\[]\\*)\\(?={TAILS})")

LEARNED_ROLE = "assistant"
PARTS = "array<struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"


def escape(text: str) -> str:
    return PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


class Attachment(NamedTuple):
    turn: int
    kind: str
    ref: str | None
    n_tokens: int


class Flattener:
    """Visits the parts of a turn in order and collects its text and attachments."""

    def __init__(self, turn: int, patch: int = 28, audio_rate: float = 25.0, page_tokens: int = 1024):
        self.turn, self.patch, self.audio_rate, self.page_tokens = turn, patch, audio_rate, page_tokens
        self.pieces: list[str] = []
        self.said: list[str] = []  # text since the last attachment
        self.attachments: list[Attachment] = []

    def visit(self, part: Mapping[str, Any]) -> None:
        """Parts of unknown kinds are an error: leaving one out would change what a turn says."""
        getattr(self, f"visit_{part['kind'] or 'text'}")(part)

    def visit_text(self, part: Mapping[str, Any]) -> None:
        self.said.append(part["text"] or "")

    def visit_image(self, part: Mapping[str, Any]) -> None:
        self._attach(part, ceil((part["width"] or 0) / self.patch) * ceil((part["height"] or 0) / self.patch))

    def visit_audio(self, part: Mapping[str, Any]) -> None:
        self._attach(part, ceil((part["seconds"] or 0) * self.audio_rate))

    def visit_document(self, part: Mapping[str, Any]) -> None:
        self._attach(part, (part["pages"] or 0) * self.page_tokens)

    def text(self) -> str:
        """All parts visited so far, as they stand in the training text."""
        self.pieces.append(self._said())
        return "".join(self.pieces)

    def _said(self) -> str:
        """Neighbouring texts are escaped as one: a control string may be split over them."""
        joined, self.said = "".join(self.said), []
        return escape(joined)

    def _attach(self, part: Mapping[str, Any], n_tokens: int) -> None:
        self.pieces += [self._said(), PLACEHOLDERS[part["kind"]]]
        self.attachments.append(Attachment(self.turn, part["kind"], part["ref"], n_tokens))


def format_chat(turns: Sequence[tuple[str | None, Sequence[Mapping[str, Any]]]]) -> tuple[str, list[tuple[int, int]], list[Attachment]]:
    """The training text of ``(role, parts)`` turns, the spans to learn, and the attachments.

    Spans are code points of assistant texts as they stand in the training text, ends exclusive.
    """
    out, at, learned, attachments = [START], len(START), [], []
    for number, (role, parts) in enumerate(turns):
        flat = Flattener(number)
        for part in parts:
            flat.visit(part)
        head, text = f"{TURN}{escape(role or '')}{TEXT}", flat.text()
        at += len(head)
        if role == LEARNED_ROLE:
            learned.append((at, at + len(text)))
        at += len(text) + len(END)
        out += [head, text, END]
        attachments += flat.attachments
    return "".join(out), learned, attachments


def read_chat(formatted: str) -> list[tuple[str, str]]:
    """The turns of a training text as ``(role, text)``; placeholders stay in the text."""
    turns = formatted[len(START) :].split(TURN)[1:]
    pairs = (turn.removesuffix(END).split(TEXT) for turn in turns)
    return [(unescape(role), unescape(text)) for role, text in pairs]


def format_chats(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    parts_col: str | None = None,
) -> DataFrame:
    """``(conv_id, formatted, learned, attachments)``, one row per conversation.

    Turns are ordered by number, then role and content, so ties and repeated rows, which all stay,
    have a fixed order. ``parts_col`` names an array of typed parts (see ``PARTS``); without it
    the text is the only part. A null text is an empty one and a null role has no name. Each
    turn without a conversation id is a conversation of its own.
    """
    if parts_col:
        parts = F.coalesce(F.col(parts_col).cast(PARTS), F.array().cast(PARTS))
    else:
        part = F.struct(F.lit("text").alias("kind"), F.col(text_col).cast("string").alias("text"))
        parts = F.array(part)
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), parts.alias("parts"))
    rows = turns.select(F.col(conv_col).alias("conv_id"), turn.alias("t"))
    grouped = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    grouped = grouped.unionByName(rows.where("conv_id is null").select("conv_id", F.array("t").alias("turns")))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        fields = [("turn", pa.int64()), ("kind", pa.string()), ("ref", pa.string()), ("n_tokens", pa.int64())]
        for b in batches:
            texts, learned, attached = [], [], []
            for row in b.column(1):
                text, spans, found = format_chat([(t["role"], t["parts"]) for t in row.as_py()])
                texts.append(text)
                learned.append([{"start": s, "end": e} for s, e in spans])
                attached.append([a._asdict() for a in found])
            columns = [pa.array(texts, pa.string()), pa.array(learned, span), pa.array(attached, pa.list_(pa.struct(fields)))]
            yield pa.RecordBatch.from_arrays([b.column(0), *columns], ["conv_id", "formatted", "learned", "attachments"])

    kind = turns.select(conv_col).schema[0].dataType.simpleString()
    return grouped.mapInArrow(
        each,
        f"conv_id {kind}, formatted string, learned array<struct<start: long, end: long>>, "
        "attachments array<struct<turn: long, kind: string, ref: string, n_tokens: long>>",
    )
