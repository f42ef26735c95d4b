"""Render conversations as one training text each, and read them back.

A rendered turn is ``<turn>ROLE<text>TEXT</turn>``. A control string inside
a role or text is escaped by an exclamation mark after its first character
(``<turn>`` becomes ``<!turn>``, ``<!turn>`` becomes ``<!!turn>``), so the
parser needs no look at neighbouring text and reading is the exact inverse.
Each turn is rendered plainly, parsed and compared; only a turn that does
not come back identical is escaped and compared again.

Conversations of any length pass turn by turn through one ordered stream
per partition: no task ever holds a whole conversation.

Nulls: a null role or text is an empty one. Turns are ordered by turn
number (null first), then role and text; repeated rows stay. Rows without
a conversation id form one conversation with a null id.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<turn>", "<text>", "</turn>"
_CONTROL = re.compile(r"<(!*)(turn|text|/turn)>")

RENDERED_SCHEMA = "conv_id bigint, position bigint, rendered string, in_loss boolean"


def escape(text: str) -> str:
    return _CONTROL.sub(r"<!\1\2>", text)


def _unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: f"<{m[1][1:]}{m[2]}>", text)


def parse(rendered: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered text; ValueError if it is none.

    Grammar: rendered := (TURN body TEXT body END)*, where a body holds
    control strings in escaped form only.
    """
    turns, at = [], 0
    marks = [m for m in _CONTROL.finditer(rendered) if not m[1]]
    if len(marks) % 3:
        raise ValueError("unbalanced turn")
    for opening, middle, closing in zip(marks[::3], marks[1::3], marks[2::3]):
        if (opening[0], middle[0], closing[0]) != (TURN, TEXT, END) or opening.start() != at:
            raise ValueError("misplaced control string")
        turns.append((_unescape(rendered[opening.end():middle.start()]),
                      _unescape(rendered[middle.end():closing.start()])))
        at = closing.end()
    if at != len(rendered):
        raise ValueError("text outside a turn")
    return turns


def render_turn(role: str, text: str) -> str:
    """One rendered turn that parses back to exactly ``role`` and ``text``."""
    source = [(role, text)]
    rendered = f"{TURN}{role}{TEXT}{text}{END}"
    while not _reads_as(rendered, source):
        role, text = escape(role), escape(text)
        rendered = f"{TURN}{role}{TEXT}{text}{END}"
    return rendered


def _reads_as(rendered: str, source: list[tuple[str, str]]) -> bool:
    try:
        return parse(rendered) == source
    except ValueError:
        return False


def render_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """(conv_id, position, rendered, in_loss): one rendered turn per row.

    ``turns`` has conv_id, turn, role and text. The rows of a conversation
    joined by position are its training text; ``in_loss`` marks turns whose
    text counts for the loss. Rows stay grouped and ordered within their
    partition, which ``read_conversations`` relies on.
    """
    def render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, position = object(), 0
        for frame in frames:
            rows = []
            for conv_id, role, text in zip(frame.conv_id, frame.role, frame.text):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                position = position + 1 if conv_id == conversation else 0
                conversation = conv_id
                rows.append((conv_id, position, render_turn(role, text), role == loss_role))
            out = pd.DataFrame(rows, columns=["conv_id", "position", "rendered", "in_loss"])
            yield out.astype({"conv_id": "Int64"})

    ordered = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInPandas(render, RENDERED_SCHEMA)


SUMMARY_SCHEMA = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                  "loss_sha256 string, formatted_chars bigint")


def read_conversations(rendered: DataFrame) -> DataFrame:
    """Parse rendered conversations and digest what was read.

    One row per conversation: its turns, a hash over role and text lines,
    length and hash of the unescaped text under the loss mask, and the
    length of the rendered text. ``rendered`` comes straight from
    ``render_conversations``.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = None
        for frame in frames:
            done = []
            for conv_id, position, text, in_loss in frame.itertuples(index=False, name=None):
                if position == 0:
                    done += [digest.row()] if digest else []
                    digest = _Digest(None if pd.isna(conv_id) else int(conv_id))
                digest.add(text, in_loss)
            yield _summaries(done)
        yield _summaries([digest.row()] if digest else [])

    return rendered.mapInPandas(read, SUMMARY_SCHEMA)


def _summaries(rows: list[tuple]) -> pd.DataFrame:
    names = [c.split()[0] for c in SUMMARY_SCHEMA.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})


class _Digest:
    """Running hashes and lengths of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, rendered: str, in_loss: bool) -> None:
        self.chars += len(rendered)
        for role, text in parse(rendered):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
            if in_loss:
                self.loss_chars += len(text)
                self.loss.update(text.encode())

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars,
                self.loss.hexdigest(), self.chars)
