"""Conversations formatted for training by a state machine over roles.

A declarative template says how a turn is marked, which roles may follow which, and which
roles the model is to learn.  The machine walks through a conversation turn by turn, checks
the order of roles, and emits text segments with a loss flag: only the words of learned
roles carry it, never the marks around them.

Characters that make up control strings are escaped inside texts and roles, so no text can
pass for a mark, and unescaping gives every text back exactly.

Rows are sorted by conversation and turn and read as a stream, so a conversation of any
length needs the memory of one turn.

Defined results for odd input: a null text or role counts as empty; a null turn comes first,
and equal turns are ordered by role and text, repeated rows being kept; rows without a
conversation id form one conversation; a turn out of order is formatted and flagged; an
empty table gives an empty result; extra columns are not read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evchunk.context import ship_package

START = "start"
SEGMENTS = "conv_id long, turn long, segment int, text string, in_loss boolean, in_order boolean"
BATCH_ROWS = 2000


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, and which turns follow and are learned.

    ``before`` and ``after`` may use only marks whose first and last characters are escaped
    in texts: backslash and angle brackets.
    """

    before: str = "<turn {role}>"
    after: str = "</turn>\n"
    followers: Mapping[str, frozenset[str]] = field(
        default_factory=lambda: {
            START: frozenset(["system", "user"]),
            "system": frozenset(["user"]),
            "user": frozenset(["assistant"]),
            "assistant": frozenset(["user"]),
        }
    )
    learned: frozenset[str] = frozenset(["assistant"])

    def turn_pattern(self) -> re.Pattern[str]:
        """Matches one formatted turn, its role and text still escaped."""
        opening, closing = self.before.split("{role}")
        inner = r"((?:[^\\<>]|\\.)*)"
        return re.compile(re.escape(opening) + inner + re.escape(closing) + inner + re.escape(self.after), re.S)


def escape(text: str) -> str:
    return re.sub(r"[\\<>]", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def turn_segments(template: ChatTemplate, role: str, text: str) -> list[tuple[str, bool]]:
    """The pieces of one turn, each with whether the model learns it."""
    return [
        (template.before.format(role=escape(role)), False),
        (escape(text), role in template.learned),
        (template.after, False),
    ]


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= BATCH_ROWS or size > 1 << 24:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Segments of all conversations (``conv_id, turn, role, text``), in the order they are to be written.

    Rows: ``conv_id``, ``turn`` counted from 0, ``segment`` within the turn, ``text``, ``in_loss``, and
    ``in_order``, false where the role may not follow the one before it.
    """
    ship_package(conversations.sparkSession)
    schema = pa.schema(
        [("conv_id", pa.int64()), ("turn", pa.int64()), ("segment", pa.int32()), ("text", pa.string()),
         ("in_loss", pa.bool_()), ("in_order", pa.bool_())]
    )

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, turn, state = object(), 0, START
        for conv_id, role, text in _rows(batches):
            if conv_id != current:
                current, turn, state = conv_id, 0, START
            in_order = role in template.followers.get(state, ())
            for i, (piece, in_loss) in enumerate(turn_segments(template, role, text)):
                yield conv_id, turn, i, piece, in_loss, in_order
            turn, state = turn + 1, role

    empty = F.lit("")
    ordered = (
        conversations.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select(F.col("conv_id").cast("long"), "role", "text")
    )
    return ordered.mapInArrow(lambda batches: _batches(segments(batches), schema), SEGMENTS)


class _Reader:
    """Running digests of one conversation, from nothing but its segments."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns = self.loss_chars = self.formatted_chars = 0
        self.in_order = True
        self._pending = ""
        self._all, self._loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, in_loss: bool, in_order: bool, template: ChatTemplate, pattern: re.Pattern[str]) -> None:
        self.formatted_chars += len(text)
        self.in_order = self.in_order and in_order
        if in_loss:
            learned = unescape(text)
            self.loss_chars += len(learned)
            self._loss.update(learned.encode())
        self._pending += text
        if text.endswith(template.after) and (found := pattern.fullmatch(self._pending)):
            role, words = map(unescape, found.groups())
            self._all.update(f"{role}\n{words}\n".encode())
            self.turns += 1
            self._pending = ""

    def row(self) -> tuple:
        if self._pending:
            raise ValueError(f"conversation {self.conv_id} ends inside a turn")
        return (
            self.conv_id, self.turns, self._all.hexdigest(), self.loss_chars, self._loss.hexdigest(),
            self.formatted_chars, self.in_order,
        )


def read_back(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Per conversation, what its formatted text says: turns, learned text and lengths, as counts and digests."""
    ship_package(segments.sparkSession)
    pattern = template.turn_pattern()
    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
         ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("in_order", pa.bool_())]
    )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        reader = None
        for conv_id, text, in_loss, in_order in _rows(batches):
            if reader is None or conv_id != reader.conv_id:
                if reader:
                    yield reader.row()
                reader = _Reader(conv_id)
            reader.add(text, in_loss, in_order, template, pattern)
        if reader:
            yield reader.row()

    ordered = (
        segments.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "segment")
        .select("conv_id", "text", "in_loss", "in_order")
    )
    return ordered.mapInArrow(
        lambda batches: _batches(digests(batches), schema),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, in_order boolean",
    )
