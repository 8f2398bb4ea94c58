"""Format chat turns as training texts in windows of a bounded number of tokens.

A turn reads ``<turn role>``, its text and ``</turn>``, each on lines of its own. Control
strings inside a text get a backslash after their ``<``, which reading takes off again.
A window holds whole turns: prefix sums of their token counts tell how many fit. It begins
with the system turn, if the conversation has one, and a limited number of tokens of turns
from the window before. Such repeated turns are masked, so each assistant text is a
training target once.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.bpe import codec

WINDOW_TOKENS = 4096
HISTORY_TOKENS = 512
Turn = tuple[str, str, int]

_CONTROL = re.compile(r"<(\\*/?turn)")
_ESCAPED = re.compile(r"<\\(\\*/?turn)")
_TURN = re.compile(r"<turn ([^>\n]*)>\n(.*?)\n</turn>\n", re.DOTALL)

WINDOW_FIELDS = "window int, text string, repeated int, tokens long, loss array<struct<start:int,end:int>>"


def _batch(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    kinds = (key_type, pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.list_(span))
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    names = ["conversation", "window", "text", "repeated", "tokens", "loss"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where its text starts and ends in it."""
    head = f"<turn {quote(role, safe=' ')}>\n"
    body = escape(text)
    return f"{head}{body}\n</turn>\n", len(head), len(head) + len(body)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted window."""
    for turn in _TURN.finditer(formatted):
        yield unquote(turn[1]), unescape(turn[2])


class Windows:
    """Chooses the windows of one conversation while its turns arrive in order.

    ``before`` holds the prefix sums of the open window's turns, so the turns that fit, and
    those that may be repeated, are found by bisection. Only one window is held.
    """

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.system: Turn | None = None
        self.turns: list[Turn] = []
        self.before = [0]
        self.repeated = self.number = 0

    def add(self, turn: Turn) -> tuple | None:
        """Take the next turn; return the window that it closes, if any."""
        if turn[0] == "system" and not self.turns and not self.number and self.system is None:
            self.system = turn
            return None
        closed = None
        room = self.budget - (self.system[2] if self.system else 0)
        if len(self.turns) > self.repeated and self.before[-1] + turn[2] > room:
            closed = self.close()
            most = min(self.history, room - turn[2])
            first = bisect_left(self.before, self.before[-1] - most) if most > 0 else len(self.turns)
            self.turns = self.turns[first:]
            self.before = [n - self.before[first] for n in self.before[first:]]
            self.repeated = len(self.turns)
        self.turns.append(turn)
        self.before.append(self.before[-1] + turn[2])
        return closed

    def close(self) -> tuple:
        """The open window: number, text, repeated turns, tokens and spans to train on."""
        shown = [self.system, *self.turns] if self.system else self.turns
        repeated = self.repeated + (self.system is not None and self.number > 0)
        parts, spans, at = [], [], 0
        for i, (role, text, _) in enumerate(shown):
            whole, start, end = format_turn(role, text)
            if i >= repeated and role == "assistant":
                spans.append({"start": at + start, "end": at + end})
            parts.append(whole)
            at += len(whole)
        window = (self.number, "".join(parts), repeated, sum(t[2] for t in shown), spans)
        self.number += 1
        return window


def format_windows(
    turns: DataFrame, rank_lines: bytes, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
    text: str = "text", window_tokens: int = WINDOW_TOKENS, history_tokens: int = HISTORY_TOKENS,
) -> DataFrame:
    """The windows of each conversation, in order: ``window`` (from 0), ``text``, ``repeated``
    (turns at its start that an earlier window has), ``tokens`` and ``loss`` (spans of
    ``text``, in code points, to train on: the assistant's texts).

    Turns go by ``turn``, null last, then role and text; repeated rows are separate turns. A
    null role or text is empty. Tokens are counted for each formatted turn. Only a turn that
    alone exceeds the budget makes a longer window. Rows of a conversation stay in order
    within a partition, and no more than one window is held at a time.
    """

    @F.arrow_udf("long")
    def count(roles: pa.Array, texts: pa.Array) -> pa.Array:
        encoder = codec(rank_lines)
        pairs = zip(roles.to_pylist(), texts.to_pylist(), strict=True)
        return pa.array([len(encoder.encode(format_turn(r, t)[0])) // 4 for r, t in pairs], pa.int64())

    role_text = [F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), *role_text)
    rows = rows.withColumn("tokens", count("role", "text"))
    order = ["conversation", F.asc_nulls_last("turn"), "role", "text"]
    kind = turns.schema[conversation].dataType.simpleString()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, open_window = None, None
        for rows in batches:
            out = []
            for key, r, t, n in zip(*(rows.column(c).to_pylist() for c in ("conversation", "role", "text", "tokens")), strict=True):
                if open_window is None or key != current:
                    if open_window:
                        out.append((current, *open_window.close()))
                    current, open_window = key, Windows(window_tokens, history_tokens)
                if closed := open_window.add((r, t, n)):
                    out.append((current, *closed))
            yield _batch(out, rows.schema.field("conversation").type)
            key_type = rows.schema.field("conversation").type
        if open_window:
            yield _batch([(current, *open_window.close())], key_type)

    ordered = rows.repartition("conversation").sortWithinPartitions(*order).drop("turn")
    made = ordered.mapInArrow(windows, f"conversation {kind}, {WINDOW_FIELDS}")
    return made.withColumnRenamed("conversation", conversation)
