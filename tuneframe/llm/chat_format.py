"""Chat conversations as training text that can be parsed back exactly.

A turn is written as `[INST]role[/INST]text</s>`. Texts may hold these control
strings themselves; these are escaped with a backslash after their first
character, so that none from a text reaches a trainer. Every turn is also parsed
again and compared with its source, and escaped if they differ. The parser is in the same state after
every turn, so turns that survive the round trip one by one survive it in any
sequence, and a conversation of any length is handled a turn at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

OPEN, MIDDLE, CLOSE = "[INST]", "[/INST]", "</s>"
CONTROLS = (OPEN, MIDDLE, CLOSE, "<s>")
_BODIES = "|".join(f"(?<={re.escape(c[0])})(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS)
_ESCAPE = re.compile(_BODIES)
_UNESCAPE = re.compile(_BODIES.replace("(?=\\\\*", r"\\(?=\\*"))
_TURN = re.compile(f"{re.escape(OPEN)}(.*?){re.escape(MIDDLE)}(.*?){re.escape(CLOSE)}", re.DOTALL)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub("", text)


def parse(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """(role, text, start, end) of every turn; start and end bound the text as
    it is written. Raises ValueError at anything that is not a turn."""
    at = 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn at character {at}")
        yield unescape(turn[1]), unescape(turn[2]), turn.start(2), turn.end(2)
        at = turn.end()


def _recovered(formatted: str) -> list[tuple[str, str]]:
    try:
        return [turn[:2] for turn in parse(formatted)]
    except ValueError:
        return []


def write_turn(role: str, text: str) -> str:
    """One turn, escaped where it holds a control string or the plain form does
    not parse back."""
    held = any(control in part for part in (role, text) for control in CONTROLS)
    for form in (escape,) if held else (str, escape):
        written = f"{OPEN}{form(role)}{MIDDLE}{form(text)}{CLOSE}"
        if _recovered(written) == [(role, text)]:
            return written
    raise ValueError("the turn can't be written so that it parses back")


def _write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        written = [write_turn(role or "", text or "") for role, text in zip(
            batch.column("role").to_pylist(), batch.column("text").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("turn"), pa.array(written, pa.string())], ["conv_id", "turn", "formatted"])


def format_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, formatted), one row per row of `conversations`.

    A conversation's training text is its rows' `formatted` joined in the order
    of turn, then of `formatted` for equal turns. Null roles and texts count as
    empty."""
    return conversations.select("conv_id", "turn", "role", "text").mapInArrow(
        _write, "conv_id long, turn long, formatted string")


class _Digest:
    """Running digests of one conversation, read from its formatted parts."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, trained_role: str) -> None:
        self.chars += len(formatted)
        for role, text, start, end in parse(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
            if role == trained_role:
                masked = unescape(formatted[start:end])
                self.loss_chars += len(masked)
                self.loss.update(masked.encode())

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(formatted: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """What a trainer gets from the formatted turns, one row per conversation:
    conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars.

    The loss mask covers the texts of `trained_role`. A digest has to see its
    text in order, so one task reads a conversation; it streams the rows and
    keeps one turn at a time, however long the conversation is. Rows with a null
    conv_id form one conversation; an empty table gives no rows."""
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv_id, text in zip(batch.column("conv_id").to_pylist(), batch.column("formatted").to_pylist()):
                if now is None or now.conv_id != conv_id:
                    if now is not None:
                        done.append(now.row())
                    now = _Digest(conv_id)
                now.add(text, trained_role)
            yield _rows(done)
        if now is not None:
            yield _rows([now.row()])

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        kinds = [pa.string() if name.endswith("sha256") else pa.int64() for name in names]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(run, schema)
