"""Rebuild conversations from their event log and format them for training.

A chat service logs what happens, not what a conversation says in the end:
streamed pieces, edits and regenerated answers. The log is partitioned by
conversation, sorted by sequence and folded into final messages, which are
then rendered with a template that can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# A turn is "### <role>: <text></turn>" and a line end. A backslash protects
# backslashes and the start of control strings inside roles and texts.
TURN_START, TURN_END = "### ", "</turn>\n"
_CONTROL = re.compile(r"\\|#(?=##)|<(?=/turn>)")
_ROLE_CONTROL = re.compile(r"\\|#(?=##)|<(?=/turn>)|:")
_PROTECTED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)

TRAINED_ROLE = "assistant"

FORMATTED = "conv_id long, message long, formatted string, loss_start long, loss_end long"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _PROTECTED.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The formatted turn, and where its text starts and ends in it."""
    head = TURN_START + _ROLE_CONTROL.sub(r"\\\g<0>", role) + ": "
    body = escape(text)
    return head + body + TURN_END, len(head), len(head) + len(body)


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold an event log into formatted turns, one row per message.

    events: conv_id, message (its place in the conversation), seq, kind, role,
    text. Kinds: open starts a message with its role, delta appends text, edit
    replaces the text, regenerate discards it so that a new answer can stream
    in; other kinds change nothing. Null roles and texts are empty. Turns of a
    conversation, by message, make up its formatted text. loss_start and
    loss_end mark the characters to train on, and are null for other roles.

    Events are streamed in order, so a task holds one message at a time
    however long its conversation is.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, role, pieces = None, "", []

        def finished() -> tuple:
            formatted, start, end = render_turn(role, "".join(pieces))
            trained = role == TRAINED_ROLE
            return (*current, formatted, start if trained else None, end if trained else None)

        for batch in batches:
            rows = []
            for conv, message, kind, who, text in _rows(batch, "conv_id", "message", "kind", "role", "text"):
                if (conv, message) != current:
                    if current is not None:
                        rows.append(finished())
                    current, role, pieces = (conv, message), "", []
                if kind == "open":
                    role = who or ""
                elif kind == "delta":
                    pieces.append(text or "")
                elif kind == "edit":
                    pieces = [text or ""]
                elif kind == "regenerate":
                    pieces = []
            yield _batch(rows, FORMATTED)
        if current is not None:
            yield _batch([finished()], FORMATTED)

    log = events.select("conv_id", "message", "seq", "kind", "role", "text")
    return (log.repartition("conv_id").sortWithinPartitions("conv_id", "message", "seq", "kind", "text")
            .mapInArrow(fold, FORMATTED))


def _rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(batch.column(c).to_pylist() for c in columns))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kinds[kind]) for i, (_, kind) in enumerate(fields)],
                                      names=[name for name, _ in fields])


def read_formatted(turns: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest what they say.

    Per conversation: n_turns, the digest of its roles and texts, how much
    text is under the loss mask and its digest, and the formatted length.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None

        def finished() -> tuple:
            return *current, count, said.hexdigest(), trained_chars, trained.hexdigest(), chars

        for batch in batches:
            rows = []
            for conv, text, start, end in _rows(batch, "conv_id", "formatted", "loss_start", "loss_end"):
                if (conv,) != current:
                    if current is not None:
                        rows.append(finished())
                    current, count, trained_chars, chars = (conv,), 0, 0, 0
                    said, trained = hashlib.sha256(), hashlib.sha256()
                for turn in _TURN.finditer(text):
                    count += 1
                    said.update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode())
                if start is not None:
                    learned = unescape(text[start:end])
                    trained_chars += len(learned)
                    trained.update(learned.encode())
                chars += len(text)
            yield _batch(rows, schema)
        if current is not None:
            yield _batch([finished()], schema)

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "message").mapInArrow(read, schema)
