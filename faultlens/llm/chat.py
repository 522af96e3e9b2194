"""Chat training text from an event log of conversations.

A chat service logs events: whole messages, streamed deltas, edits and
regenerations. The log is partitioned by conversation and sorted, so one pass
over each partition folds the events of a message into its final text and
renders it, holding one message at a time however long the conversation is.

Every turn is rendered as ``<|im_start|>role``, a line break, the text,
``<|im_end|>`` and a line break. A control string inside a role or text gets a
backslash after its first character, which ``unescape`` takes out again, so
texts can neither forge turns nor lose characters.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
# What follows < or [ in control strings of common chat templates: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
_RAW, _ESCAPED = re.compile(rf"([<\[])(\\*){_CONTROL}"), re.compile(rf"([<\[])\\(\\*){_CONTROL}")
_ROWS = 1_000


def escape(text: str) -> str:
    return _RAW.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def fold(events: Iterable[tuple]) -> Iterator[tuple]:
    """Final messages (conversation, role, text) of sorted events (conversation, turn, kind, role, text).

    ``message`` opens a message; so does any event of another turn. ``delta``
    appends to the open message, ``edit`` replaces its text and ``regenerate``
    empties it for the deltas that follow.
    """
    place, role, parts = None, "", []
    for conversation, turn, kind, event_role, text in events:
        if place != (conversation, turn) or kind == "message":
            if place is not None:
                yield place[0], role, "".join(parts)
            place, role, parts = (conversation, turn), event_role or "", []
        elif kind in ("edit", "regenerate"):
            parts = []
        if kind != "regenerate":
            parts.append(text or "")
    if place is not None:
        yield place[0], role, "".join(parts)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, _ROWS).columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    held = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS:
            yield batch()
            held = []
    if held:
        yield batch()


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per final message: conv_id, position (0, 1, ... in its conversation), formatted, loss_start, loss_length.

    ``events`` has conv_id (bigint), turn, seq, kind, role and text. Events are
    taken by turn, then seq; ties are taken by kind, role and text. Null roles
    and texts count as empty, other columns are ignored. The loss mask covers
    the text of assistant messages: ``loss_length`` characters of ``formatted``
    from ``loss_start`` on.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def messages() -> Iterator[tuple]:
            current, position = object(), 0
            for conversation, role, text in fold(_rows(batches)):
                position = position + 1 if conversation == current else 0
                current = conversation
                head, body = f"{START}{_escape_role(role)}\n", escape(text)
                yield conversation, position, f"{head}{body}{END}\n", len(head), len(body) if role == LEARNED_ROLE else 0

        fields = [("conv_id", pa.int64()), ("position", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_length", pa.int64())]
        return _batches(messages(), pa.schema(fields))

    ordered = events.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "seq", "kind", "role", "text")
    return ordered.select("conv_id", "turn", "kind", "role", "text").mapInArrow(
        render, "conv_id bigint, position bigint, formatted string, loss_start bigint, loss_length bigint"
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation, parsed from its formatted messages alone.

    conv_id, n_turns, turns_sha256 (role, line break, text, line break of every
    turn), loss_chars and loss_sha256 (all text under the loss mask, unescaped)
    and formatted_chars.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            current, turns = None, 0
            for conversation, text, loss_start, loss_length in _rows(batches):
                if turns and conversation != current:
                    yield current, turns, all_text.hexdigest(), loss_chars, learned.hexdigest(), chars
                    turns = 0
                if not turns:
                    current, all_text, learned, loss_chars, chars = conversation, hashlib.sha256(), hashlib.sha256(), 0, 0
                role, _, body = text.removeprefix(START).removesuffix(f"{END}\n").partition("\n")
                all_text.update(f"{_unescape_role(role)}\n{unescape(body)}\n".encode())
                loss = unescape(text[loss_start : loss_start + loss_length])
                learned.update(loss.encode())
                turns, loss_chars, chars = turns + 1, loss_chars + len(loss), chars + len(text)
            if turns:
                yield current, turns, all_text.hexdigest(), loss_chars, learned.hexdigest(), chars

        number, text = pa.int64(), pa.string()
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return _batches(conversations(), pa.schema(zip(names, [number, number, text, number, text, number])))

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_length").mapInArrow(
        digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )


def as_events(conversations: DataFrame) -> DataFrame:
    """A table of finished messages (conv_id, turn, role, text) as an event log."""
    return conversations.select("conv_id", "turn", F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")
