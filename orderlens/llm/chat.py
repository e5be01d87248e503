"""Training text from event-sourced chat logs.

A log holds events in sequence order: a message appears, streamed deltas extend it, an edit
replaces its text, a regeneration clears it for new deltas.  Folding the events gives the
final messages, which are rendered with role marks and a mask of what the model is to learn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "### ", "</turn>"
_ESCAPE = "\\"
_CONTROL = re.compile(r"\\|### |</turn>")
_IN_ROLE = re.compile(r"\\|: |</turn>")
_TURN = re.compile(r"### ((?:[^\\:]++|\\.|:(?! ))*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn as training text, and where its message text starts and stops in it.

    The usual roles are capitalised; a role that is capitalised already gets an escape.
    """
    name = role.capitalize() if role in ROLES else _IN_ROLE.sub(r"\\\g<0>", role)
    head = f"{START}{_ESCAPE if role in _NAMES else ''}{name}: "
    body = _CONTROL.sub(r"\\\g<0>", text)
    return f"{head}{body}{END}\n", len(head), len(head) + len(body)


ROLES = ("system", "user", "assistant", "tool")
_NAMES = {role.capitalize(): role for role in ROLES}


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a rendered conversation."""
    turns = []
    at = 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        turns.append((_NAMES.get(found[1]) or unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold sorted events to final messages, holding one message at a time."""
    key, role, parts, out = None, "", [], []
    schema = pa.schema([("conv_id", pa.int64()), ("message", pa.int64()), ("copy", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    for batch in batches:
        for event in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "message", "copy", "kind", "role", "text")), strict=True):
            if event[:3] != key:
                if key is not None:
                    out.append((*key, role, "".join(parts)))
                key, role, parts = event[:3], "", []
            kind, speaker, text = event[3], event[4], event[5] or ""
            role = speaker if speaker is not None else role
            if kind == "delta":
                parts.append(text)
            else:
                parts = [text]
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in out], schema)
            out = []
    if key is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*key, role, "".join(parts)), strict=True))], schema)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``(conv_id, message, copy, role, text)`` of a chat log.

    ``events`` has ``conv_id``, ``message`` (the message an event belongs to, in conversation
    order), ``copy`` (tells apart messages that share a position), ``seq``, ``kind``, ``role``
    and ``text``.  Kind ``delta`` extends the text; ``message``, ``edit`` and ``regenerate``
    replace it.  A missing text is empty, a missing role keeps the one known, or is empty.
    Events are dealt out by conversation and message, so one endless conversation spreads over
    many tasks.
    """
    keys = ["conv_id", "message", "copy"]
    return (
        events.select(*(F.col(c).cast("long").alias(c) for c in (*keys, "seq")), "kind", "role", "text")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "seq", "kind", "text")
        .mapInArrow(_fold, "conv_id long, message long, copy long, role string, text string")
    )


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roles, texts = (batch.column(c).to_pylist() for c in ("role", "text"))
        turns = [render(role or "", text or "") for role, text in zip(roles, texts, strict=True)]
        learn = [role == "assistant" for role in roles]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("conv_id", "message", "copy")), pa.array([t[0] for t in turns], pa.string()),
             pa.array([t[1] if x else 0 for t, x in zip(turns, learn, strict=True)], pa.int64()),
             pa.array([t[2] if x else 0 for t, x in zip(turns, learn, strict=True)], pa.int64())],
            names=["conv_id", "message", "copy", "formatted", "loss_start", "loss_stop"],
        )


def format_messages(messages: DataFrame) -> DataFrame:
    """Rendered turns ``(conv_id, message, copy, formatted, loss_start, loss_stop)``.

    A conversation's training text is its turns joined in order with nothing between.  The
    loss mask covers the characters from ``loss_start`` to ``loss_stop`` of each turn: the text
    of assistant messages, escapes included.
    """
    return messages.mapInArrow(
        _render, "conv_id long, message long, copy long, formatted string, loss_start long, loss_stop long"
    )


_DIGEST = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read sorted rendered turns back, keeping only running digests of one conversation."""
    now, state, done = None, None, []
    result = lambda: {"conv_id": now, "n_turns": state[0], "turns_sha256": state[1].hexdigest(), "loss_chars": state[2],
                      "loss_sha256": state[3].hexdigest(), "formatted_chars": state[4]}
    for batch in batches:
        for conv, formatted, start, stop in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_stop")), strict=True):
            if state is None or conv != now:
                if state is not None:
                    done.append(result())
                now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in parse(formatted):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
            learnt = unescape(formatted[start:stop])
            state[2] += len(learnt)
            state[3].update(learnt.encode())
            state[4] += len(formatted)
        if done:
            yield pa.RecordBatch.from_pylist(done, _DIGEST)
            done = []
    if state is not None:
        yield pa.RecordBatch.from_pylist([result()], _DIGEST)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from its rendered turns.

    A digest covers a whole conversation in order, so its turns pass through one task, as a
    stream of which only the running digests are held.
    """
    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "message", "copy")
        .mapInArrow(_digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    )
