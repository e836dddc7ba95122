"""Chat logs folded into final messages and rendered as training text.

A log holds events, not messages: a message arrives whole or as streamed
deltas, may be edited, and may be generated anew. Events are partitioned by
conversation and sorted by message and sequence number, so a task folds them in
one pass and holds one message at a time, however long a conversation is.

Each message becomes one segment; a conversation's text is its segments in
order. Control strings inside roles and texts are escaped reversibly.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>"
SEGMENTS = "conv_id long, message long, segment string, loss_start long, loss_chars long"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def escape(text: str) -> str:
    r"""``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|`` and so on: no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """The message's segment, and where the text to learn lies in it: an assistant's text, else nothing."""
    head = START + escape(role).replace("%", "%25").replace("\n", "%0A") + "\n"
    body = escape(text)
    return head + body + END + "\n", len(head), len(body) if role == "assistant" else 0


def parse(segment: str) -> tuple[str, str]:
    """The role and text that :func:`render` was given."""
    role, body = segment[len(START):-len(END) - 1].split("\n", 1)
    return unescape(role.replace("%0A", "\n").replace("%25", "%")), unescape(body)


def fold(events):
    """Final ``(conv_id, message, role, text)`` rows from sorted ``(conv_id, message, seq, kind, role, text)`` events."""
    at, role, parts = None, "", []
    for conv, message, _, kind, new_role, text in events:
        if at != (conv, message) or kind == "message":
            if at:
                yield *at, role, "".join(parts)
            at, role, parts = (conv, message), new_role or "", []
        if kind in ("edit", "regenerate"):
            parts = []
        parts.append(text or "")
    if at:
        yield *at, role, "".join(parts)


def format_conversations(events: DataFrame) -> DataFrame:
    """One segment per final message; a conversation's segments lie together and in order in one partition.

    ``events`` has conv_id, message, seq, kind, role and text. Within a message
    ``message`` starts a new one (so repeated rows are messages of their own),
    ``delta`` appends, ``edit`` replaces the text and ``regenerate`` begins it
    anew. Null roles and texts are empty; events without a conversation id form
    one conversation. Equal sequence numbers go by kind, role and text.
    """
    def each(batches):
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        held, size = [], 0
        for conv, message, role, text in fold(rows):
            held.append((conv, message, *render(role, text)))
            size += len(text)
            if len(held) >= 5000 or size > 1 << 23:
                yield batch(held)
                held, size = [], 0
        yield batch(held)

    def batch(rows):
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        names = ["conv_id", "message", "segment", "loss_start", "loss_chars"]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)

    columns = ["conv_id", "message", "seq", "kind", "role", "text"]
    return (events.selectExpr("cast(conv_id as long) conv_id", "cast(message as long) message", "cast(seq as long) seq",
                              "kind", "role", "text")
            .repartition("conv_id").sortWithinPartitions(*columns).mapInArrow(each, SEGMENTS))


def read_back(segments: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of the turns and of the text to learn, parsed from its segments.

    ``segments`` comes straight from :func:`format_conversations`, whose order it needs.
    """
    def each(batches):
        conv, state = None, None
        out = []
        for b in batches:
            for c, _, segment, start, length in zip(*(col.to_pylist() for col in b.columns)):
                if state is None or c != conv:
                    if state:
                        out.append(row(conv, state))
                    conv, state = c, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = parse(segment)
                learnt = unescape(segment[start:start + length])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += len(segment)
            yield batch(out)
            out = []
        yield batch([row(conv, state)] if state else [])

    def row(conv, state):
        return conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

    def batch(rows):
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = [part.split()[0] for part in DIGESTS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)

    return segments.mapInArrow(each, DIGESTS)
