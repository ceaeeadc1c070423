"""Conversations as training text, with the parts that a model is to learn from.

A template is any function from turns to text.  Nothing is asked of it but its
output: it renders the first turn, the first two, and so on, and what each turn
adds to the text before is that turn's span.  The same turn with a stand-in for
its text shows what the template puts around it.  A template that changes
earlier output when a turn is added is noticed, and its text gets no loss mask.

A task reads a conversation turn by turn.  Long conversations are cut into
several training texts, so that neither memory nor repeated rendering grows
with their length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role and text
Template = Callable[[list[Turn]], str]

LEARNED_ROLES = ("assistant",)
TURNS_AT_ONCE = 256
CHARS_AT_ONCE = 1_000_000

_MARKED_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)


def escape(text: str) -> str:
    r"""Text in which no control string can begin: ``<|`` becomes ``<\|``, ``<\|`` becomes ``<\\|``, and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def marked_turns(turns: list[Turn]) -> str:
    """The library's own template: each turn between control strings, its role and text escaped."""
    return "".join(f"<|im_start|>{escape(role)}<|im_sep|>{escape(text)}<|im_end|>" for role, text in turns)


def read_marked_turns(text: str) -> list[Turn]:
    """The turns that ``marked_turns`` rendered."""
    return [(unescape(role), unescape(own)) for role, own in _MARKED_TURN.findall(text)]


@dataclass(frozen=True)
class Rendered:
    text: str
    spans: list[tuple[int, int]]  # of each turn's text, without what the template puts around it
    rewritten_by: int | None  # the first turn that changed the output of those before it


def render_by_turn(turns: list[Turn], template: Template) -> Rendered:
    before, spans = template([]), []
    for n, (role, _) in enumerate(turns):
        after = template(turns[:n + 1])
        if not after.startswith(before):
            return Rendered(template(turns), [], n)
        stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in role)
        head, _, tail = template([*turns[:n], (role, stand_in)])[len(before):].partition(stand_in)
        spans.append((len(before) + len(head), len(after) - len(tail)))
        before = after
    return Rendered(before, spans, None)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _cut(turns: Iterator[Turn]) -> Iterator[list[Turn]]:
    own, chars = [], 0
    for turn in turns:
        if own and (len(own) == TURNS_AT_ONCE or chars + len(turn[1]) > CHARS_AT_ONCE):
            yield own
            own, chars = [], 0
        own.append(turn)
        chars += len(turn[1])
    yield own


def format_conversations(conversations: DataFrame, template: Template = marked_turns,
                         learned_roles: tuple[str, ...] = LEARNED_ROLES) -> DataFrame:
    """Rows (conv_id, part, formatted, learned, rewritten_by), a conversation's parts in order within one partition.

    ``conversations`` has conv_id, turn, role and text.  ``learned`` lists the
    (start, stop) characters under the loss mask: the texts of ``learned_roles``.  It is
    null if the template rewrites history, and ``rewritten_by`` is then the first
    turn of the part, counted from 0, that did so.  Null roles and texts count as empty; turns
    without a number come last; repeated rows are turns of their own; rows without
    a conv_id form one conversation.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            for part, turns in enumerate(_cut((r["role"], r["text"]) for r in rows)):
                done = render_by_turn(turns, template)
                learned = [{"start": a, "stop": b} for (role, _), (a, b) in zip(turns, done.spans) if role in learned_roles]
                yield pa.RecordBatch.from_pylist([{
                    "conv_id": conv_id, "part": part, "formatted": done.text,
                    "learned": learned if done.rewritten_by is None else None, "rewritten_by": done.rewritten_by}], schema=_FORMATTED)

    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    return (conversations.select("conv_id", "turn", text("role"), text("text")).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text")
            .mapInArrow(render, "conv_id long, part int, formatted string, learned array<struct<start: long, stop: long>>, rewritten_by int"))


_FORMATTED = pa.schema({"conv_id": pa.int64(), "part": pa.int32(), "formatted": pa.string(),
                        "learned": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})), "rewritten_by": pa.int32()})
_DIGESTS = pa.schema({"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
                      "loss_sha256": pa.string(), "formatted_chars": pa.int64()})


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What each conversation holds, read back from the text and loss mask of ``format_conversations``."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, parts in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for part in parts:
                text = part["formatted"]
                for role, own in read_marked_turns(text):
                    turns.update(f"{role}\n{own}\n".encode())
                    n_turns += 1
                for span in part["learned"]:
                    own = unescape(text[span["start"]:span["stop"]])
                    loss.update(own.encode())
                    loss_chars += len(own)
                chars += len(text)
            yield pa.RecordBatch.from_pylist([dict(zip(_DIGESTS.names, (
                conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)))], schema=_DIGESTS)

    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")
