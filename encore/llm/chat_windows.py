"""Conversations as training windows of a limited number of tokens.

Running totals of the turns' tokens decide where a window ends: it takes whole
turns while they fit.  Each further window repeats the system turn and as much of
the latest history as its share of the budget allows; what is repeated is context
only and not trained on again.

A turn is written as ``<|im_start|>role``, a line end, its text, ``<|im_end|>``
and a line end.  Strings that control chat models are broken up inside roles and
texts by a backslash after their first character, and mended on reading.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.packing import word_tokens
from encore.session import ensure_package_on_workers

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that some chat model reads as a command; each starts with a character that it holds only there.
CONTROLS = (
    START, END, "<|im_sep|>", "<|endoftext|>", "<|startoftext|>", "<|system|>", "<|user|>", "<|assistant|>", "<|begin_of_text|>",
    "<|start_header_id|>", "<|end_header_id|>", "<|eot_id|>", "<s>", "</s>", "<SYS>", "</SYS>", "<start_of_turn>", "<end_of_turn>",
    "[INST]", "[/INST]",
)
_RESTS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_OPEN = re.compile(rf"([<\[])(\\*)(?={_RESTS})")
_BROKEN = re.compile(rf"([<\[])\\(\\*)(?={_RESTS})")
_TURN = re.compile(rf"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL)

WINDOW = pa.schema(
    {
        "conv_id": pa.int64(), "window": pa.int64(), "text": pa.string(), "n_tokens": pa.int64(), "n_repeated": pa.int64(),
        "loss_spans": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
    }
)
WINDOW_TYPES = (
    "conv_id long, window long, text string, n_tokens long, n_repeated long, loss_spans array<struct<start: long, end: long>>"
)


def escaped(text: str) -> str:
    """``text`` with one more backslash in every control string, broken ones included."""
    return _OPEN.sub(r"\1\\\2", text)


def unescaped(text: str) -> str:
    return _BROKEN.sub(r"\1\2", text)


def role_line(role: str) -> str:
    """A role on one line."""
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def line_role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(line))


@dataclass(frozen=True)
class Windows:
    """Tokens of a window, and how many of them may be repeated turns besides the system turn."""

    budget: int = 2048
    history: int = 512
    target: str = "assistant"  # role that is trained on
    lead: str = "system"  # role of a first turn that every window repeats


@dataclass(slots=True)
class Turn:
    head: str
    body: str
    learn: bool
    tokens: int
    before: int  # tokens of all earlier turns of the conversation
    lead: bool  # to be repeated in every window

    @property
    def end(self) -> int:
        return self.before + self.tokens


def turn_windows(turns: Iterable[Turn], how: Windows) -> Iterator[tuple[list[Turn], int]]:
    """The turns of each window and how many of them are repeated; holds one window at a time."""
    system: list[Turn] = []
    history: list[Turn] = []
    new: list[Turn] = []
    for turn in turns:
        kept = system[0].tokens if system else 0
        first = history[0] if history else new[0] if new else turn
        if new and kept + turn.end - first.before > how.budget:
            yield system + history + new, len(system) + len(history)
            if new[0].lead:
                system, new = new[:1], new[1:]
                kept = system[0].tokens
            past = history + new
            room = min(how.history, how.budget - kept - turn.tokens)
            history, new = past[bisect_left(past, turn.before - room, key=lambda t: t.before) :], []
        new.append(turn)
    if new:
        yield system + history + new, len(system) + len(history)


def chat_windows(conversations: DataFrame, definition: str, how: Windows = Windows()) -> DataFrame:
    """Training windows of conversations given as rows (conv_id, turn, role, text).

    ``conv_id, window`` (from 0), ``text``, ``n_tokens`` by the tokenizer
    ``definition``, ``n_repeated`` (first turns that are only context) and
    ``loss_spans``: the characters to train on, which are each assistant text once
    in all windows.  The windows of a conversation follow each other in one
    partition.

    Turns are taken whole, so a turn longer than the budget makes a window that is
    over it; nothing is cut or left out.  A null role or text counts as empty, a
    null turn comes first, equal turns are ordered by role and text, and repeated
    rows are turns of their own.  Rows without conv_id form one conversation.  An
    empty table has no windows.  Other columns are not looked at.
    """
    ensure_package_on_workers(conversations.sparkSession)

    def turns(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, str, str, int]]:
        table = word_tokens(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                ids, roles, texts = (c.to_pylist() for c in batch.slice(start, 500).columns)
                heads = [f"{START}{role_line(r)}\n" for r in roles]
                bodies = [escaped(t) for t in texts]
                # one token more for the line end, which this vocabulary drops and others count
                counts = table.encode([f"{h}{b}{END}" for h, b in zip(heads, bodies, strict=True)])
                yield from zip(ids, roles, heads, bodies, (len(c) // 4 + 1 for c in counts), strict=True)

    def placed(own: Iterable[tuple]) -> Iterator[Turn]:
        total = 0
        for k, (_, role, head, body, tokens) in enumerate(own):
            yield Turn(head, body, role == how.target, tokens, total, k == 0 and role == how.lead)
            total += tokens

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, own in groupby(turns(batches), key=lambda t: t[0]):
            for number, (window, repeated) in enumerate(turn_windows(placed(own), how)):
                text, spans, at = [], [], 0
                for k, t in enumerate(window):
                    at += len(t.head)
                    if t.learn and k >= repeated:
                        spans.append({"start": at, "end": at + len(t.body)})
                    at += len(t.body) + len(END) + 1
                    text += [t.head, t.body, END, "\n"]
                yield {
                    "conv_id": conv_id, "window": number, "text": "".join(text), "n_tokens": sum(t.tokens for t in window),
                    "n_repeated": repeated, "loss_spans": spans,
                }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = rows(batches)
        while some := list(islice(made, 500)):
            yield pa.RecordBatch.from_pylist(some, WINDOW)

    order = ["conv_id", "turn", "role", "text"]
    return (
        conversations.select(F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
        .repartition("conv_id")
        .sortWithinPartitions(*order)
        .select("conv_id", "role", "text")
        .mapInArrow(run, WINDOW_TYPES)
    )


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a window's text."""
    return [(line_role(role), unescaped(body)) for role, body in _TURN.findall(text)]


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows hold, per conversation: a check that formatting lost and repeated nothing.

    ``conv_id, n_turns, turns_sha256`` (role, line end, text and line end of every
    turn), ``loss_chars, loss_sha256`` (all text that is trained on) and
    ``formatted_chars``.  Expects ``windows`` in the order in which
    ``chat_windows`` returns them.
    """
    fields = {
        "conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(),
        "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64(),
    }

    def windows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "n_repeated", "loss_spans")), strict=True)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, own in groupby(windows_of(batches), key=lambda w: w[0]):
            turns, loss, n_turns, loss_chars, chars = sha256(), sha256(), 0, 0, 0
            for _, text, repeated, spans in own:
                chars += len(text)
                for role, body in read_turns(text)[repeated:]:
                    turns.update(f"{role}\n{body}\n".encode())
                    n_turns += 1
                for span in spans:
                    learnt = unescaped(text[span["start"] : span["end"]])
                    loss.update(learnt.encode())
                    loss_chars += len(learnt)
            yield dict(zip(fields, (conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars), strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = rows(batches)
        while some := list(islice(made, 5000)):
            yield pa.RecordBatch.from_pylist(some, pa.schema(fields))

    types = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return windows.mapInArrow(run, types)
