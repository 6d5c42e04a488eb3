r"""Chat logs as training windows: marked turns, a token budget, and a mask for the answers to learn.

A window holds whole turns.  Prefix sums of the turns' tokens say how many fit;
the conversation's first system turn opens every window that follows it, and a
limited run of earlier turns is repeated as history.  The loss mask covers each
answer of an assistant once: repeated answers are outside it.

Control strings inside texts get a backslash after their first character, so
``</s>`` becomes ``<\/s>`` and ``<\/s>`` becomes ``<\\/s>``; :func:`read_turns`
takes it out again.  A conversation is cut every ``STRETCH`` turn numbers, so a
very long one is the work of many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What stands before and after a turn, by role; the name of any other role stands between ROLE's marks.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("<s>[INST]", "[/INST]"), "assistant": ("", "</s>")}
ROLE = ("[ROLE]", "[/ROLE]", "[END]")
_CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", *ROLE]
_TAILS = "|".join(re.escape(c[1:]) for c in _CONTROLS)
_CONTROL = re.compile(rf"([<\[])(\\*)({_TAILS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_TAILS})")
_SENTENCE = re.compile("</?s>")  # one token each

STRETCH = 1024  # turn numbers
HISTORY_TURNS = 16  # turn numbers from which history is repeated across the end of a stretch
_HELD = 4096  # turns
WINDOW = "part bigint, number bigint, text string, tokens bigint, repeated int, loss array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """``(role, text)`` of the turns in a window, repeated ones too."""
    turns, at = [], 0
    while at < len(text):
        role, close = "assistant", MARKS["assistant"][1]
        if text.startswith(ROLE[0], at):
            end = text.index(ROLE[1], at)
            role, close, at = unescape(text[at + len(ROLE[0]):end]), ROLE[2], end + len(ROLE[1])
        else:
            for name, (before, after) in MARKS.items():
                if before and text.startswith(before, at):
                    role, close, at = name, after, at + len(before)
        end = text.index(close, at)
        turns.append((role, unescape(text[at:end])))
        at = end + len(close)
    return turns


class _Turn(NamedTuple):
    text: str
    start: int  # of the turn's own text
    end: int
    tokens: int
    role: str
    old: bool


@cache
def _pieces(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def _marked(roles: list[str], texts: list[str], old: list[bool], pieces) -> Iterator[_Turn]:
    whole = []
    for role, text in zip(roles, texts, strict=True):
        before, after = MARKS.get(role) or (f"{ROLE[0]}{escape(role)}{ROLE[1]}", ROLE[2])
        whole.append((before, escape(text), after))
    plain = [_SENTENCE.sub("", "".join(w)) for w in whole]
    for (before, text, after), ids, role, was in zip(whole, pieces.encode(plain, num_threads=1), roles, old, strict=True):
        marks = len(_SENTENCE.findall(before + after))
        yield _Turn(before + text + after, len(before), len(before) + len(text), len(ids) + marks, role, was)


class _Stretch:
    """Takes the turns of one stretch in order and gives out finished windows."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.turns: list[_Turn] = []
        self.at = self.free = self.number = 0  # first turn not yet in a window; first one that history may repeat
        self.system: _Turn | None = None

    def windows(self, last: bool) -> Iterator[tuple]:
        turns = self.turns
        sums = np.cumsum([0, *(t.tokens for t in turns)])
        while True:
            while self.at < len(turns) and turns[self.at].old:
                self._pass(self.at + 1)
            if self.at == len(turns):
                break
            i, room = self.at, self.budget - (self.system.tokens if self.system else 0)
            first = min(i, max(self.free, int(np.searchsorted(sums, max(sums[i] - self.history, sums[i + 1] - room)))))
            upto = max(i + 1, int(np.searchsorted(sums, sums[first] + room, "right")) - 1)
            if upto == len(turns) and not last:
                break
            yield self._window(first, i, upto)
            self._pass(upto)
        done = min(self.at, int(np.searchsorted(sums, sums[self.at] - self.history)))
        del turns[:done]
        self.at, self.free = self.at - done, max(0, self.free - done)

    def _pass(self, upto: int) -> None:
        for i in range(self.at, upto):
            if self.turns[i].role == "system":
                self.system, self.free = self.system or self.turns[i], i + 1
        self.at = upto

    def _window(self, first: int, new: int, upto: int) -> tuple:
        shown = ([self.system] if self.system else []) + self.turns[first:upto]
        repeated = len(shown) - (upto - new)
        loss, at = [], 0
        for i, turn in enumerate(shown):
            if i >= repeated and turn.role == "assistant":
                loss.append({"start": at + turn.start, "end": at + turn.end})
            at += len(turn.text)
        self.number += 1
        return self.number, "".join(t.text for t in shown), sum(t.tokens for t in shown), repeated, loss


def chat_windows(chats: DataFrame, pieces: str, budget: int = 4096, history: int = 1024, key: str = "conv_id",
                 turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per window: the key and ``part, number, text, tokens, repeated, loss``.

    ``pieces`` is the path of a SentencePiece model, which counts tokens turn by
    turn, ``<s>`` and ``</s>`` as one each.  ``part`` and ``number`` order a
    conversation's windows, ``repeated`` counts the turns at the start that an
    earlier window had, ``loss`` holds the answers to learn as positions in
    ``text``.  ``history`` limits the tokens of repeated turns, which shrink
    further when the next turn needs the room and never reach back over a system
    turn.  A turn that fits no window stands alone with the system turn, over the
    budget.

    Turns are ordered by number, NULL first, then role and text; repeated rows are
    turns of their own.  A NULL text or role is empty, a NULL key is one
    conversation.
    """
    with open(pieces, "rb") as file:
        model = chats.sparkSession.sparkContext.broadcast(file.read())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, of = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows, out = batch.slice(at, 500), []
                roles, texts, old = (rows.column(c).to_pylist() for c in (2, 3, 4))
                turns = _marked(roles, texts, old, _pieces(model.value))
                places = zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True)
                for place, group in groupby(zip(places, turns, strict=True), lambda x: x[0]):
                    if place != of or stretch is None:
                        if stretch:
                            out += [(*of, *w) for w in stretch.windows(last=True)]
                        stretch, of = _Stretch(budget, history), place
                    stretch.turns += [t for _, t in group]
                    if len(stretch.turns) > _HELD:
                        out += [(*of, *w) for w in stretch.windows(last=False)]
                yield from _batch(out, rows.column(0).type)
                kind = rows.column(0).type
        if stretch:
            yield from _batch([(*of, *w) for w in stretch.windows(last=True)], kind)

    rows = chats.select(
        F.col(key).alias("key"), F.col(turn).cast("bigint").alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"))
    number = F.greatest(F.coalesce("turn", F.lit(0)), F.lit(0))
    within = F.pmod(number, F.lit(STRETCH))
    here = F.struct((number - within).alias("part"), F.lit(False).alias("old"))
    following = F.struct((number - within + STRETCH).alias("part"), F.lit(True).alias("old"))
    turns = rows.select("*", F.inline(F.when(within >= STRETCH - HISTORY_TURNS, F.array(here, following)).otherwise(F.array(here))))
    # The system turn also opens the later stretches of its conversation.
    first = rows.filter("role = 'system'").groupBy("key").agg(F.min(F.struct("turn", "text")).alias("s"))
    later = rows.filter(number >= STRETCH).select(F.col("key").alias("of"), (number - within).alias("part")).distinct()
    systems = later.join(first, F.col("of").eqNullSafe(F.col("key"))).filter(
        F.coalesce("s.turn", F.lit(0)) < F.col("part")).select(
        "key", "s.turn", F.lit("system").alias("role"), "s.text", "part", F.lit(True).alias("old"))
    placed = turns.unionByName(systems).repartition("key", "part").sortWithinPartitions(
        "key", "part", "turn", "role", "text").select("key", "part", "role", "text", "old")
    kind = placed.schema["key"].dataType.simpleString()
    return placed.mapInArrow(build, f"key {kind}, {WINDOW}").withColumnRenamed("key", key)


def _batch(rows: list[tuple], key: pa.DataType) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    types = [key, pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int32(), span]
    names = ["key", "part", "number", "text", "tokens", "repeated", "loss"]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


class _Digest:
    """What the windows of one conversation say, taken in one after the other."""

    def __init__(self):
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, text: str, repeated: int, loss: list[dict]) -> None:
        self.chars += len(text)
        for role, said in read_turns(text)[repeated:]:
            self.turns.update(f"{role}\n{said}\n".encode())
            self.n_turns += 1
        for span in loss:
            answer = unescape(text[span["start"]:span["end"]])
            self.learned.update(answer.encode())
            self.loss_chars += len(answer)

    def row(self) -> tuple:
        return (self.n_turns, self.turns.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars)


def chat_digests(windows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Per conversation what its windows hold: ``n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.

    The first digest covers role and text of each turn with a line break after
    both, the second all text under the loss mask.  Equal digests before and after
    a change of the format show that no turn was lost.
    """
    names = ["key", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, of, kind = None, None, None
        for batch in batches:
            kind, out = batch.column(0).type, []
            for name, *window in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if digest is None or name != of:
                    out += [(of, *digest.row())] if digest else []
                    digest, of = _Digest(), name
                digest.add(*window)
            if out:
                yield batch_of(out, kind)
        if digest:
            yield batch_of([(of, *digest.row())], kind)

    def batch_of(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    rows = windows.withColumnRenamed(key, "key").repartition("key").sortWithinPartitions("key", "part", "number").select(
        "key", "text", "repeated", "loss")
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(read, f"key {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                                 "formatted_chars bigint").withColumnRenamed("key", key)
