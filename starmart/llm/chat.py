"""Render conversations with a chat template, with masks of what a model should learn.

A turn reads ``### role: content</turn>`` and ends its line.  Content is plain text or typed parts
(text, image, audio, document): attachments become placeholders in order, with their
references and the number of tokens they will take.  Strings that the template uses are escaped by a
backslash wherever they occur in texts, so the rendered turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "</turn>"
_CONTROL = re.compile(r"\\|###|</turn>|<\|")
_ROLE_CONTROL = re.compile(r"\\|###|</turn>|<\||:")
_ESCAPED = re.compile(r"\\(.)", re.S)
_MARK = re.compile(r"\\.|</turn>|: ", re.S)
PARTS = "array<struct<kind:string,text:string,ref:string,units:double>>"


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@dataclass
class Flattened:
    """Visits content parts in order and collects what they render to."""

    count_tokens: Callable[[str], int]
    text: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    tokens: int = 0

    #: Tokens of one unit: an image tile, a second of audio, a page of a document.
    per_unit = {"image": 256, "audio": 25, "document": 800}

    def visit(self, part: dict) -> None:
        kind = part.get("kind") or "text"
        if kind == "text":
            self.text.append(escape(part.get("text") or ""))
            self.tokens += self.count_tokens(part.get("text") or "")
        elif kind in self.per_unit:
            size = max(1, round((part.get("units") or 1) * self.per_unit[kind]))
            self.text.append(f"<|{kind}|>")
            self.attachments.append({"kind": kind, "ref": part.get("ref"), "tokens": size})
            self.tokens += size
        else:
            raise ValueError(f"unknown kind of content part: {kind}")


def render(role: str | None, parts: Iterable[dict], count_tokens: Callable[[str], int]) -> dict:
    """One turn: its text, the range of characters to learn, attachments and token count."""
    flat = Flattened(count_tokens)
    for part in parts:
        flat.visit(part)
    head, body = f"### {_ROLE_CONTROL.sub(lambda m: chr(92) + m[0], role or '')}: ", "".join(flat.text)
    learn = (len(head), len(head) + len(body)) if role == "assistant" else (0, 0)
    return {"formatted": f"{head}{body}{END}\n", "learn_from": learn[0], "learn_to": learn[1], "attachments": flat.attachments, "n_tokens": flat.tokens}


def read_turn(formatted: str) -> tuple[str, str]:
    """(role, content) of a rendered turn; placeholders of attachments stay in the content."""
    colon = end = None
    for mark in _MARK.finditer(formatted, 4):
        if mark[0] == ": " and colon is None:
            colon = mark
        elif mark[0] == END and colon is not None:
            end = mark
            break
    return unescape(formatted[4:colon.start()]), unescape(formatted[colon.end():end.start()])


def format_turns(turns: DataFrame, count_tokens: Callable[[str], int] = lambda text: len(text.split())) -> DataFrame:
    """Render each row of (conv_id, turn, role, text) or, instead of text, ``parts``.

    Returns (conv_id, turn, formatted, learn_from, learn_to, attachments, n_tokens).  Turns stay rows of their
    own, so a conversation may be of any length; its text is the turns' one after another.  A null
    text or list of parts is empty, a null role is an empty one, and only assistant turns are learned.
    """
    typed = "parts" in turns.columns

    def run(batches):
        for batch in batches:
            content = batch["content"].to_pylist()
            rows = [
                render(role, (c or ()) if typed else ({"text": c},), count_tokens)
                for role, c in zip(batch["role"].to_pylist(), content, strict=True)
            ]
            made = pa.Table.from_pylist(rows, schema=_MADE)
            yield from pa.table([batch["conv_id"], batch["turn"], *made.columns], names=["conv_id", "turn", *_MADE.names]).combine_chunks().to_batches()

    kept = turns.select("conv_id", "turn", "role", F.col("parts").cast(PARTS).alias("content") if typed else F.col("text").alias("content"))
    types = dict(turns.dtypes)
    return kept.mapInArrow(run, f"conv_id {types['conv_id']}, turn {types['turn']}, formatted string, learn_from int, learn_to int, "
                                "attachments array<struct<kind:string,ref:string,tokens:int>>, n_tokens long")


_MADE = pa.schema([
    ("formatted", pa.string()), ("learn_from", pa.int32()), ("learn_to", pa.int32()),
    ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int32())]))), ("n_tokens", pa.int64()),
])


class _Digest:
    """What is read back from one conversation, turn by turn."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.learned, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, learn_from: int, learn_to: int) -> None:
        role, text = read_turn(formatted)
        self.all.update(f"{role}\n{text}\n".encode())
        learned = unescape(formatted[learn_from:learn_to])
        self.loss.update(learned.encode())
        self.turns, self.learned, self.chars = self.turns + 1, self.learned + len(learned), self.chars + len(formatted)

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.turns, "turns_sha256": self.all.hexdigest(), "loss_chars": self.learned,
                "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars}


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read rendered turns back and digest each conversation, to compare renderings without moving texts.

    Turns are taken in order of ``turn`` (null last), equal ones in order of their text.  A conversation's
    rows stream through one task, which keeps only running digests.
    """
    def run(batches):
        now = None
        for batch in batches:
            done = []
            for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "learn_from", "learn_to")), strict=True):
                if now is None or row[0] != now.conv_id:
                    done += [now.row()] if now else []
                    now = _Digest(row[0])
                now.add(*row[1:])
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=schema)
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    rows = formatted.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "formatted", "learn_from", "learn_to")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "formatted")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
