"""Repair conversations whose turns went missing, were repeated, cut off or given the wrong role.

A repaired conversation is an optional system turn and then user and assistant turns in alternation, ending
with an assistant.  Each turn can be kept, deleted or given another role, and empty turns can be inserted, each at
a price.  The cheapest edits are found by iterative-deepening A*: a depth-first search, in the order of the
edits' letters, that gives up beyond a bound on the cost, remembers the states that failed, and starts again
with the next larger bound.  The first path that it accepts is thus the cheapest, and the first of those by its letters.

Turns are searched in stretches of bounded length.  A pass from the end gives what each stretch's end state
costs from there on, so the stretches' answers join to that of the whole conversation.
"""

from __future__ import annotations

import collections
import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import stored

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
STRETCH = 64

# States: before any turn, after the system's, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: State after a turn with this initial, by the state before it.
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The role that an inserted or changed turn gets in each state.
FITTING = ("user", "user", "assistant", "user")
#: What it takes to end a conversation in each state.
CLOSING = ("", INSERT * 2, INSERT, "")
LEGAL = frozenset(("su", "ua", "au"))

BLANK, DUPLICATE, CUT_OFF, SOUND = "bdt "


def _edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of what can be done with a turn, an initial and a fault, by letter."""
    initial, fault = turn
    yield DELETE, COST[DELETE], state
    if fault in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED_COST if fault == CUT_OFF else 0
    if initial in NEXT[state]:
        yield KEEP, COST[KEEP] + extra, NEXT[state][initial]
    yield REROLE, COST[REROLE] + extra, NEXT[state][FITTING[state][0]]


def _least_cost(turn: str) -> int:
    """What a turn costs wherever it stands."""
    return {BLANK: COST[DELETE], DUPLICATE: COST[DELETE], CUT_OFF: min(COST[DELETE], TRUNCATED_COST)}.get(turn[1], 0)


def _costs_before(turns: list[str], after: tuple[int, ...]) -> tuple[int, ...]:
    """Cheapest cost from each state before ``turns``, given that from each state after them."""
    for turn in reversed(turns):
        direct = [min(cost + after[to] for _, cost, to in _edits(turn, state)) for state in range(4)]
        for _ in range(2):  # two inserts in a row lead through all states that inserts reach
            direct = [min(direct[s], COST[INSERT] + direct[NEXT[s][FITTING[s][0]]]) for s in range(4)]
        after = tuple(direct)
    return after


@functools.lru_cache(100_000)
def search(codes: str, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """Cheapest edits of a stretch from ``state``, the first by letter, and the state after its last turn.

    ``codes`` has two characters a turn: the role's initial and the fault.  ``after`` is what each state costs
    from the end of the stretch on.
    """
    turns = [codes[i:i + 2] for i in range(0, len(codes), 2)]
    ahead = [0]
    for turn in reversed(turns):
        ahead.append(ahead[-1] + _least_cost(turn))
    ahead = [a + min(after) for a in reversed(ahead)]  # never more than what the rest really costs
    bound = ahead[0]
    while True:
        failed: dict[tuple[int, int], int] = {}
        beyond = float("inf")

        def steps(i: int, at: int) -> Iterator[tuple[str, int, int, int]]:
            if i == len(turns):
                return
            edits = list(_edits(turns[i], at))
            yield *edits[0], i + 1
            yield INSERT, COST[INSERT], NEXT[at][FITTING[at][0]], i
            for edit in edits[1:]:
                yield *edit, i + 1

        path: list[str] = []
        stack = [(0, state, 0, steps(0, state))]
        while stack:
            i, at, cost, todo = stack[-1]
            if i == len(turns) and cost + after[at] <= bound:
                return "".join(path), at
            if i == len(turns):
                beyond = min(beyond, cost + after[at])
            for edit, price, to, row in todo:
                least = cost + price + ahead[row]
                if least > bound:
                    beyond = min(beyond, least)
                elif bound - cost - price > failed.get((row, to), -1):
                    path.append(edit)
                    stack.append((row, to, cost + price, steps(row, to)))
                    break
            else:
                failed[i, at] = max(bound - cost, failed.get((i, at), -1))
                stack.pop()
                if path:
                    path.pop()
        bound = beyond


def cheapest_edits(codes: str) -> tuple[str, int]:
    """Edits of a whole conversation and their cost."""
    stretches = [codes[i:i + 2 * STRETCH] for i in range(0, len(codes), 2 * STRETCH)]
    after = [tuple(len(c) * COST[INSERT] for c in CLOSING)]
    for stretch in reversed(stretches):
        after.append(_costs_before([stretch[i:i + 2] for i in range(0, len(stretch), 2)], after[-1]))
    cost = after.pop()[START]
    state, found = START, []
    for stretch in stretches:
        edits, state = search(stretch, state, after.pop())
        found.append(edits)
    return "".join(found) + CLOSING[state], cost


@dataclass
class Case:
    """What is known of one conversation before any text is read again: its turns' codes and numbers."""

    conv_id: int | None
    codes: list[str] = field(default_factory=list)
    first: int | None = None
    last: int | None = None
    numbers: int = 0

    def add(self, turn: int | None, code: str) -> None:
        self.codes.append(code)
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1

    def row(self) -> dict:
        initials, faults = "".join(c[0] for c in self.codes), collections.Counter(c[1] for c in self.codes)
        audit, cost = cheapest_edits("".join(self.codes))
        return {
            "conv_id": self.conv_id, "gaps": self.last - self.first + 1 - self.numbers if self.numbers else 0,
            "blank": faults[BLANK], "duplicate": faults[DUPLICATE], "truncated": faults[CUT_OFF],
            "illegal": sum(initials[i:i + 2] not in LEGAL for i in range(len(initials) - 1)), "cost": cost, "audit": audit}


def _coded(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text), nulls of role and text read as one space, with what tells faults apart."""
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    shape = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), SOUND).otherwise(CUT_OFF)
    return rows.withColumns({"digest": F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))), "shape": shape})


_ORDER = (F.asc_nulls_first, "turn"), (F.asc, "role"), (F.asc, "digest")


def diagnose(turns: DataFrame) -> DataFrame:
    """Faults of each conversation of ``turns`` (conv_id, turn, role, text) and the cheapest edits that repair it.

    Returns conv_id; ``gaps``, turn numbers that are missing between the first and the last; turns that are ``blank``,
    ``duplicate`` (role and text as an earlier turn's) or ``truncated`` (no end of a sentence), each counted by its first fault;
    ``illegal``, neighbours whose roles can't follow each other; the ``cost`` of the edits and ``audit``, their letters in order:
    D deletes, I inserts, K keeps and R changes the role.

    Turns are taken by ``turn``, null first, equal ones by role and a digest of their text.  Null roles and texts are one
    space.  Texts stay where they are: only codes of the turns are brought together.
    """
    rows = _coded(turns).drop("text").repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy(F.asc_nulls_first("turn")))
    fault = F.when((F.col("shape") != BLANK) & (seen > 1), DUPLICATE).otherwise(F.col("shape"))
    coded = rows.withColumn("code", F.concat(F.rpad(F.substring("role", 1, 1), 1, " "), fault))

    def run(batches):
        case = None
        for batch in batches:
            done = []
            for conv_id, turn, code in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "code")), strict=True):
                if case is None or case.conv_id != conv_id:
                    done += [case.row()] if case else []
                    case = Case(conv_id)
                case.add(turn, code)
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if case:
            yield pa.RecordBatch.from_pylist([case.row()], schema=schema)

    schema = pa.schema([(c, pa.int64()) for c in ("conv_id", *COUNTS)] + [("audit", pa.string())])
    ordered = coded.sortWithinPartitions("conv_id", *(by(c) for by, c in _ORDER)).select("conv_id", "turn", "code")
    return ordered.mapInArrow(run, f"conv_id long, {', '.join(f'{c} long' for c in COUNTS)}, audit string")


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class Editor:
    """Applies the edits of one conversation to its turns as they come by."""

    def __init__(self, conv_id: int | None, audit: str):
        self.conv_id, self.audit, self.at, self.state = conv_id, audit, 0, START

    def inserted(self) -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) of the turns that are inserted here."""
        while self.audit[self.at:self.at + 1] == INSERT:
            yield self._place(INSERT, FITTING[self.state], "")

    def edited(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """The next turn as it is kept, after those that are inserted before it."""
        yield from self.inserted()
        edit = self.audit[self.at]
        if edit == DELETE:
            self.at += 1
        else:
            yield self._place(edit, role if edit == KEEP else FITTING[self.state], text)

    def _place(self, edit: str, role: str, text: str) -> tuple[str, str, str]:
        self.at, self.state = self.at + 1, NEXT[self.state][role[0]]
        return edit, role, text


def _repaired(batches) -> Iterator[tuple[Editor, list[tuple[str, str, str]]]]:
    """Each conversation's editor with its repaired turns, a few at a time; its edits come before its turns."""
    editor = None
    for batch in batches:
        for conv_id, audit, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
            if audit is None:
                yield editor, list(editor.edited(role, text))
                continue
            if editor:
                yield editor, list(editor.inserted())
            editor = Editor(conv_id, audit)
    if editor:
        yield editor, list(editor.inserted())


def _with_edits(turns: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """Turns in order, each conversation's edits ahead of them."""
    edits = diagnosed.select("conv_id", "audit")
    rows = _coded(turns).drop("shape").unionByName(edits, allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("audit"), *(by(c) for by, c in _ORDER)).select("conv_id", "audit", "role", "text")


def repair(turns: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """Repaired turns: (conv_id, turn, edit, role, text), numbered from 0, with the edit that each went through.

    ``diagnosed`` is :func:`diagnose` of the same ``turns``, stored.  Conversations stream through tasks turn by turn,
    so a long one takes no more memory than its edits.
    """
    def run(batches):
        rows, now, turn = [], None, 0
        for editor, done in _repaired(batches):
            if editor is not now:
                now, turn = editor, 0
            for edit, role, text in done:
                rows.append({"conv_id": editor.conv_id, "turn": turn, "edit": edit, "role": role, "text": text})
                turn += 1
            if len(rows) >= 1000:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    return _with_edits(turns, diagnosed).mapInArrow(run, "conv_id long, turn long, edit string, role string, text string")


def repaired_digests(turns: DataFrame, diagnosed: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): a digest of each repaired conversation, its turns as ``role:text`` joined by line feeds."""
    def run(batches):
        rows, now, digest, empty = [], None, None, True
        for editor, done in _repaired(batches):
            if editor is not now:
                if now:
                    rows.append({"conv_id": now.conv_id, "repaired_sha256": digest.hexdigest()})
                now, digest, empty = editor, hashlib.sha256(), True
            for _, role, text in done:
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                empty = False
            if len(rows) >= 1000:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows = []
        if now:
            rows.append({"conv_id": now.conv_id, "repaired_sha256": digest.hexdigest()})
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
    return _with_edits(turns, diagnosed).mapInArrow(run, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """:func:`diagnose` with the digest of each repaired conversation.

    ``conversations`` may name further conv_ids to report on, such as those that lost all their turns; they have
    no faults, no edits and the digest of an empty text.
    """
    diagnosed = stored(diagnose(turns), "diagnosed")
    report = diagnosed.join(repaired_digests(turns, diagnosed), "conv_id")
    if conversations is None:
        return report
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return ids.join(report, "conv_id", "left").fillna(0, list(COUNTS)).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
