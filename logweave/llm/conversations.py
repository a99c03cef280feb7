"""Conversation repair: the cheapest edits that give every conversation a valid order of roles.

A valid conversation is empty or an optional opening of the system and then pairs
of a user's and an assistant's turn. A generalised LR parser reads the turns of a
conversation and follows every edit of each turn at once. Stacks that end in the
same state accept the same rest, so of those only the cheapest is kept, and the
parser never holds more stacks than its grammar has states.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The grammar's LR states, named by what has been read: 0 nothing, 1 an opening, 2 an
# opening user, 3 the first pair, 4 pairs, 5 pairs and a user, 6 pairs and one more.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (4, "u"): 5, (5, "a"): 6}
# How many states a finished pair takes off the stack, with any pairs before it, to leave state 4.
REDUCE = {3: 2, 6: 3}
COMPLETE = (0, 4)

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# Turns that may wait for their edit before the parser looks for what is settled.
WAITING = 64

LEGAL = {"su", "ua", "au"}
NOT_SPACE = re.compile(r"[^\x20\x09-\x0D]")
ENDED = re.compile(r"[.!?][\x20\x09-\x0D]*\Z")

ROLES = {"u": "user", "a": "assistant"}

# One way to edit the turns so far: its cost, its edits that are not settled yet, and its stack.
Top = tuple[int, str, tuple[int, ...]]


@cache
def read_role(stack: tuple[int, ...], role: str) -> tuple[int, ...] | None:
    """The stack after one more turn of ``role``, an initial, or None where the grammar has no such turn."""
    state = SHIFT.get((stack[-1], role))
    if state is None:
        return None
    stack = (*stack, state)
    if state in REDUCE:
        stack = (*stack[: -REDUCE[state]], 4)
    return stack


def offer(tops: dict[int, Top], top: Top) -> bool:
    """Keep ``top`` unless a stack with the same end is as cheap; equal costs go by the edits' letters."""
    state = top[2][-1]
    if state in tops and tops[state] <= top:
        return False
    tops[state] = top
    return True


def with_insertions(tops: dict[int, Top]) -> dict[int, Top]:
    """``tops`` and all that inserted turns make of them."""
    queue = list(tops.values())
    while queue:
        cost, edits, stack = queue.pop()
        for role in ROLES:
            longer = read_role(stack, role)
            if longer and offer(tops, top := (cost + INSERT, edits + "I", longer)):
                queue.append(top)
    return tops


class Repair:
    """The parser of one conversation, which hands out turns as soon as all stacks agree on their edits."""

    def __init__(self) -> None:
        self.tops = with_insertions({0: (0, "", (0,))})
        self.waiting: list[tuple] = []
        self.before = self.last = ""
        self.first = True

    def read(self, turn: int | None, role: str, text: str, again: bool) -> Iterator[tuple]:
        """Take one turn; ``again`` if its role and text came before."""
        fault = None if ENDED.search(text) else "truncated" if NOT_SPACE.search(text) else "blank"
        fault = "duplicate" if again and fault != "blank" else fault
        initial = role[:1]
        self.waiting.append((turn, role, text, fault, not self.first and self.before + initial not in LEGAL))
        self.first, self.before = False, initial
        tops: dict[int, Top] = {}
        extra = TRUNCATED if fault == "truncated" else 0
        for cost, edits, stack in self.tops.values():
            offer(tops, (cost + DELETE, edits + "D", stack))
            if fault not in ("blank", "duplicate"):
                if kept := read_role(stack, initial):
                    offer(tops, (cost + extra, edits + "K", kept))
                for other in ROLES:
                    if changed := read_role(stack, other):
                        offer(tops, (cost + extra + REROLE, edits + "R", changed))
        self.tops = with_insertions(tops)
        if len(self.waiting) >= WAITING:
            settled = commonprefix([edits for _, edits, _ in self.tops.values()])
            self.tops = {state: (cost, edits[len(settled) :], stack) for state, (cost, edits, stack) in self.tops.items()}
            yield from self.edited(settled)

    def end(self) -> Iterator[tuple]:
        """The turns that were still waiting, by the cheapest edits of all."""
        return self.edited(min(self.tops[s] for s in COMPLETE if s in self.tops)[1])

    def edited(self, edits: str) -> Iterator[tuple]:
        """(turn, role, text, fault, illegal, edit, cost) for the next ``edits``."""
        taken = 0
        for edit in edits:
            turn, role, text, fault, illegal = (None, "", "", None, False) if edit == "I" else self.waiting[taken]
            taken += edit != "I"
            if edit in "IR":
                role = ROLES["a" if self.last == "u" else "u"]
            if edit != "D":
                self.last = role[:1]
            cost = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            yield turn, role, text, fault, illegal, edit, cost
        del self.waiting[:taken]


REPAIRED = "conv_id long, place long, turn long, role string, text string, fault string, illegal boolean, edit string, cost long"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (conv_id, turn, role, text) with its edit, and the turns that a repair inserts.

    ``edit`` is K for a turn that is kept, R for one given to the user or the
    assistant (cost 1), D for a deleted one (2) and I for an inserted turn without
    text (5). ``fault`` is ``blank`` for a turn without words, ``duplicate`` if the
    conversation had its role and text before, or ``truncated`` if the text has no
    end mark. Blank and duplicate turns are always deleted; a truncated one costs 5
    more unless it is. Roles go by their initials. The turns that are not deleted,
    in order of ``place``, are the repaired conversation. Its edits have the
    least cost, and of several such the ones whose letters sort first.
    ``illegal`` marks a turn whose role may not follow the one before it.

    Turns are taken in order of ``turn`` (null first), then role and text. A null
    role or text is empty, and turns without a conv_id are one conversation. An
    empty table gives no rows; other columns are ignored. A conversation is
    read by one task, turn by turn, so its length doesn't matter for memory.
    """
    given = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    ordered = given.repartition("conv_id").withColumn("again", F.row_number().over(same) > 1).sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.bool_(), pa.string(), pa.int64()]
        names = [c.split()[0] for c in REPAIRED.split(", ")]
        rows: list[tuple] = []
        conversation, repair, place = None, None, 0

        def add(edited: Iterator[tuple]) -> None:
            nonlocal place
            for turn, role, text, fault, illegal, edit, cost in edited:
                rows.append((conversation, place, turn, role, text, fault, illegal, edit, cost))
                place += 1

        def packed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            rows.clear()
            return batch

        for batch in batches:
            for at in range(0, len(batch), 1000):
                for conv_id, turn, role, text, again in zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns)):
                    if repair is None or conv_id != conversation:
                        if repair:
                            add(repair.end())
                        conversation, repair, place = conv_id, Repair(), 0
                    add(repair.read(turn, role, text, again))
                if rows:
                    yield packed()
        if repair:
            add(repair.end())
            if rows:
                yield packed()

    return ordered.select("conv_id", "turn", "role", "text", "again").mapInArrow(run, REPAIRED)


REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` that has turns: its faults, what :func:`repair_conversations` did, and the result's hash.

    ``gaps`` counts the numbers missing between the least and the greatest
    ``turn``, ``audit`` lists the letters of all edits, and ``repaired_sha256``
    is that of the lines ``role:text``. The turns are read as they leave the
    repair, in the same task, and no conversation is ever gathered.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in REPORT.split(", ")]
        rows: list[tuple] = []
        seen = None

        def finish() -> None:
            gaps = seen["last"] - seen["least"] + 1 - seen["turns"] if seen["turns"] else 0
            counts = [seen[c] for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
            rows.append((seen["id"], gaps, *counts, "".join(seen["audit"]), seen["hash"].hexdigest()))

        for batch in batches:
            for conv_id, place, turn, role, text, fault, illegal, edit, cost in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if seen:
                        finish()
                    seen = dict.fromkeys(("turns", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
                    seen |= {"id": conv_id, "last": None, "audit": [], "hash": hashlib.sha256(), "lines": False}
                if turn is not None and turn != seen["last"]:
                    seen["least"] = turn if seen["last"] is None else seen["least"]
                    seen["last"] = turn
                    seen["turns"] += 1
                if fault:
                    seen[fault] += 1
                seen["illegal"] += illegal
                seen["cost"] += cost
                seen["audit"].append(edit)
                if edit != "D":
                    seen["hash"].update(f"{chr(10) if seen['lines'] else ''}{role}:{text}".encode())
                    seen["lines"] = True
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                rows.clear()
        if seen:
            finish()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return repair_conversations(turns).mapInArrow(run, REPORT)
