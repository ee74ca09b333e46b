"""Repairing the structure of conversations: a generalised LR parse with edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in pairs.  A damaged one is parsed by the tables of that grammar,
following every way to keep, delete, rerole or insert turns at once.  The ways
share their stacks, and of two with the same state on top only the one with the
least (cost, edits) goes on: what may follow depends on that state alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermend.llm.common import text_batches

# LR tables of  talk -> s pair | pair | talk pair ;  pair -> u a.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (4, "u"): 2, (2, "a"): 6}
REDUCE = {3: ("talk", 1), 5: ("talk", 2), 6: ("pair", 2), 7: ("talk", 2)}
GOTO = {(0, "pair"): 3, (1, "pair"): 5, (4, "pair"): 7, (0, "talk"): 4}
COMPLETE = (0, 4)  # nothing at all, or a talk

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; keeping a sound turn is free
ROLES = {"u": "user", "a": "assistant"}

BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"

Turn = tuple[str, str]  # role, text
Stack = tuple  # (state, the stack below)


def shifted(stack: Stack, role: str) -> Stack | None:
    """``stack`` with a turn of this role pushed and every finished rule reduced."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = state, stack
    while stack[0] in REDUCE:
        rule, size = REDUCE[stack[0]]
        for _ in range(size):
            stack = stack[1]
        stack = GOTO[stack[0], rule], stack
    return stack


class Tops:
    """The live stacks, one for each state on top, with the cost and letters of their edits."""

    def __init__(self):
        self.best: dict[int, tuple[int, str, Stack]] = {}

    def offer(self, cost: int, edits: str, stack: Stack | None) -> bool:
        """Take a stack in if it is the best with this top."""
        if stack is None or stack[0] in self.best and self.best[stack[0]][:2] <= (cost, edits):
            return False
        self.best[stack[0]] = cost, edits, stack
        return True

    def insert(self) -> Tops:
        """Follow every stack through inserted turns, as long as that is an improvement."""
        waiting = list(self.best.values())
        while waiting:
            cost, edits, stack = waiting.pop()
            for role in ROLES:
                if self.offer(cost + INSERT, edits + "I", after := shifted(stack, role)):
                    waiting.append(self.best[after[0]])
        return self


def find_faults(turns: Sequence[Turn]) -> list[str | None]:
    """The first fault of each turn: ``blank``, ``duplicate``, ``truncated`` or none."""
    seen, faults = set(), []
    for turn in turns:
        visible = turn[1].rstrip(BLANKS)
        if not visible:
            faults.append("blank")
        elif turn in seen:
            faults.append("duplicate")
        else:
            faults.append(None if visible[-1] in SENTENCE_ENDS else "truncated")
        seen.add(turn)
    return faults


def cheapest_edits(turns: Sequence[Turn], faults: Sequence[str | None]) -> tuple[int, str]:
    """The least cost of a sound conversation, and its edits' letters (ties: the least in ASCII order)."""
    tops = Tops()
    tops.offer(0, "", (0, None))
    tops.insert()
    for (role, _), fault in zip(turns, faults):
        after = Tops()
        for cost, edits, stack in tops.best.values():
            after.offer(cost + DELETE, edits + "D", stack)
            if fault in ("blank", "duplicate"):
                continue
            cost += TRUNCATED if fault else 0
            after.offer(cost, edits + "K", shifted(stack, role[:1]))
            for other in ROLES:
                after.offer(cost + REROLE, edits + "R", shifted(stack, other))
        tops = after.insert()
    return min(tops.best[state][:2] for state in COMPLETE if state in tops.best)


def apply_edits(turns: Sequence[Turn], edits: str) -> list[Turn]:
    """The repaired turns; new roles follow from the turn before."""
    left, repaired = iter(turns), []
    for edit in edits:
        turn = ("", "") if edit == "I" else next(left)
        if edit in "IR":
            answers = repaired and repaired[-1][0][:1] == "u"
            turn = ROLES["a" if answers else "u"], turn[1]
        if edit != "D":
            repaired.append(turn)
    return repaired


REPORT = pa.schema([(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [
    ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def repair(rows: Sequence[dict]) -> dict:
    """The report on one conversation, whose rows are in order."""
    turns = [(row["role"], row["text"]) for row in rows]
    faults = find_faults(turns)
    numbers = {row["turn"] for row in rows} - {None}
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    cost, audit = cheapest_edits(turns, faults)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(pair not in ("su", "ua", "au") for pair in pairs),
        "cost": cost, "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)],
    }


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repair every conversation of ``turns (conv_id, turn, role, text)`` at the least cost.

    One row per ``conv_id``: ``gaps`` in its turn numbers, its ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` neighbours, the ``cost``
    and letters (``audit``) of its edits, and the ``repaired`` turns.  Turns
    are taken by number, those without one first, and equal numbers by role
    and text.  A null role or text counts as one space.  ``conversations
    (conv_id)`` may name some that have no turns; they are sound as they are.
    Other columns are ignored.  Like a document, a conversation is one row.
    """
    one = F.struct("turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = turns.select("conv_id", one.alias("__turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    whole = text_batches(rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("__turn")).alias("turns")))

    def repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.RecordBatch.from_pylist(list(map(repair, batch.column("turns").to_pylist())), REPORT)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *found.columns], ["conv_id", *REPORT.names])

    kind = whole.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(repair_all, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, "
                            "illegal long, cost long, audit string, repaired array<struct<role string, text string>>")
