"""Repair of conversations whose turns are missing, blank, repeated, cut off or under a wrong role.

A sound conversation is an optional system turn and then user and assistant turns in alternation, or has no
turns at all. The cheapest edits that make a conversation sound are found by a depth-first branch-and-bound
search over its turns. An explicit stack holds the edits made so far. A branch is left when its cost and a
lower bound on the turns ahead exceed the best repair known, or when another way to the same turn and role
was cheaper. Long conversations are searched in blocks, between which only the best way to each role stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of the edits. A cut-off turn that isn't deleted costs CUT_OFF on top.
RENAME, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: Turns that are searched together.
BLOCK = 16
_SPACE = " \t\n\v\f\r"
#: What came last: nothing, or a turn of this role. `_FOLLOWS` tells which role initials may follow it.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWS = [{"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER}]
#: The role that a renamed or inserted turn takes there.
_NEXT = [_USER, _USER, _ASSISTANT, _USER]
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_SOUND = {"su", "ua", "au"}


def turn_faults(turns: list[tuple[str, str]]) -> list[str]:
    """Each turn's first fault: `blank`, `duplicate` (role and text stood earlier), `truncated` (no end of sentence), or none."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].rstrip(_SPACE)
        faults.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def _least_costs(initials: list[str], faults: list[str]) -> list[int]:
    """For each turn, what it and those after it cost at least.

    Blank and repeated turns must go, and cut-off ones cost something in any case. Two neighbours that can't
    follow each other take an edit of one of them or between them, counted once for each turn.
    """
    bounds, paired = [0] * (len(faults) + 1), True
    for i in range(len(faults) - 1, -1, -1):
        if faults[i] in ("blank", "duplicate"):
            bounds[i], paired = bounds[i + 1] + DELETE, True
            continue
        clash = not paired and initials[i] + initials[i + 1] not in _SOUND
        bounds[i] = bounds[i + 1] + (CUT_OFF if faults[i] else 0) + (min(RENAME, INSERT, DELETE - CUT_OFF) if clash else 0)
        paired = clash
    return bounds


def _search(initials: list[str], faults: list[str], entries: dict, goals: tuple[int, ...]) -> dict:
    """The least (cost, audit) with which each goal can be reached after all turns, from the entries' costs and audits."""
    bounds, n = _least_costs(initials, faults), len(faults)
    found, tables = {}, [{} for _ in range(n + 1)]
    stack = [(0, last, *way) for last, way in sorted(entries.items(), key=lambda x: x[1], reverse=True)]
    while stack:
        at, last, cost, audit = stack.pop()
        known = tables[at].get(last)
        if known and known <= (cost, audit):
            continue
        if len(found) == len(goals):
            worst = max(found.values())
            if (cost + bounds[at], audit) > (worst[0], worst[1][: len(audit)]):
                continue
        tables[at][last] = (cost, audit)
        if at == n and last in goals and (last not in found or (cost, audit) < found[last]):
            found[last] = (cost, audit)
        # The last one pushed is tried first.
        if audit[-2:] != "II":  # two inserted turns suffice between any two others
            stack.append((at, _NEXT[last], cost + INSERT, audit + "I"))
        if at < n:
            stack.append((at + 1, last, cost + DELETE, audit + "D"))
            if faults[at] in ("", "truncated"):
                more = CUT_OFF if faults[at] else 0
                stack.append((at + 1, _NEXT[last], cost + RENAME + more, audit + "R"))
                if (kept := _FOLLOWS[last].get(initials[at])) is not None:
                    stack.append((at + 1, kept, cost + more, audit + "K"))
    return found


def cheapest_edits(initials: list[str], faults: list[str]) -> tuple[int, str]:
    """Cost and audit of the best repair: K (keep), R (rename), D (delete) or I (insert) for each step; ties go to the least audit."""
    ways = {_START: (0, "")}
    for start in range(0, max(1, len(faults)), BLOCK):
        end = start + BLOCK
        goals = (_START, _ASSISTANT) if end >= len(faults) else (_START, _SYSTEM, _USER, _ASSISTANT)
        goals = tuple(g for g in goals if g != _START or _START in ways) if end >= len(faults) else goals
        ways = _search(initials[start:end], faults[start:end], ways, goals)
    return min(ways.values())


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns that the edits leave."""
    repaired, last, rows = [], _START, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        last = _FOLLOWS[last][role[:1]] if edit == "K" else _NEXT[last]
        repaired.append((role if edit == "K" else _NAMES[last], text))
    return repaired


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """Counts of faults, the cheapest edits and the repaired turns of one conversation."""
    initials, faults = [role[:1] for role, _ in turns], turn_faults(turns)
    known = {x for x in numbers if x is not None}
    cost, audit = cheapest_edits(initials, faults)
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in _SOUND for a, b in pairwise(initials)), "cost": cost, "audit": audit,
            "turns": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)]}


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_REPAIRED = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS), ("audit", pa.string()),
                       ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def _conversations(batches) -> Iterator[tuple[int | None, list, list]]:
    """Rows come in order, so a conversation's follow each other, also from one batch to the next."""
    current, numbers, turns = None, [], []
    for batch in batches:
        for conv_id, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text"))):
            if current != (conv_id,):
                if current:
                    yield current[0], numbers, turns
                current, numbers, turns = (conv_id,), [], []
            if role is not None or text is not None:
                numbers.append(turn)
                turns.append((role or "", text or ""))
    if current:
        yield current[0], numbers, turns


def _repaired(batches):
    rows, held = [], 0
    for conv_id, numbers, turns in _conversations(batches):
        rows.append({"conv_id": conv_id, **repair(numbers, turns)})
        held += len(turns)
        if held > 5000:
            yield pa.RecordBatch.from_pylist(rows, _REPAIRED)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _REPAIRED)


def repaired_conversations(rows: DataFrame) -> DataFrame:
    """One row for each conv_id of `rows` (conv_id, turn, role, text), with its faults, edits and repaired turns.

    `gaps` counts the numbers missing between the lowest and highest turn, `blank`, `duplicate` and `truncated`
    the turns with that fault, `illegal` the neighbours whose roles can't follow each other. `audit` has a letter
    for each edit, `cost` is what they cost, and `turns` holds role and text of what is left.

    Turns come in order of `turn`, those without a number first, and rows that share a number by role and text. A
    missing role or text counts as empty. A row with neither is no turn; it only names its conversation, which
    has a row without turns if it has no others. Rows without conv_id form one conversation. Other columns are
    ignored, and an empty table gives an empty one. A task holds one conversation at a time.
    """
    rows = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return ordered.mapInArrow(_repaired, ", ".join(["conv_id long", *(f"{c} long" for c in _COUNTS), "audit string",
                                                    "turns array<struct<role: string, text: string>>"]))
