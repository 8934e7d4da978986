"""Repairs of invented conversations are as cheap as a full table of all edits finds them, and sound."""

import random
import re

from pitwall.llm.conversations import apply_edits, cheapest_edits, repaired_conversations, turn_faults


def best_edits(initials, faults):
    """The least (cost, audit), from a table of every turn and last role."""
    follows = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    due = {"": "u", "s": "u", "u": "a", "a": "u"}
    table = {"": (0, "")}

    def offer(into, last, cost, audit):
        into[last] = min(into.get(last, (1 << 30, "")), (cost, audit))

    def with_inserts(table):
        for _ in range(4):
            for last, (cost, audit) in list(table.items()):
                offer(table, due[last], cost + 2, audit + "I")
        return table

    for initial, fault in zip(initials, faults):
        after = {}
        for last, (cost, audit) in with_inserts(table).items():
            offer(after, last, cost + 3, audit + "D")
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                offer(after, due[last], cost + 2 + more, audit + "R")
                if initial in follows[last]:
                    offer(after, initial, cost + more, audit + "K")
        table = after
    return min(way for last, way in with_inserts(table).items() if last in ("", "a"))


def test_edits_are_the_cheapest_and_least():
    random.seed(1)
    for n in [*range(12)] * 100 + [60, 200]:
        initials = [random.choice("suuaax") for _ in range(n)]
        faults = [random.choice(["", "", "", "blank", "duplicate", "truncated"]) for _ in range(n)]
        assert cheapest_edits(initials, faults) == best_edits(initials, faults)


def test_faults():
    turns = [("user", " \v"), ("user", "Hi."), ("assistant", "Hi."), ("user", "Hi."), ("user", "and"), ("user", "Done! \n"), ("user", "no ")]
    assert turn_faults(turns) == ["blank", "", "", "duplicate", "truncated", "", "truncated"]


def test_conversations(spark):
    # Made-up turns: a sound conversation, one with a lost answer and a cut-off turn, one without order, and one without turns.
    rows = [(1, 0, "system", "Be kind."), (1, 2, "assistant", "Yes."), (1, 1, "user", "Will you?"),
            (2, 1, "user", "One."), (2, 5, "user", "Two"), (2, 5, "assistant", "Three."), (2, None, "user", "\t"),
            (3, None, None, "A."), (3, None, "assistant", None), (4, None, None, None), (None, 7, "user", "Who?")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' AS audit", "1 AS cost").repartition(5)
    found = {r.conv_id: r for r in repaired_conversations(table).collect()}
    assert len(found) == 5
    assert (found[1].cost, found[1].audit, found[1].gaps) == (0, "KKK", 0)
    assert [t.text for t in found[1].turns] == ["Be kind.", "Will you?", "Yes."]
    two = found[2]
    assert (two.gaps, two.blank, two.duplicate, two.truncated, two.illegal) == (3, 1, 0, 1, 1)
    # By number, role and text: the blank turn, "One.", "Three." and the cut-off "Two", which goes.
    assert (two.cost, two.audit) == (6, "DKKD")
    assert (found[3].blank, found[3].cost, found[3].audit) == (1, 6, "DD")
    assert (found[None].cost, found[None].audit) == (2, "KI")
    assert (found[4].audit, found[4].cost, found[4].turns) == ("", 0, [])
    for row in found.values():
        assert re.fullmatch("(s?(ua)+)?", "".join(t.role[0] for t in row.turns))
    assert repaired_conversations(table.limit(0)).collect() == []


def test_kept_turns_stay_as_they_are():
    turns = [("assistant", "No."), ("tool", "42"), ("user", "So?")]
    assert apply_edits(turns, "DRI") == [("user", "42"), ("assistant", "")]
