"""Conversation repair against a plain search over all edits; the turns are made up for the test."""

from __future__ import annotations

import heapq
import random

from pyspark.sql import functions as F

from gridiron.llm.conversations import cheapest_edits, repair_conversations


def plain_cheapest(initials: str, faults: str) -> tuple[int, str]:
    """Edits in the order of their cost and then of their letters, until a conversation is whole."""
    follows, after = {"": "u", "s": "u", "u": "a", "a": "u"}, [(0, "", 0, "")]
    seen = set()
    while True:
        cost, edits, at, last = heapq.heappop(after)
        if at == len(initials) and last in ("", "a"):
            return cost, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        heapq.heappush(after, (cost + 5, edits + "I", at, follows[last]))
        if at == len(initials):
            continue
        heapq.heappush(after, (cost + 2, edits + "D", at + 1, last))
        if faults[at] != "x":
            more = 5 if faults[at] == "t" else 0
            heapq.heappush(after, (cost + more + 1, edits + "R", at + 1, follows[last]))
            if initials[at] == follows[last] or (initials[at], last) == ("s", ""):
                heapq.heappush(after, (cost + more, edits + "K", at + 1, initials[at]))


def test_edits_equal_a_plain_search():
    dice = random.Random(3)
    for size in [*range(12)] * 40 + [70, 200]:
        initials = "".join(dice.choices("suax ", [2, 6, 6, 1, 1], k=size))
        faults = "".join(dice.choices(" xt", [6, 1, 2], k=size))
        assert cheapest_edits(initials, faults) == plain_cheapest(initials, faults), (initials, faults)


def test_a_very_long_conversation_is_repaired_in_linear_time():
    cost, edits = cheapest_edits("uau" * 40_000, " " * 120_000)
    assert len(edits) - edits.count("I") == 120_000 and cost <= 40_000 * 2


def conversations(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string")
    return turns.groupBy("conv_id").agg(F.collect_list(F.struct("turn", "role", "text")).alias("turns"), F.first("cost").alias("cost"), F.lit("x").alias("source"))


def test_faults_and_repair(spark):
    rows = [
        (1, 0, "user", "Hello?", "a"), (1, 1, "assistant", "Yes.", "a"),
        (2, 3, "user", "One.", "a"), (2, 5, "user", "One.", "a"), (2, 6, "assistant", "cut off", "a"), (2, 7, "assistant", "Two.", "a"),
        (3, None, None, None, None), (3, 4, None, "Who says this?", None), (3, 4, "assistant", "I do! ", None), (3, None, "user", "\t\n", None),
        (None, 1, "system", "Be kind.", "b"), (None, 2, "user", "So?", "b"), (None, 3, "assistant", "So.", "b"),
    ]
    found = {r.conv_id: r for r in repair_conversations(conversations(spark, rows)).collect()}
    counts = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert counts(found[1]) == (0, 0, 0, 0, 0, 0, "KK")
    assert counts(found[2]) == (1, 0, 1, 1, 2, 4, "KDDK")
    assert [(m.role, m.text) for m in found[2].messages] == [("user", "One."), ("assistant", "Two.")]
    assert counts(found[3])[:4] == (0, 2, 0, 0) and found[3].audit == "DDRK"
    assert [(m.role, m.text) for m in found[3].messages] == [("user", "Who says this?"), ("assistant", "I do! ")]
    assert found[None].audit == "KKK" and found[None].source == "x" and found[None].messages[0].role == "system"


def test_conversations_without_turns(spark):
    kinds = "conv_id long, turns array<struct<turn: long, role: string, text: string>>, audit int"
    found = repair_conversations(spark.createDataFrame([(1, [], 7), (2, None, 7), (3, [None], 7)], kinds)).collect()
    assert [(r.cost, r.audit, r.messages) for r in found] == [(0, "", [])] * 3
    assert repair_conversations(spark.createDataFrame([], kinds)).count() == 0
