"""Repair the structure of chat conversations with the cheapest edits, by iterative-deepening A*.

A sound conversation is an optional system turn and then user and assistant
turns in alternation, each answered: role initials ``(s?(ua)+)?``.  Turns may be
kept, given another role, deleted or added, at the costs below.  The search goes depth
first, tries edits in the order of their initials and stays under a cost bound;
while it fails, the bound rises to the least cost that was out of reach.  So the
first complete repair is a cheapest one, and of those the first by its initials.

States that failed are remembered with the least cost that they still need, and
states that succeeded with their first edit.  The last turns are solved first,
so a search looks only ``STRETCH`` turns ahead and time grows with a
conversation's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridiron.llm.text import tidy

#: What edits cost; a truncated turn that stays costs ``TRUNCATED`` more.
RETITLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Turns that one search looks ahead.
STRETCH = 32

_WHITE = " \t\n\v\f\r"
#: What came last in the repaired conversation, and what may follow it (system turns only at the start).
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = ("", "system", "user", "assistant")
_MANY = 1 << 60

_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_ADDED = {name: pa.int64() for name in _COUNTS} | {"audit": pa.string(), "messages": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))}
_SCHEMA = ", ".join(f"{name} long" for name in _COUNTS) + ", audit string, messages array<struct<role: string, text: string>>"


def _least_costs(initials: str, faults: str) -> list[int]:
    """For each turn, what it and those after it cost at least: a lower bound for any state before them."""
    costs, total, last = [], 0, ""
    for initial, fault in zip(reversed(initials), reversed(faults)):
        if fault != " ":
            total += DELETE
        elif initial not in "sua" or initial == last:  # Two alike cannot stay side by side; a turn counts in one such pair at most.
            total, last = total + RETITLE, ""
        else:
            last = initial
        costs.append(total)
    return costs[::-1]


@lru_cache(1 << 12)
def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """The cost of the cheapest repair and its edits: (D)elete, (I)nsert, (K)eep, (R)ename the role.

    ``initials`` has one character for each turn's role; ``faults`` has ``x``
    for turns that must go, ``t`` for truncated ones and a space for others.
    """
    count = len(initials)
    least = [0] * 4 * count + [0, 2 * INSERT, INSERT, 0]
    first: list[tuple[str, int] | None] = [None] * len(least)  # a solved state's first edit and the state after it
    first[4 * count + _START] = first[4 * count + _ASSISTANT] = ("", -1)

    def edits(state: int) -> Iterator[tuple[str, int, int]]:
        """Edit, cost and next state, by the edits' initials."""
        at, last = divmod(state, 4)
        if at < count:
            yield "D", DELETE, state + 4
        yield "I", INSERT, 4 * at + _NEXT[last]
        if at < count and faults[at] != "x":
            more = TRUNCATED if faults[at] == "t" else 0
            if initials[at] == _ROLES[_NEXT[last]][0]:
                yield "K", more, 4 * at + 4 + _NEXT[last]
            elif initials[at] == "s" and last == _START:
                yield "K", more, 4 * at + 4 + _SYSTEM
            yield "R", more + RETITLE, 4 * at + 4 + _NEXT[last]

    def reaches_end(state: int, bound: int) -> bool:
        """Whether a repair can go on from ``state`` for ``bound`` or less; learns from success and failure."""
        if least[state] > bound:
            return False
        if first[state]:
            return True
        needs = _MANY
        for edit, cost, after in edits(state):
            if reaches_end(after, bound - cost):
                first[state], least[state] = (edit, after), bound
                return True
            needs = min(needs, cost + least[after])
        least[state] = max(least[state], needs)
        return False

    end = count
    while end:
        start, rest = max(end - STRETCH, 0), min(least[4 * end : 4 * end + 4])
        least[4 * start : 4 * end] = [cost + rest for cost in _least_costs(initials[start:end], faults[start:end]) for _ in _ROLES]
        for state in range(4 * start, 4 * start + 4) if start else [_START]:
            while not reaches_end(state, least[state]):
                pass
        end = start

    path, state = [], _START
    while state >= 0:
        edit, state = first[state]
        path.append(edit)
    return least[_START], "".join(path)


def repair(turns: list[dict]) -> dict:
    """The faults of one conversation's turns, in their order, and its cheapest repair."""
    seen, faults, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for row in turns:
        content, key = row["text"].rstrip(_WHITE), (row["role"], row["text"])
        fault = "blank" if not content else "duplicate" if key in seen else "truncated" if content[-1] not in ".!?" else None
        seen.add(key)
        if fault:
            counts[fault] += 1
        faults.append({None: " ", "truncated": "t"}.get(fault, "x"))
    initials = "".join(row["role"][:1] or " " for row in turns)
    cost, audit = cheapest_edits(initials, "".join(faults))
    messages, rows, last = [], iter(turns), _START
    for edit in audit:
        row = next(rows) if edit != "I" else None
        if edit == "D":
            continue
        last = _SYSTEM if edit == "K" and last == _START and row["role"][0] == "s" else _NEXT[last]
        messages.append({"role": row["role"] if edit == "K" else _ROLES[last], "text": row["text"] if row else ""})
    numbers = {row["turn"] for row in turns} - {None}
    return counts | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "messages": messages,
    }


def _ordered(turns: Column) -> Column:
    """The turns by number, role and text, null numbers first; a null role or text is one space."""
    plain = lambda t: F.struct(
        t["turn"].cast("long").alias("turn"),
        F.coalesce(t["role"].cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(t["text"].cast("string"), F.lit(" ")).alias("text"),
    )
    return F.sort_array(F.transform(F.filter(turns, lambda t: t.isNotNull()), plain))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Find the faults of each conversation and mend its structure as cheaply as possible.

    ``conversations`` has one row per conversation with its ``turns``, an array
    of structs with ``turn`` (a number), ``role`` and ``text``.  They are taken by
    number, null first; turns with the same number by role and text.  In place
    of ``turns`` and of any columns of these names, the result has:

    * ``gaps``: turn numbers missing between the first and the last,
    * ``blank``, ``duplicate`` (role and text as in an earlier turn), ``truncated``
      (does not end in ``.``, ``!`` or ``?``): turns by their first fault,
    * ``illegal``: neighbours whose roles may not follow one another,
    * ``cost`` and ``audit``: the cheapest repair's cost and the initials of its edits,
    * ``messages``: the repaired conversation, empty if nothing is worth keeping.

    A null role or text counts as one space.  Blank and duplicate turns are
    always deleted; added turns have no text.  Null or empty ``turns`` have no
    faults and no messages.  Other columns stay.  A conversation is one row, so
    it has to fit into a task's memory.
    """
    added = StructType.fromDDL(_SCHEMA)
    rows = conversations.drop(*added.names).withColumn("turns", _ordered(F.col("turns")))
    kept = StructType([f for f in rows.schema.fields if f.name != "turns"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                repaired = [repair(turns or []) for turns in some.column("turns").to_pylist()]
                new = {name: pa.array([r[name] for r in repaired], kind) for name, kind in _ADDED.items()}
                yield pa.record_batch({name: some.column(name) for name in kept.names} | new)

    return rows.mapInArrow(tidy(run), StructType(kept.fields + added.fields))
