"""Repair of conversations whose turns are missing, repeated, empty, cut off or misattributed.

A sound conversation is empty, or it is an optional system turn and then user and assistant turns
in alternation, ending with the assistant. The repair with the least cost keeps, reassigns, deletes
and inserts turns. It depends only on each turn's role initial and fault, so a run of turns that
are alike is one step: a table of the cheapest edits from each state to each other state, joined
from tables for 1, 2, 4, ... turns that are made once. Costs are worked out from the end
backwards; the edits are then read off from the start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD_CHARACTER = re.compile(r"[^\x20\x09-\x0D]")
SENTENCE_ENDS = frozenset(".!?")

REASSIGN, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs; keeping a turn is free

# States: what the turns so far end with.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
#: The state that an inserted or reassigned turn leads to.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Edits that complete a conversation ending in each state.
COMPLETION = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

#: For each state, its cheapest edits (cost, letters) to each other state that it can reach.
Table = list[dict[int, tuple[int, str]]]


def _kept(state: int, initial: str) -> int | None:
    """The state after keeping a turn with this role initial, if that is allowed."""
    then = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(initial)
    return then if then == NEXT[state] or (state, then) == (START, SYSTEM) else None


def _turn(initial: str, fault: str) -> Table:
    """All edits of one turn, with the insertions before it."""
    table: Table = [{} for _ in STATES]
    for start in STATES:
        state = start
        for inserted in range(3):
            base, letters = INSERT * inserted, "I" * inserted
            found = [(state, base + DELETE, letters + "D")]
            if fault not in ("blank", "duplicate"):
                stays = base + CUT_OFF * (fault == "truncated")
                found.append((NEXT[state], stays + REASSIGN, letters + "R"))
                if (kept := _kept(state, initial)) is not None:
                    found.append((kept, stays, letters + "K"))
            for end, cost, edits in found:
                table[start][end] = min(table[start].get(end, (cost, edits)), (cost, edits))
            state = NEXT[state]
    return table


def _joined(first: Table, second: Table) -> Table:
    """The cheapest edits over two stretches of turns, ties by letter. Edits of equally many turns
    never begin one another, so the order of two of them outlasts whatever follows."""
    table: Table = [{} for _ in STATES]
    for start in STATES:
        for middle, (cost, edits) in first[start].items():
            for end, (more, rest) in second[middle].items():
                option = (cost + more, edits + rest)
                table[start][end] = min(table[start].get(end, option), option)
    return table


@cache
def _doubled(symbol: tuple[str, str], doublings: int) -> Table:
    """The table for 2 ** doublings turns that are alike."""
    if not doublings:
        return _turn(*symbol)
    half = _doubled(symbol, doublings - 1)
    return _joined(half, half)


def _run(symbol: tuple[str, str], length: int) -> Table:
    """The table for a run of turns that are alike."""
    parts = [_doubled(symbol, k) for k in range(length.bit_length()) if length >> k & 1]
    table = parts[0]
    for part in parts[1:]:
        table = _joined(table, part)
    return table


def cheapest_edits(symbols: list[tuple[str, str]]) -> tuple[int, str]:
    """The least cost of a repair and its edits, one letter each: Keep, Reassign, Delete, Insert.

    A symbol is a turn's role initial and its fault, or ''. Of equally cheap repairs, the one
    whose letters come first in the alphabet counts.
    """
    tables = [_run(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]
    left = {state: INSERT * len(COMPLETION[state]) for state in STATES}
    behind = [left]
    for table in reversed(tables):
        left = {s: min(cost + left[end] for end, (cost, _) in table[s].items()) for s in STATES}
        behind.append(left)
    state, letters = START, []
    for table, left in zip(tables, reversed(behind[:-1])):
        _, edits, state = min((cost + left[end], edits, end) for end, (cost, edits) in table[state].items())
        letters.append(edits)
    return behind[-1][START], "".join(letters) + COMPLETION[state]


def faults_of(turns: list[tuple[str, str]]) -> list[str]:
    """Each turn's first fault: blank, duplicate (role and text came before), truncated (the text
    doesn't end a sentence), or ''. Turns are pairs of role and text."""
    seen, faults = set(), []
    for role, text in turns:
        last = next((c for c in reversed(text) if WORD_CHARACTER.match(c)), None)
        if last is None:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("" if last in SENTENCE_ENDS else "truncated")
        seen.add((role, text))
    return faults


def edited(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns after these edits."""
    left, state, out = iter(turns), START, []
    for letter in edits:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        state = _kept(state, role[:1]) if letter == "K" else NEXT[state]
        out.append((role if letter == "K" else "user" if state == USER else "assistant", text))
    return out


RESULT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    "repaired array<struct<role:string,text:string>>"
)
#: Turns that a task hands back at once, or those of one conversation if it has more.
TURNS_AT_ONCE = 2000


def _repaired(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    faults, initials = faults_of(turns), [role[:1] for role, _ in turns]
    known = {n for n in numbers if n is not None}
    cost, audit = cheapest_edits([*zip(initials, faults)])
    return (
        max(known) - min(known) + 1 - len(known) if known else 0,
        *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        [{"role": role, "text": text} for role, text in edited(turns, audit)],
    )


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its key, the faults found, the cheapest repair and the
    repaired turns.

    Turns follow each other by number, null numbers first, then by role and text. Null roles and
    texts count as empty; a null key is one conversation. gaps is the number of missing turn
    numbers, illegal that of neighbours whose roles may not follow each other, and audit has one
    letter for each edit. Turns stream through a task in order, which holds one conversation at a
    time: its repaired turns are one row of the result.
    """
    plain = turns.select(
        F.col(conversation).alias("key"), F.col(turn).cast("long").alias("number"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    )
    in_order = plain.repartition("key").sortWithinPartitions("key", "number", "role", "text")
    schema = StructType([plain.schema["key"], *StructType.fromDDL(RESULT)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, results, held = to_arrow_schema(schema), [], 0
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for own, members in groupby(rows, lambda row: row[0]):
            _, numbers, roles, texts = zip(*members)
            results.append(dict(zip(schema.names, (own, *_repaired(numbers, [*zip(roles, texts)])))))
            held += len(texts)
            if held > TURNS_AT_ONCE:
                yield pa.RecordBatch.from_pylist(results, arrow)
                results, held = [], 0
        yield pa.RecordBatch.from_pylist(results, arrow)

    return in_order.mapInArrow(run, schema).withColumnRenamed("key", conversation)
