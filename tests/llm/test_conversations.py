"""Conversation repair against a search over all edits. All turns are made up, the faults on purpose."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from hrlens.llm import conversations


def _least(symbols):
    """The cheapest repair by searching edit by edit, ties to the first in the alphabet."""
    valid = re.compile(r"(s?(ua)+)?")
    begins = re.compile(r"s?(ua)*u?")
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(symbols) and valid.fullmatch(roles):
            return cost, edits
        state = (at, roles[-1:])
        if state in done or not begins.fullmatch(roles):
            continue
        done.add(state)
        for role in "ua":
            heapq.heappush(queue, (cost + 5, edits + "I", at, roles + role))
        if at < len(symbols):
            initial, fault = symbols[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, roles))
            if fault in ("", "truncated"):
                more = cost + 5 * (fault == "truncated")
                heapq.heappush(queue, (more, edits + "K", at + 1, roles + (initial or "?")))
                for role in "ua":
                    heapq.heappush(queue, (more + 1, edits + "R", at + 1, roles + role))


@pytest.mark.parametrize("seed", range(6))
def test_the_cheapest_edits_of_random_conversations(seed):
    draw = random.Random(seed)
    faults = ["", "", "", "truncated", "blank", "duplicate"]
    for length in [*range(9)] * 12:
        symbols = []
        while len(symbols) < length:
            symbols += [(draw.choice("suuaa?"), draw.choice(faults))] * draw.choice([1, 1, 2, 5])
        assert conversations.cheapest_edits(symbols) == _least(symbols), symbols


def test_long_runs_take_few_steps():
    cost, edits = conversations.cheapest_edits([("u", "")] * 100_000)
    assert cost == 50_000 and edits == "KR" * 50_000


TURNS = "conv_id bigint, turn bigint, role string, text string, audit string"


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 1, "user", "Hi there.", ""), (1, 2, "assistant", "Hello!", ""), (1, 2, "assistant", "Hello!", ""), (1, 5, "user", " \t", ""),
        (2, None, "user", "Late?", ""), (2, 3, "user", "And then", ""), (3, 0, "system", "Be kind.", ""),
        (None, 1, None, None, None),
    ]
    found = {r.conv_id: r for r in conversations.repair(spark.createDataFrame(rows, TURNS)).collect()}
    first = found[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal, first.cost, first.audit) == (2, 1, 1, 0, 1, 4, "KKDD")
    assert [tuple(t) for t in first.repaired] == [("user", "Hi there."), ("assistant", "Hello!")]
    second = found[2]
    assert (second.gaps, second.truncated, second.cost, second.audit) == (0, 1, 4, "DD")
    assert (found[3].audit, found[3].repaired, found[None].blank) == ("D", [], 1)
    assert conversations.repair(spark.createDataFrame([], TURNS)).collect() == []


def test_inserted_turns_are_empty():
    turns = [("user", "One."), ("user", "Two."), ("assistant", "Three.")]
    assert conversations.edited(turns, "KIKK") == [turns[0], ("assistant", ""), *turns[1:]]
    assert conversations.edited(turns, "DRI") == [("user", "Two."), ("assistant", "")]
