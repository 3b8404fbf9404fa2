"""Reporting lines by doubling steps, against direct walks over made-up links."""

from __future__ import annotations

import random

from hrlens.operators import hierarchy, lines


def _people(spark, managers):
    rows = [(i, m, None if i % 3 else "2025-01-01") for i, m in managers.items()]
    return spark.createDataFrame(rows, "employee_id bigint, manager_id bigint, termination_date string")


def _walk(managers, i):
    """The ids above i, nearest first, and whether the walk would revisit someone."""
    chain = []
    while (i_next := managers[chain[-1] if chain else i]) in managers:
        if i_next == i or i_next in chain:
            return chain, True
        chain.append(i_next)
    return chain, False


def test_lines_loops_and_totals_equal_direct_walks(spark):
    draw = random.Random(2)
    managers = {i: draw.choice([None, 999, *range(max(1, i - 9), i + 3)]) for i in range(1, 90)}
    managers |= {100: 101, 101: 102, 102: 100, 103: 102, 104: 103, 105: 105, 106: 105}
    people = _people(spark, managers)
    walks = {i: _walk(managers, i) for i in managers}

    depths = {r.employee_id: (r.depth, r.root_id) for r in hierarchy.org_depth(people).collect()}
    assert depths == {i: (None, None) if loop else (len(chain), [i, *chain][-1]) for i, (chain, loop) in walks.items()}

    on_loop = {i: [i, *chain] for i, (chain, loop) in walks.items() if loop and managers[[i, *chain][-1]] == i}
    cycles = {(r.employee_id, r.cycle_length, r.cycle_id) for r in hierarchy.manager_cycles(people).collect()}
    assert {100, 101, 102, 105} <= set(on_loop)
    assert cycles == {(i, len(loop), min(loop)) for i, loop in on_loop.items()}

    below = {i: [j for j, (chain, _) in walks.items() if i in chain] for i in managers}
    found = {r.employee_id: (r.people_below, r.leavers_below) for r in hierarchy.org_rollup_attrition(people).collect()}
    assert found == {i: (len(own), sum(j % 3 == 0 for j in own)) for i, own in below.items() if own}


def test_a_long_line_takes_few_steps(spark, monkeypatch):
    kind = type(spark.range(1))
    steps, checkpoint = [], kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda self, *a: steps.append(1) or checkpoint(self, *a))
    links = spark.range(5000).selectExpr("id", "nullif(id - 1, -1) AS next")
    found = lines.line_ends(links).selectExpr("min(end)", "max(end)", "sum(steps)").first()
    assert tuple(found) == (0, 0, sum(range(5000)))
    assert len(steps) <= 15
