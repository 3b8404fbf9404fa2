"""Published headcounts against every table of counts that fits what is shown, on made-up people."""

from __future__ import annotations

import itertools
import random

import pytest

from hrlens.plans import disclosure

SCHEMA = "department_id bigint, ethnicity string, gender string"


def _tables_that_fit(true, shown):
    """Values that each count has in tables whose hidden groups differ by at most one person.

    If any other table fits, so does one that near: the difference of two tables is a sum of circles.
    """
    groups = [key for key in true if key[0] == "group"]
    hidden = [key for key in groups if key not in shown]
    values = {key: set() for key in true}
    for change in itertools.product((-1, 0, 1), repeat=len(hidden)):
        table = {key: true[key] for key in groups} | {key: true[key] + by for key, by in zip(hidden, change)}
        if min(table.values()) < 1:
            continue
        sums = dict.fromkeys(true, 0)
        for (_, department, *who), n in table.items():
            for key in [("group", department, *who), ("department", department, None, None), ("demographic", None, *who), ("all", None, None, None)]:
                sums[key] += n
        if all(sums[key] == true[key] for key in shown):
            for key, n in sums.items():
                values[key].add(n)
    return values


def _safe(true, shown):
    return all(len(found) > 1 for key, found in _tables_that_fit(true, shown).items() if true[key] < 3)


@pytest.mark.parametrize("seed", range(10))
def test_no_small_count_can_be_worked_out_and_nothing_is_hidden_needlessly(spark, seed):
    draw = random.Random(seed)
    sizes = {(d, *who): draw.choice([0, 1, 1, 2, 2, 3, 5]) for d in (1, 2, 3)[: 1 + seed % 3 or 1] for who in [("a", "f"), ("a", "m"), ("b", "x")]}
    people = [key for key, n in sizes.items() for _ in range(n)]
    df = spark.createDataFrame(people, SCHEMA)
    true = {tuple(row)[:4]: row.employee_count for row in disclosure.headcount_cube(df).collect()}
    found = {tuple(row)[:4]: row.employee_count for row in disclosure.protected_headcounts(df).collect()}
    assert found.keys() == true.keys()
    shown = {key for key, n in found.items() if n is not None}
    assert all(found[key] == true[key] >= 3 for key in shown)
    assert _safe(true, shown)
    assert not any(_safe(true, shown | {key}) for key, n in true.items() if n >= 3 and key not in shown)


def test_missing_values_are_groups_of_their_own(spark):
    rows = [(None, None, "f")] * 4 + [(None, "a", None)] * 3 + [(1, None, "f")] * 5 + [(1, "a", None)] * 6
    found = {tuple(row) for row in disclosure.protected_headcounts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        ("group", None, None, "f", 4), ("group", None, "a", None, 3), ("group", 1, None, "f", 5), ("group", 1, "a", None, 6),
        ("department", None, None, None, 7), ("department", 1, None, None, 11),
        ("demographic", None, None, "f", 9), ("demographic", None, "a", None, 9), ("all", None, None, None, 18),
    }


def test_no_people_give_no_rows(spark):
    assert disclosure.protected_headcounts(spark.createDataFrame([], SCHEMA)).count() == 0
