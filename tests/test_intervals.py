"""The pair-free overlap search against a direct comparison of every pair."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from hrlens.operators.intervals import longest_runs, smallest_overlapping


def _brute_force(rows):
    found = {}
    for rid, group, start, end in rows:
        partners = [
            oid for oid, og, os, oe in rows
            if og == group and oid != rid
            and (oe is None or start < oe) and (end is None or os < end)
        ]
        if partners:
            key = (rid, group)
            found[key] = min(min(partners), found.get(key, min(partners)))
    return found


def test_matches_pairwise_comparison(spark):
    rng = random.Random(11)
    day0 = dt.date(2015, 1, 1)
    rows = []
    for i in range(400):
        group = rng.choice([1, 2, 3, 3, 3])
        start = day0 + dt.timedelta(days=rng.randrange(0, 3000))
        shape = rng.random()
        if shape < 0.15:
            end = None
        elif shape < 0.25:
            end = start
        elif shape < 0.32:
            end = start - dt.timedelta(days=rng.randrange(1, 200))
        else:
            end = start + dt.timedelta(days=rng.randrange(1, 400))
        rid = i if rng.random() > 0.05 else max(0, i - 1)
        rows.append((rid, group, start, end))
    rows.append((1000, 4, dt.date(1, 1, 1), dt.date(9999, 12, 31)))
    rows.append((1001, 4, dt.date(9999, 12, 30), None))
    df = spark.createDataFrame(rows, "rid bigint, grp bigint, s date, e date")
    expected = _brute_force(rows)
    found = smallest_overlapping(df, "grp", "rid", "s", "e").collect()
    assert {(r.rid, r.grp): r.other_id for r in found} == expected


def test_small_groups_need_no_blocks(spark, capsys):
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(days=n)
    rows = [(i, i // 100, day(i % 7), day(i % 5)) for i in range(200)]  # some end before they start
    search = lambda rows: smallest_overlapping(spark.createDataFrame(rows, "rid bigint, grp bigint, s date, e date"), "grp", "rid", "s", "e")
    found = search(rows)
    found.explain()
    assert "explode" not in capsys.readouterr().out
    assert {(r.rid, r.grp): r.other_id for r in found.collect()} == _brute_force(rows)
    rows.append((200, 1, day(3), None))  # now one group is large
    found = search(rows)
    found.explain()
    assert "explode" in capsys.readouterr().out
    assert {(r.rid, r.grp): r.other_id for r in found.collect()} == _brute_force(rows)


def test_longest_runs_match_a_walk_over_the_days(spark):
    draw, day0 = random.Random(5), dt.date(2020, 1, 1)
    day = lambda n: day0 + dt.timedelta(days=n)
    rows = [(g, i, day(40 * i), day(40 * i + draw.choice([30, 40]))) for g in (1, 2) for i in range(9)]  # no overlaps
    rows += [(g, i, day(n := draw.randrange(800)), day(n + draw.randrange(-20, 300))) for g in (3, None) for i in range(30)]
    rows += [(1, 50, day(900), None), (3, 51, day(850), dt.date(9999, 12, 31))]
    expected = {}
    for group in (1, 2, 3, None):
        before, own = None, [r for r in rows if r[0] == group]
        for n in range(1200):
            now = max((i for _, i, start, end in own if start <= day(n) and (end is None or day(n) < end)), default=None)
            if now != before and before is not None:
                expected[group, first] = (day(n), before)
            if now != before:
                before, first = now, day(n)
        if before is not None:
            expected[group, first] = (None, before)
    df = spark.createDataFrame(rows, "grp bigint, v bigint, s date, e date")
    found = longest_runs(df, "grp", "s", "e", F.col("v")).collect()
    assert {(r._group.grp, r.day): (r.until, r.value) for r in found} == expected
    assert len(found) == len(expected)


def test_overlapping_intervals_are_not_broadcast(spark, capsys):
    df = spark.createDataFrame([(i, i % 3, dt.date(2020, 1, 1 + i), None) for i in range(9)], "rid bigint, grp bigint, s date, e date")
    smallest_overlapping(df, "grp", "rid", "s", "e").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_runs_are_not_broadcast(spark, capsys):
    df = spark.createDataFrame([(i, i % 3, dt.date(2020, 1, 1 + i), None) for i in range(9)], "v bigint, grp bigint, s date, e date")
    longest_runs(df, "grp", "s", "e", F.col("v")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
