"""Headcounts with totals that can be published without giving away how large a small group is.

Hiding the small counts alone isn't enough: the others and the totals would still give them. The
counts of such a table are flows. People run from the top into their department, on into their
demographic group and back to the top, and what enters a place also leaves it. A hidden count
can have another value exactly if a circle of hidden counts passes through it, along which one
person more or less fits everywhere.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.sources.tables import new_work_folder, write_snapshot

SMALLEST_SHOWN = 3
DEMOGRAPHIC = ["ethnicity", "gender"]
KEYS = ["row_type", "department_id", *DEMOGRAPHIC]
TOP, BOTTOM = "top", "bottom"  # where departments get their people, and where demographic groups leave them


def headcount_cube(employees: DataFrame) -> DataFrame:
    """People per department and demographic group, per either of them, and in all."""
    columns = ["department_id", *DEMOGRAPHIC]
    by = [F.col(name) for name in columns]
    names = {0: "group", 3: "department", 4: "demographic", 7: "all"}  # a bit for each column summed over
    row_type = F.element_at(F.create_map(*(F.lit(x) for pair in names.items() for x in pair)), F.col("summed").cast("int"))
    counted = employees.groupingSets([by, by[:1], by[1:], []], *by).agg(F.grouping_id().alias("summed"), F.count(F.lit(1)).alias("employee_count"))
    return counted.select(row_type.alias("row_type"), *columns, "employee_count")


class HiddenCounts:
    """Hidden counts as steps between places: {name: (from, to, people)}. All have one person or more."""

    def __init__(self, counts: dict):
        self.counts, self.steps = counts, defaultdict(dict)
        for name in counts:
            self._hide(name)
        self.circles = {name: self._circle(name) for name, (_, _, n) in counts.items() if n < SMALLEST_SHOWN}

    def _hide(self, name) -> None:
        start, end, people = self.counts[name]
        self.steps[start][name] = end
        if people > 1:  # one person fewer is possible, too
            self.steps[end][name] = start

    def _circle(self, name) -> set | None:
        """Counts that can change together with this one, or None if it can only have its own value."""
        start, end, people = self.counts[name]
        for origin, target in [(end, start), (start, end)][:people]:
            came, places = {origin: None}, [origin]
            for place in places:
                for step, to in self.steps[place].items():
                    if step != name and to not in came:
                        came[to] = place, step
                        places.append(to)
                if target in came:
                    used = {name}
                    while came[target]:
                        target, step = came[target]
                        used.add(step)
                    return used
        return None

    def show(self, name) -> bool:
        """Show a count, unless a small one could then be worked out."""
        start, end, _ = self.counts[name]
        self.steps[start].pop(name), self.steps[end].pop(name, None)
        found = {}
        for small, circle in self.circles.items():
            if name in circle:
                found[small] = self._circle(small)
                if found[small] is None:
                    self._hide(name)
                    return False
        self.circles |= found
        return True


def protected_headcounts(employees: DataFrame) -> DataFrame:
    """The headcount cube with employee_count NULL where hidden: every count below three, and no
    more totals than needed so that none of those can be worked out. Other groups always stay.

    Spark decides about each department's total by itself. It can be shown if the department's
    small groups can change among themselves, which takes a group of two and another small one.
    What is left to decide is the grand total and one total for each demographic group. For that,
    departments with the same small groups are alike, and two of each kind stand for all, so what
    is collected depends on the kinds of departments, not on the number of people.
    """
    spark = employees.sparkSession
    cube = write_snapshot(headcount_cube(employees), new_work_folder(spark, "headcount-cube"))
    small = F.col("employee_count") < SMALLEST_SHOWN
    is_group = F.col("row_type") == "group"
    departments = (
        cube.where(F.col("row_type").isin("group", "department"))
        .groupBy("department_id")
        .agg(
            F.sort_array(F.collect_list(F.when(is_group & small, F.struct(*DEMOGRAPHIC, "employee_count")))).alias("small"),
            F.least(F.max(F.when(~is_group, F.col("employee_count"))), F.lit(SMALLEST_SHOWN)).alias("total"),
        )
        .where(F.size("small") > 0)
    )
    free = (F.col("total") == SMALLEST_SHOWN) & (F.size("small") > 1) & F.exists("small", lambda group: group["employee_count"] > 1)
    departments = departments.withColumn("free", free)
    kinds = departments.groupBy("small", "total", "free").agg(F.least(F.count(F.lit(1)), F.lit(2)).alias("times")).collect()

    counts = {}
    for i, kind in enumerate(kind for kind in kinds for _ in range(kind.times)):
        if not kind.free:
            counts["department", i] = TOP, i, kind.total
        for ethnicity, gender, people in kind.small:
            counts["group", i, ethnicity, gender] = i, (ethnicity, gender), people
    held = {(ethnicity, gender) for kind in kinds for ethnicity, gender, _ in kind.small}
    totals = cube.where(F.col("row_type").isin("demographic", "all")).orderBy(F.desc("employee_count"), *KEYS).collect() if held else []
    for row in totals:
        if row.row_type == "all":
            counts["all", None, None] = BOTTOM, TOP, row.employee_count
        elif (row.ethnicity, row.gender) in held:
            counts["demographic", row.ethnicity, row.gender] = (row.ethnicity, row.gender), BOTTOM, row.employee_count
    hidden = HiddenCounts(counts)
    large = [name for name, (_, _, people) in counts.items() if name[0] in ("all", "demographic") and people >= SMALLEST_SHOWN]
    kept_back = [(kind, None, ethnicity, gender) for kind, ethnicity, gender in large if not hidden.show((kind, ethnicity, gender))]

    schema = "row_type string, department_id bigint, ethnicity string, gender string"
    also = departments.where(~F.col("free")).select(F.lit("department").alias("row_type"), "department_id", *(F.lit(None).cast("string").alias(x) for x in DEMOGRAPHIC))
    also = also.union(spark.createDataFrame(kept_back, schema)).alias("also")
    same = [F.col(f"cube.{name}").eqNullSafe(F.col(f"also.{name}")) for name in KEYS]
    shown = F.when(~small & F.col("also.row_type").isNull(), F.col("employee_count"))
    return cube.alias("cube").join(also, same, "left").select(*(f"cube.{name}" for name in KEYS), shown.alias("employee_count"))
