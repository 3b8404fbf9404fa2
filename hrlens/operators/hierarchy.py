"""The manager hierarchy: depth, heads, loops and totals of reporting lines, and full chains.

The walk from an employee follows manager_id to that manager's row, then on
upwards. It stops at a NULL manager_id, at an id with no employee row, or just
before revisiting someone, so it always ends, even on a loop of manager links.

Only the full chain of managers needs the walk itself. There all walks advance together, one level
per step, and each level is checkpointed to the shared checkpoint folder. Everything else
comes from `operators.lines`, whose steps double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType

from hrlens.functions.numeric import pct
from hrlens.operators.lines import line_ends, loops, totals_behind
from hrlens.sources.tables import ensure_checkpoint_dir

def manager_links(employees: DataFrame) -> DataFrame:
    """One row per employee id: its manager when that manager has an employee row, else NULL.

    An id listed more than once takes its smallest manager_id, so every walk is
    a single path.
    """
    people = employees.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.min("manager_id").alias("manager_id")
    )
    known = people.select(F.col("employee_id").alias("manager_id")).withColumn("_known", F.lit(True))
    return people.join(known.hint("merge"), "manager_id", "left").select(
        "employee_id", F.when(F.col("_known"), F.col("manager_id")).alias("next_id")
    )


def upward_walks(employees: DataFrame) -> DataFrame:
    """Each employee's walk: columns employee_id and chain, the ids reached after them, nearest first."""
    spark = employees.sparkSession
    ensure_checkpoint_dir(spark)
    links = manager_links(employees).checkpoint()
    step = links.select(F.col("employee_id").alias("_at"), F.col("next_id").alias("_next"))
    frontier = links.select(
        "employee_id",
        F.col("next_id").alias("next_id"),
        F.array().cast(ArrayType(LongType())).alias("chain"),
    )
    finished: list[DataFrame] = []
    limit = links.count() + 1
    for _ in range(limit):
        nxt = F.col("next_id")
        ends = nxt.isNull() | (nxt == F.col("employee_id")) | F.array_contains(F.col("chain"), nxt)
        finished.append(frontier.where(ends).select("employee_id", "chain"))
        moving = frontier.where(~ends)
        frontier = (
            moving.join(step, moving["next_id"] == step["_at"])
            .select("employee_id", F.col("_next").alias("next_id"), F.concat("chain", F.array("next_id")).alias("chain"))
            .checkpoint()
        )
        if frontier.isEmpty():
            break
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result


def management_chain(employees: DataFrame) -> DataFrame:
    """The managers above each employee, nearest first, stopping before any repeat."""
    return upward_walks(employees).select(
        "employee_id", "chain", F.size("chain").cast(IntegerType()).alias("chain_length")
    )


def _links(employees: DataFrame) -> DataFrame:
    return manager_links(employees).select(F.col("employee_id").alias("id"), F.col("next_id").alias("next"))


def org_depth(employees: DataFrame) -> DataFrame:
    """Hops from each employee to the top of their reporting line, and who heads it.

    NULL for employees on or below a loop of manager links.
    """
    return line_ends(_links(employees)).select(
        F.col("id").alias("employee_id"), F.col("steps").cast(IntegerType()).alias("depth"), F.col("end").alias("root_id")
    )


def _loops(links: DataFrame) -> DataFrame:
    endless = line_ends(links).where("end IS NULL").select("id")
    return loops(links.join(endless.hint("merge"), "id"))


def manager_cycles(employees: DataFrame) -> DataFrame:
    """Employees on a loop of manager links, with the loop's length and smallest id."""
    return _loops(_links(employees)).select(
        F.col("id").alias("employee_id"), F.col("length").alias("cycle_length"), F.col("loop").alias("cycle_id")
    )


def org_rollup_attrition(employees: DataFrame) -> DataFrame:
    """Headcount and attrition of everyone below each manager, at every level.

    Each person's numbers are handed up the line in steps that double. Everyone on a loop has
    the others on it below them, and all who report to those.
    """
    status = employees.where(F.col("employee_id").isNotNull()).groupBy(F.col("employee_id").alias("id")).agg(
        F.bool_or(F.col("termination_date").isNull()).cast(LongType()).alias("active")
    )
    links = _links(employees).checkpoint()
    on_loop = _loops(links).select("id", "loop").checkpoint()
    trees = links.join(on_loop, "id", "left").join(status, "id").select(
        "id", F.when(F.col("loop").isNull(), F.col("next")).alias("next"), F.lit(1).cast(LongType()).alias("people"), "active"
    )
    totals = totals_behind(trees, ["people", "active"]).join(on_loop, "id", "left")
    rounds = totals.where("loop IS NOT NULL").groupBy("loop").agg(F.sum("people").alias("_people"), F.sum("active").alias("_active"))
    below = (
        totals.join(rounds, "loop", "left")
        .join(status.withColumnRenamed("active", "_self"), "id")
        .select(
            F.col("id").alias("employee_id"),
            (F.coalesce("_people", "people") - 1).alias("people_below"),
            (F.coalesce("_active", "active") - F.col("_self")).alias("active_below"),
        )
        .where("people_below > 0")
        .withColumn("leavers_below", F.col("people_below") - F.col("active_below"))
    )
    direct = (
        employees.where(F.col("manager_id").isNotNull() & (F.col("manager_id") != F.col("employee_id")))
        .groupBy(F.col("manager_id").alias("employee_id"))
        .agg(F.count(F.lit(1)).alias("direct_reports"))
    )
    return below.join(direct, "employee_id", "left").select(
        "employee_id",
        F.coalesce(F.col("direct_reports"), F.lit(0)).alias("direct_reports"),
        "people_below",
        "active_below",
        "leavers_below",
        pct(F.col("leavers_below"), F.col("people_below")).alias("attrition_pct"),
    )
