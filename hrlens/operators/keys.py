"""Loading rows so that every declared reference holds.

A reference holds when it is NULL or names a stored row or an accepted incoming one. Only people can
refer to other people, so only a refusal of someone new has further effects: on those whose line of new
managers leads to them, and then on the rows of all of these. New people who name each other as
manager have nobody refused above them and are accepted together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.operators.lines import line_ends
from hrlens.schemas import FOREIGN_KEYS, PRIMARY_KEYS

INSERTED, UPDATED, UNCHANGED, REFUSED = "inserted", "updated", "unchanged", "refused"


def _ids(rows: DataFrame, table: str) -> DataFrame:
    key = PRIMARY_KEYS[table]
    return rows.where(F.col(key).isNotNull()).select(F.col(key).alias("id"))


def with_broken_key(rows: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Add broken_key: the alphabetically first reference of `table` that names none of the ids of its
    parent table, or NULL."""
    broken = [F.lit(None).cast("string")]
    for name, (child, column, parent, _) in sorted(FOREIGN_KEYS.items()):
        if child == table:
            found = f"_{name}"
            rows = rows.join(parents[parent].withColumnRenamed("id", found), F.col(column) == F.col(found), "left")
            broken.append(F.when(F.col(column).isNotNull() & F.col(found).isNull(), F.lit(name)))
    return rows.withColumn("broken_key", F.coalesce(*broken)).drop(*[f"_{name}" for name in FOREIGN_KEYS])


def acceptable_ids(current: dict[str, DataFrame], incoming: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The ids that references may name: those of stored rows, and those of the largest set of incoming
    rows whose own references all hold."""
    departments = _ids(current["departments"], "departments").union(_ids(incoming["departments"], "departments")).distinct()
    stored = _ids(current["employees"], "employees").distinct()
    new = incoming["employees"].join(stored, F.col("employee_id") == F.col("id"), "left_anti")
    every = stored.union(_ids(new, "employees"))
    judged = with_broken_key(new, "employees", {"departments": departments, "employees": every}).select(
        F.col("employee_id").alias("id"), "manager_id", "broken_key"
    )
    managers = judged.select(F.col("id").alias("next"))
    above = F.when(F.col("broken_key").isNull(), F.col("manager_id"))  # a line ends at whoever is refused
    links = judged.join(managers, above == F.col("next"), "left").select("id", "next")
    broken = judged.where("broken_key IS NOT NULL").select(F.col("id").alias("end"))
    refused = line_ends(links).join(broken, "end").select("id")
    return {"departments": departments, "employees": every.join(refused, "id", "left_anti")}


def with_outcome(rows: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Add outcome: whether a row is refused (it has a broken_key), new, changed or as stored."""
    names = current.columns
    stored = current.select(F.col(key).alias("_key"), F.struct(*names).alias("_stored"))
    return (
        rows.join(stored, F.col(key) == F.col("_key"), "left")
        .withColumn(
            "outcome",
            F.when(F.col("broken_key").isNotNull(), REFUSED)
            .when(F.col("_key").isNull(), INSERTED)
            .when(F.struct(*names).eqNullSafe(F.col("_stored")), UNCHANGED)
            .otherwise(UPDATED),
        )
        .drop("_key", "_stored")
    )
