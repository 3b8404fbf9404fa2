"""Live headcount per department from the change feed.

Spark's state store holds, for each employee with events, the winning transfer, the winning exit or
rehire, and where the employee was stored before. Only employees with new events are changed there.
Whoever now counts elsewhere is taken out of the old group of the stored counts and put into the new
one. Late, repeated and reordered events lead to the same counts, because the winner of an
employee's events doesn't depend on their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hrlens.functions.numeric import pct
from hrlens.operators.changes import attribute_events, normalize_type
from hrlens.schemas import EMPLOYEE_CHANGES
from hrlens.streaming.feeds import snapshot_path

COUNTS = ["total_employees", "leavers"]


def _winner(attribute: str, value: str) -> Column:
    """An employee's latest event for one attribute, with the value it sets; NULL if there is none."""
    return F.max(F.when(F.col("attribute") == attribute, F.struct("changed_at", "change_id", F.col(value).alias("value"))))


def _moves(people: DataFrame) -> DataFrame:
    """What employees who now count elsewhere take from and add to the counts of departments."""
    now = F.struct(
        F.when(F.col("moved").isNotNull(), F.col("moved.value")).otherwise(F.col("stored.department_id")).alias("department_id"),
        F.when(F.col("ended").isNotNull(), F.col("ended.value")).otherwise(F.col("stored.gone")).alias("gone"),
    )
    counted = lambda place, sign: F.struct(
        place["department_id"].alias("department_id"), F.lit(sign).alias("total_employees"), (place["gone"].cast("int") * sign).alias("leavers")
    )
    changed = people.select("stored", now.alias("now")).where(~F.col("now").eqNullSafe(F.col("stored")))
    return changed.select(F.inline(F.array(counted(F.col("stored"), -1), counted(F.col("now"), 1))))


def department_headcount(
    employees: DataFrame, changes_folder: str, checkpoint: str, counts_table: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the counts of people and leavers per department current while events arrive.

    `counts_table` gets a snapshot for each micro-batch; the one before the first holds the stored
    employees, and all later ones build on it. A batch that is cut off runs again with the same id
    and replaces its snapshot.
    """
    spark = employees.sparkSession
    gone = F.col("termination_date").isNotNull()
    stored = employees.groupBy("department_id").agg(F.count(F.lit(1)).alias("total_employees"), F.count(F.when(gone, 1)).alias("leavers"))
    stored.write.mode("ignore").parquet(snapshot_path(counts_table, -1))  # a restart keeps the first one

    reader = spark.readStream.schema(EMPLOYEE_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = attribute_events(reader.parquet(changes_folder).withColumn("change_type", normalize_type(F.col("change_type"))))
    events = events.where(F.col("attribute").isin("department", "termination")).select(
        "employee_id", "attribute", "changed_at", "change_id",
        F.col("value.department_id").alias("department_id"), F.col("value.termination_date").isNotNull().alias("gone"),
    )
    people = employees.select("employee_id", F.struct("department_id", gone.alias("gone")).alias("stored"))
    arrived = events.join(people, "employee_id").withColumn("batch_time", F.current_timestamp())
    changed = arrived.groupBy("employee_id").agg(
        F.min_by("stored", "batch_time").alias("stored"),  # as it was when the first event came
        _winner("department", "department_id").alias("moved"),
        _winner("termination", "gone").alias("ended"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        before = spark.read.schema(stored.schema).parquet(snapshot_path(counts_table, -1))
        now = before.unionByName(_moves(batch)).groupBy("department_id").agg(*[F.sum(c).alias(c) for c in COUNTS])
        now.write.mode("overwrite").parquet(snapshot_path(counts_table, batch_id))

    writer = changed.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def headcount_report(counts: DataFrame) -> DataFrame:
    """One row per department that has people."""
    return counts.where("total_employees > 0").select(
        "department_id", "total_employees", (F.col("total_employees") - F.col("leavers")).alias("headcount"), "leavers",
        pct(F.col("leavers"), F.col("total_employees")).alias("attrition_rate"),
    )
