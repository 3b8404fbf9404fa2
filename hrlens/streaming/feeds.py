"""Streaming jobs over the HR feeds.

Both jobs read a table folder as a file stream, keep their progress in a
checkpoint folder and publish their result as versioned Parquet snapshots:
`<table>/batch=<id>` is written whole by micro-batch `id`. A batch that is cut
off is rerun with the same id and the same input after a restart and simply
rewrites its snapshot, so a stop at any point loses nothing and applies nothing
twice. Readers take the snapshot of the highest batch id (`read_latest`).

Run them with `trigger(availableNow=True)` to drain what has arrived, or with
a processing-time trigger to keep them running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hrlens.operators.changes import ATTRIBUTE_COLUMNS, attribute_events, dedupe_change_feed, overlay, set_column
from hrlens.schemas import ATTRITION_DATA, EMPLOYEE_CHANGES
from hrlens.sources.tables import table_path


def snapshot_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch={batch_id}"


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The newest snapshot of a table that a streaming job publishes."""
    versions = spark.read.parquet(table)
    newest = versions.agg(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == newest).drop("batch")


def _read_snapshot(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """A batch's snapshot; None before the first batch. A missing one fails the batch: going on
    from nothing would lose all earlier events."""
    return spark.read.parquet(snapshot_path(table, batch_id)) if batch_id >= 0 else None


def table_pattern(folder: str, name: str) -> str:
    """A table's path as a pattern. File streams take no path of a single file, but they take a
    pattern, and it matches a table of one file as well as a folder of part files."""
    return f"{table_path(folder, name)[:-1]}[t]"


def _file_stream(reader, max_files_per_trigger: int | None):
    return reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def employee_changes_upsert(
    employees: DataFrame,
    changes_folder: str,
    checkpoint: str,
    state_table: str,
    employees_table: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upsert the change feed into the employees table, one micro-batch at a time.

    The state is the winning event per (employee, attribute), ordered by
    (changed_at, change_id). Each batch merges its events into the previous
    state with the same max_by rule, which is idempotent and order-free: a
    redelivered event changes nothing and a late event never beats a newer
    one. The employees table of the batch is the starting employees with the
    merged state laid over them.
    """
    spark = employees.sparkSession
    reader = _file_stream(spark.readStream.schema(EMPLOYEE_CHANGES), max_files_per_trigger)
    feed = reader.parquet(changes_folder)
    order_of_event = F.struct(F.col("event.changed_at"), F.col("event.change_id"))

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = attribute_events(dedupe_change_feed(batch)).select(
            "employee_id", "attribute", F.struct("changed_at", "change_id", "value").alias("event")
        )
        previous = _read_snapshot(spark, state_table, batch_id - 1)
        merged = fresh if previous is None else previous.unionByName(fresh)
        state = merged.groupBy("employee_id", "attribute").agg(F.max_by("event", order_of_event).alias("event"))
        state.write.mode("overwrite").parquet(snapshot_path(state_table, batch_id))
        written = spark.read.parquet(snapshot_path(state_table, batch_id))
        latest = written.groupBy("employee_id").agg(
            *[
                F.max(F.when(F.col("attribute") == a, F.col("event.value"))).alias(set_column(a))
                for a in ATTRIBUTE_COLUMNS
            ]
        )
        overlay(employees, latest).write.mode("overwrite").parquet(snapshot_path(employees_table, batch_id))

    writer = feed.writeStream.foreachBatch(upsert_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def exit_counts_by_month(
    spark: SparkSession,
    attrition_folder: str,
    checkpoint: str,
    counts_table: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Running exit records and leavers per (exit month, reason), from exit records as a stream.

    Two streaming aggregations, each over a streaming deduplication kept in
    checkpointed state: distinct attrition ids per group, and distinct
    non-NULL employee ids per group. Each writes its complete, small table of
    counts per batch; `read_exit_counts` joins the newest two. A record that
    arrives late for an old month updates that month's counts.
    """
    reader = _file_stream(spark.readStream.schema(ATTRITION_DATA), max_files_per_trigger)
    records = reader.parquet(attrition_folder).select(
        F.trunc("termination_date", "month").alias("exit_month"), "termination_reason", "attrition_id", "employee_id"
    )
    measures = {
        "exits": records.dropDuplicates(["exit_month", "termination_reason", "attrition_id"]),
        "employees": records.where(F.col("employee_id").isNotNull()).dropDuplicates(
            ["exit_month", "termination_reason", "employee_id"]
        ),
    }
    queries = []
    for measure, rows in measures.items():
        counts = rows.groupBy("exit_month", "termination_reason").agg(F.count(F.lit(1)).alias(measure))
        target = f"{counts_table.rstrip('/')}/{measure}"

        def publish(batch: DataFrame, batch_id: int, target: str = target) -> None:
            batch.write.mode("overwrite").parquet(snapshot_path(target, batch_id))

        writer = (
            counts.writeStream.outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{measure}")
            .trigger(**(trigger or {"availableNow": True}))
        )
        queries.append(writer.start())
    return queries


def read_exit_counts(spark: SparkSession, counts_table: str) -> DataFrame:
    """The newest exit counts: one row per (exit_month, termination_reason)."""
    exits = read_latest(spark, f"{counts_table.rstrip('/')}/exits")
    people = read_latest(spark, f"{counts_table.rstrip('/')}/employees").withColumnsRenamed(
        {"exit_month": "_m", "termination_reason": "_r"}
    )
    cond = exits["exit_month"].eqNullSafe(people["_m"]) & exits["termination_reason"].eqNullSafe(people["_r"])
    return exits.join(people, cond, "left").select(
        "exit_month",
        "termination_reason",
        F.col("exits").cast("bigint").alias("exits"),
        F.coalesce(F.col("employees"), F.lit(0)).cast("bigint").alias("employees"),
    )


def run_to_end(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for streaming queries started with an availableNow trigger."""
    for query in queries if isinstance(queries, list) else [queries]:
        _run(query)
