"""Table scans and table writes.

Tables are Parquet files named after the table inside one folder, read with
their declared schema so that Spark prunes columns and pushes filters into the
scan.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlens.schemas import SCHEMAS, TYPED_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one HR table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class HRTables:
    """The HR tables of one folder, each read lazily on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir (a folder every executor can reach) "
            "before running jobs that checkpoint or keep state"
        )
    return configured.rstrip("/")


def new_work_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/hrlens/{kind}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point DataFrame.checkpoint at the configured checkpoint root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def use_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the namespace if it is absent and make it current.

    `location` places a new namespace's tables in a folder every executor can
    reach; an existing namespace keeps its own.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")
    spark.catalog.setCurrentDatabase(name)


def save_tables(
    spark: SparkSession, frames: dict[str, DataFrame], database: str, location: str | None = None
) -> DataFrame:
    """Store the five typed tables under a namespace, replacing earlier copies.

    Each frame is cast to its declared schema before writing, values unchanged.
    Returns one row per table with the rows now stored, counted from the
    written tables.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    counts = []
    for name, schema in TYPED_TABLES.items():
        frame = frames[name].select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
        target = f"`{database}`.`{name}`"
        frame.write.mode("overwrite").format("parquet").saveAsTable(target)
        counts.append(
            spark.table(target).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, counts)


def write_snapshot(frame: DataFrame, path: str) -> DataFrame:
    """Write a frame to a new folder and return it read back, which also cuts its lineage."""
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def publish(spark: SparkSession, paths: dict[str, str], database: str, location: str | None = None) -> None:
    """Let each table of a namespace show the Parquet files at its path, and make the namespace current.

    The files are complete before this, so readers see a table's old rows or its new ones, never a
    mixture, and queries that already run keep the files they started with.
    """
    use_database(spark, database, location)
    for name, path in paths.items():
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
        else:
            spark.catalog.createTable(name, path, "parquet")
