"""Tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hrlens.sources.tables import new_work_folder


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write the rows to shared storage and read them back: later steps neither compute them
    again nor depend on the executors that did."""
    path = new_work_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
