"""CSV files for spreadsheet users that load back without loss.

Every file starts with the column names. NULL is an empty field and empty text a quoted empty one. Line
breaks inside texts stay as they are, so a file is read by one task; files are therefore
limited to as many rows as a spreadsheet can show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ROWS_A_FILE = 1_000_000
FORMAT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: What the reader takes an unquoted empty field for, so that it isn't the quoted one.
NO_VALUE = "\x00no value\x00"


def write_csv(frame: DataFrame, path: str) -> None:
    frame.write.options(**FORMAT, nullValue="", emptyValue='""', maxRecordsPerFile=ROWS_A_FILE).csv(path)


def read_csv(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """The rows of files that `write_csv` wrote. A field that doesn't fit its type is an error."""
    return spark.read.options(**FORMAT, nullValue=NO_VALUE, emptyValue="", multiLine="true", mode="FAILFAST").schema(schema).csv(path)
