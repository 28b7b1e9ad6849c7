"""CSV and JSON Lines exports that read back to the same rows.

Writers use Spark's data sources; options are chosen so that text keeps
its outer white space, quotes are doubled, an empty string differs from a
null, and timestamps keep microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# A field without quotes is null and `""` is an empty string. Spark turns both into null if `nullValue` is
# empty, so reading names a character for private use instead, which no exported text holds.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\ue000", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}

#: Rows of one CSV file. Fields may hold line breaks, so each file is read back whole by one task.
CSV_FILE_ROWS = 200_000

JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "timestampNTZFormat": TIMESTAMP_FORMAT, "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """A folder of CSV files with a header line and no index column."""
    df.write.mode(mode).options(**CSV_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """A folder of JSON Lines files, one object per row; nulls are left out."""
    df.write.mode(mode).options(**JSON_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**JSON_OPTIONS, mode="FAILFAST").schema(schema).json(path)
