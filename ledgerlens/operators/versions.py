"""Keep the latest version of every line while corrected and repeated ones arrive.

A line's state holds its latest version, its earliest value and the instants of
all its versions. States are combined by largest, smallest and set union, so
neither the order of arrivals nor their repetition changes the result.

The stored table is dealt into buckets by the hash of the lines' upload. A merge
reads and writes only the buckets that its arrivals touch, into new folders, and
then adds one small file that says which folder holds each of these buckets. Until
that file is there, readers see the table as it was; a merge that fails or is
repeated does no harm. Earlier folders stay for readers that still use them.
One merge at a time may run on a table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Buckets of the stored table, and tasks that share the lines of one bucket in a merge.
BUCKETS, PARTS = 64, 4


def _state(arrivals: DataFrame, key: list[str], version: str, first: str) -> DataFrame:
    """Each arrived row as the state of a line with one version."""
    rest = [c for c in arrivals.columns if c not in (*key, version)]
    return arrivals.select(
        *key,
        F.struct(version, *rest).alias("latest"),
        F.struct(F.col(version).alias("version"), F.col(first).alias("value")).alias("first"),
        F.array(version).alias("versions"),
    )


def _combine(states: DataFrame, key: list[str]) -> DataFrame:
    # Structs compare by their first field, the version; the others decide between unequal copies of one version.
    return states.groupBy(*key).agg(
        F.max("latest").alias("latest"),
        F.min("first").alias("first"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("versions")))).alias("versions"),
    )


def _lines(states: DataFrame, columns: list[str], key: list[str], first: str) -> DataFrame:
    values = [F.col(c) if c in key else F.col(f"latest.`{c}`").alias(c) for c in columns]
    return states.select(*values, F.size("versions").cast("bigint").alias("version_count"), F.col("first.value").alias(f"first_{first}"))


def latest_lines(arrivals: DataFrame, key: list[str], version: str, first: str) -> DataFrame:
    """The latest version of every line in one table of arrivals, with `version_count` and `first_<first>`."""
    return _lines(_combine(_state(arrivals, key, version, first), key), arrivals.columns, key, first)


def _bucket(key: list[str]) -> Column:
    return F.pmod(F.xxhash64(key[0]), F.lit(BUCKETS)).cast("int")


def _folders(spark: SparkSession, table: str) -> tuple[int, dict[int, str]]:
    """The number of the last merge and the folder that now holds each bucket."""
    try:
        merges = spark.read.schema("merge bigint, bucket int, folder string").parquet(f"{table}/merges")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    newest = merges.groupBy("bucket").agg(F.max("merge").alias("merge"), F.max_by("folder", "merge").alias("folder")).collect()
    return max((row.merge for row in newest), default=0), {row.bucket: row.folder for row in newest}


def merge_arrivals(table: str, arrivals: DataFrame, key: list[str], version: str, first: str) -> DataFrame:
    """Merge rows into the stored table and return its lines as :func:`latest_lines` would give them for all rows so far.

    `key` names a line, the first of its columns the upload; `version` tells its
    versions apart. Neither may be null. All merges into a table take the same columns.
    """
    spark = arrivals.sparkSession
    states = _state(arrivals, key, version, first).withColumn("bucket", _bucket(key))
    number, folders = _folders(spark, table)
    touched = [row.bucket for row in states.select("bucket").distinct().collect()]
    before = [folders[bucket] for bucket in touched if bucket in folders]
    if before:
        states = states.unionByName(spark.read.parquet(*before).withColumn("bucket", _bucket(key)))
    if touched:
        new = f"{table}/lines/{uuid.uuid4().hex}"
        # The rows move once, to the task that combines and writes their line: few files for each bucket,
        # but several tasks for one that holds a large upload.
        dealt = states.withColumn("part", F.pmod(F.xxhash64(*key), F.lit(PARTS))).repartition("bucket", "part")
        _combine(dealt, ["bucket", "part", *key]).drop("part").write.partitionBy("bucket").parquet(new)
        written = {bucket: f"{new}/bucket={bucket}" for bucket in touched}
        rows = [(number + 1, bucket, folder) for bucket, folder in written.items()]
        spark.createDataFrame(rows, "merge bigint, bucket int, folder string").coalesce(1).write.mode("append").parquet(f"{table}/merges")
        folders |= written
    stored = spark.read.parquet(*folders.values()) if folders else _combine(states, key)
    return _lines(stored, arrivals.columns, key, first)
