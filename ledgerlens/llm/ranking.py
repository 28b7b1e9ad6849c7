"""Number the rows of groups of any size, without gathering a group in one task.

Rows are stored with the task that wrote them and their place in it. A small
table of how many rows each task wrote for each group then tells every row how
many come before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import new_output_dir

#: `monotonically_increasing_id` counts within a task from the task's number times this.
_TASK = 1 << 33


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, written to the shared folder and read back."""
    folder = new_output_dir(rows.sparkSession, "rows")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def number_rows(rows: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """Add `place` (from 0, in `order` within its group) and `total` (rows of the group).

    Null is a group like others. Rows that tie in `order` take neighbouring
    places; name columns that tell them apart to fix which.
    """
    keys = [*[F.col(c).asc_nulls_first() for c in group], *order]
    # Dealing rows by ranges reads them twice, so they are stored before.
    return _numbered(stored(rows).repartitionByRange(*keys).sortWithinPartitions(*keys), group)


def number_as_stored(rows: DataFrame, group: list[str]) -> DataFrame:
    """`number_rows` in no particular order, which moves no row to another task."""
    return _numbered(rows.sortWithinPartitions(*group), group)


def _numbered(rows: DataFrame, group: list[str]) -> DataFrame:
    """Number rows whose groups stand together within each task."""
    kept = stored(rows.withColumn("_at", F.monotonically_increasing_id())).withColumn("_task", F.floor(F.col("_at") / _TASK))
    runs = kept.groupBy("_task", *group).agg(F.min("_at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(*(group or [F.lit(0)]))
    before = F.sum("n").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(
        F.col("_task").alias("task"),
        *[F.col(c).alias(f"run_{i}") for i, c in enumerate(group)],
        (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(whole).alias("total"),
    )
    # Stored, so that Spark knows its size when it chooses the join.
    runs = stored(runs)
    same = kept["_task"] == runs["task"]
    for i, c in enumerate(group):
        same &= kept[c].eqNullSafe(runs[f"run_{i}"])
    return kept.join(runs, same).select(*[kept[c] for c in rows.columns], (F.col("_at") + F.col("shift")).alias("place"), "total")
