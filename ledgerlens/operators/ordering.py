"""Row numbering within groups that does not gather a group into one task.

A plain `row_number()` over `Window.partitionBy(group)` sends every row of
a group to one task, which fails when one upload holds a large share of
all rows. Here each group is cut into chunks by ranges of its leading
(numeric) order column; each chunk numbers its own rows in a window of
bounded size, and a small table of per-(group, chunk) counts gives every
chunk its starting offset. Chunks are a pure function of the data, so a
recomputed task (after a lost executor) gets the same numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_index(
    df: DataFrame,
    group: str,
    order: list[str],
    name: str = "row_index",
    chunk_size: int = 65536,
) -> DataFrame:
    """Add `name`: the 0-based position of each row within its group in `order`.

    The first order column must be numeric; rows whose values lie in the
    same block of `chunk_size` are numbered together. Rows that tie on
    every order column get consecutive positions in an unspecified order
    among themselves.
    """
    chunk = F.floor(F.col(order[0]) / F.lit(chunk_size))
    chunked = df.withColumn("_chunk", chunk)
    local_w = Window.partitionBy(group, "_chunk").orderBy(*order)
    local = chunked.withColumn("_local", F.row_number().over(local_w) - 1)
    counts = chunked.groupBy(group, "_chunk").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(group).orderBy(F.col("_chunk").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_chunk", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    offsets = offsets.withColumnRenamed(group, "_g").withColumnRenamed("_chunk", "_c")
    # Null-safe keys: a null group or leading order value is a chunk too.
    cond = F.col(group).eqNullSafe(F.col("_g")) & F.col("_chunk").eqNullSafe(F.col("_c"))
    out = local.join(offsets, cond).drop("_g", "_c")
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint")).drop("_chunk", "_local", "_off")
