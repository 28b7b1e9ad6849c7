"""Running totals of groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: list[str], order: str, value: str, chunk: Column, name: str) -> DataFrame:
    """Add `name`: the sum of `value` over a group's rows up to and including the row's own `order`.

    A plain window would bring a whole group into one task. Here `chunk`, which
    must rise with `order`, cuts each group into parts that are summed on their
    own; a part then starts from the total of the parts before it, which are few.
    Rows with equal `order` get the same total, which includes all of them. Null
    values add nothing; the group, `order` and `chunk` must not be null.
    """
    cut = rows.withColumn("_chunk", chunk)
    inside = F.sum(value).over(Window.partitionBy(*group, "_chunk").orderBy(order))
    totals = cut.groupBy(*group, "_chunk").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*group, "_chunk", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    summed = cut.withColumn("_inside", F.coalesce(inside, F.lit(0)))
    return summed.join(starts, [*group, "_chunk"]).select(*rows.columns, (F.col("_before") + F.col("_inside")).alias(name))
