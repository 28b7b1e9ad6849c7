"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Edges that one task may well take. Small graphs take few tasks: each shuffle leaves files for every task that writes.
EDGES_A_TASK = 500_000


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """`node` and `component` (the smallest node reachable from it) for every node of an edge.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest one, then its smaller neighbours. The number of
    steps grows with the logarithm of the graph. A hub's edges are combined by
    a partial minimum and a join that can be split, never gathered.

    Null ends and loops are ignored; an empty graph has no rows.
    """
    x, y = F.col(a), F.col(b)
    edges = edges.where(x != y).select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v")).distinct().checkpoint()
    before, cores = None, edges.sparkSession.sparkContext.defaultParallelism
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", F.col("v").alias("w")).distinct()
            )
        before, tasks = state, max(cores, state[0] // EDGES_A_TASK)
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select("v", "u"))
        edges = _to_smallest(both, F.col("v") > F.col("u"), False, tasks)
        edges = _to_smallest(edges, F.lit(True), True, tasks).checkpoint()


def _to_smallest(edges: DataFrame, handed: Column, keep: bool, tasks: int) -> DataFrame:
    """Edges from each handed neighbour v of u, and with `keep` from u itself, to the smallest of u and its neighbours."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = edges.where(handed).join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    if keep:
        moved = moved.union(least.where(F.col("u") != F.col("m")).select("u", F.col("m").alias("v")))
    return moved.coalesce(tasks).distinct().coalesce(tasks)
