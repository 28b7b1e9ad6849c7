"""Exact, linearly interpolated quantiles of a whole column, by selection.

Spark's exact `percentile` keeps a value -> count map of the whole column in
the task that finishes the aggregate, so its memory grows with the number
of distinct values. Here each needed order statistic is found by narrowing
a bracket: `percentile_approx` (rank error at most m / accuracy) gives
bounds that surely enclose the wanted rank, distributed counts locate the
rank inside them, and the loop repeats on the bracket until it holds at
most `max_bracket` values, which are then sorted by Spark and read. Every
pass is a distributed aggregation; only bounded numbers reach the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _values(df: DataFrame, column: Column | str) -> DataFrame:
    x = (F.col(column) if isinstance(column, str) else column).cast("double")
    return df.select(x.alias("x")).filter(F.col("x").isNotNull() & ~F.isnan("x"))


def order_statistics(
    values: DataFrame,
    ranks: list[int],
    n: int,
    accuracy: int = 10000,
    max_bracket: int = 4096,
    first_bounds: dict[int, tuple[float, float]] | None = None,
) -> dict[int, float]:
    """The k-th smallest (0-based) value of column `x` for every k in `ranks`.

    Each pass counts the values below, at, between and above two bounds near
    the rank. If the rank falls on a bound, however often it repeats, that is
    the answer; otherwise the search goes on strictly between two bounds, so
    every pass removes at least one value from it.

    `first_bounds` may give approximate bounds per rank already computed
    (with the count) in one pass, saving the first bracketing pass.
    """
    out: dict[int, float] = {}
    # Per wanted rank: (low, high, values up to low, values inside), low and high exclusive, None if unbounded.
    state = {k: (None, None, 0, n) for k in sorted(set(ranks))}
    x = F.col("x")

    def inside(low, high):
        above = F.lit(True) if low is None else x > F.lit(low)
        return above if high is None else above & (x < F.lit(high))

    pending = dict(first_bounds or {})
    while state:
        for k in [k for k, s in state.items() if s[3] <= max_bracket]:
            low, high, below, _ = state.pop(k)
            out[k] = sorted(r[0] for r in values.filter(inside(low, high)).collect())[k - below]
        if not state:
            break
        keys = list(state)
        if not all(k in pending for k in keys):
            near = []
            for k in keys:
                low, high, below, size = state[k]
                slack = 2.0 * size / accuracy + 1
                around = [max(0.0, (k - below - slack) / size), min(1.0, (k - below + slack) / size)]
                near.append(F.percentile_approx(F.when(inside(low, high), x), around, accuracy))
            pending = dict(zip(keys, values.agg(*near).first(), strict=True))
        counts = []
        for k in keys:
            own, (a, b) = inside(*state[k][:2]), pending[k]
            counts += [F.count_if(own & c) for c in (x < F.lit(a), x == F.lit(a), (x > F.lit(a)) & (x < F.lit(b)), (x == F.lit(b)) & F.lit(b > a))]
        got = list(values.agg(*counts).first())
        for i, k in enumerate(keys):
            (low, high, below, size), (a, b) = state[k], pending.pop(k)
            less, at_a, between, at_b = got[4 * i : 4 * i + 4]
            rank = k - below
            if rank < less:
                state[k] = (low, a, below, less)
            elif rank < less + at_a:
                out[k] = a
            elif rank < less + at_a + between:
                state[k] = (a, b, below + less + at_a, between)
            elif rank < less + at_a + between + at_b:
                out[k] = b
            else:
                passed = less + at_a + between + at_b
                state[k] = (b, high, below + passed, size - passed)
            if k in out:
                del state[k]
    return out


def exact_quantiles(df: DataFrame, column: Column | str, probs: list[float], accuracy: int = 10000) -> list[float | None]:
    """Linearly interpolated quantiles (like pandas and `percentile`) of the non-null values.

    The narrow value column is cached for the few selection passes (a lost
    cache block is recomputed from its lineage). The first pass computes the
    count together with approximate bounds around every wanted quantile.
    """
    from pyspark import StorageLevel

    values = _values(df, column).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        eps = 2.0 / accuracy
        fractions = []
        for p in probs:
            fractions += [max(0.0, p - eps), min(1.0, p + eps)]
        first = values.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("x", fractions, accuracy).alias("b")).first()
        n = first["n"]
        if n == 0:
            return [None for _ in probs]
        ranks = []
        first_bounds = {}
        for j, p in enumerate(probs):
            pos = p * (n - 1)
            bound = (first["b"][2 * j], first["b"][2 * j + 1])
            for k in (math.floor(pos), math.ceil(pos)):
                ranks.append(k)
                # Widen to the neighbouring bounds when a rank sits at a bracket edge.
                first_bounds[k] = (min(bound[0], first_bounds.get(k, bound)[0]), max(bound[1], first_bounds.get(k, bound)[1]))
        stats = order_statistics(values, ranks, n, accuracy, first_bounds=first_bounds)
    finally:
        values.unpersist()
    out = []
    for p in probs:
        pos = p * (n - 1)
        lo, hi = stats[math.floor(pos)], stats[math.ceil(pos)]
        out.append(lo + (pos - math.floor(pos)) * (hi - lo))
    return out


def _join_groups(df: DataFrame, groups: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Add the columns of `groups` by equal keys, null keys too."""
    other = groups.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    same = [df[f"`{k}`"].eqNullSafe(other[f"`_of_{k}`"]) for k in keys]
    return df.join(other, same, how).drop(*[f"_of_{k}" for k in keys])


def with_medians(groups: DataFrame, df: DataFrame, keys: list[str], medians: dict[str, Column | str]) -> DataFrame:
    """`groups`, one row for each of `df`'s groups, with the median of each named value added."""
    for name, value in medians.items():
        groups = _join_groups(groups, group_medians(df, keys, value, name), keys, "left")
    return groups


def group_medians(df: DataFrame, keys: list[str], value: Column | str, name: str, accuracy: int = 10000) -> DataFrame:
    """`keys` and the exact median (`name`) of each group's non-null values, interpolated as by `median`."""
    return group_quantiles(df, keys, value, {name: 0.5}, accuracy)


def group_quantiles(df: DataFrame, keys: list[str], value: Column | str, probs: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """`keys` and exact quantiles of each group's non-null values, interpolated as by `percentile`.

    `probs` names the columns and says which quantile each holds. `percentile`
    keeps all distinct values of a group in one task, so only groups of a few
    thousand values use it, and each hands on one row instead of one for each value.
    For the others bounded sketches first give two values close around each
    quantile. Values between these pairs are
    only counted and those above all of them dropped, so about a thousandth of a
    group's distinct values come together for each quantile; they are read in
    order and never held at once. Reads `df` twice. Null keys form a group;
    groups without values have no row.
    """
    values = df.select(*[F.col(f"`{k}`") for k in keys], (F.col(value) if isinstance(value, str) else value).cast("double").alias("_x")).where("_x is not null")
    slack = 5.0 / accuracy
    around = [min(1.0, max(0.0, p + d)) for p in probs.values() for d in (-slack, slack)]
    near = values.groupBy(*keys).agg(F.count("*").alias("_n"), F.percentile_approx("_x", around, accuracy).alias("_near"))
    x, pairs = F.col("_x"), [(F.col("_near")[2 * i], F.col("_near")[2 * i + 1]) for i in range(len(probs))]
    # In small groups these few ten-thousandths are less than one value, so sketches would leave out nothing.
    small = F.col("_n") <= accuracy // 4
    close = reduce(Column.__or__, [x.between(low, high) for low, high in pairs], small)
    exact = F.percentile(F.when(small, x), F.array(*[F.lit(float(p)) for p in probs.values()]))
    # A value outside all pairs stands right after the last pair below it, which keeps the order.
    passed = F.array_max(F.array(*[F.when(high < x, high) for _, high in pairs]))
    counted = (
        _join_groups(values, near, keys, "inner")
        .where(small | (x <= F.array_max("_near")))
        .groupBy(*keys, "_n", F.when(~small, F.when(close, x).otherwise(passed)).alias("_x"), (~close).alias("_passed"))
        .agg(F.count("*").alias("_count"), exact.alias("_exact"))
    )
    order = Window.partitionBy(*keys).orderBy(x.asc_nulls_first(), "_passed").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("_upto", F.sum("_count").over(order))

    def quantile(i: int, p: float) -> Column:
        place = F.lit(p) * (F.col("_n") - 1)
        lower, upper = (F.min(F.when(~F.col("_passed") & (F.col("_upto") > rank), x)) for rank in (F.floor(place), F.ceil(place)))
        part = place - F.floor(place)
        between = F.when(part == 0, lower).otherwise((1 - part) * lower + part * upper)
        return F.when(small, F.first("_exact")[i]).otherwise(between)

    return ranked.groupBy(*keys, "_n").agg(*[quantile(i, p).alias(name) for i, (name, p) in enumerate(probs.items())]).drop("_n")
