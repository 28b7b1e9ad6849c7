"""Mix documents to target shares of several kinds of category at once.

Tokens are counted by cell (for example source, language and topic). Iterative
proportional fitting scales the cells to each set of targets in turn until all
hold; the weight of a cell against its tokens says how likely each of its
documents is taken. Only the table of cells is iterated, never the documents.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Fitting ends once no factor is further from 1 than this, or after so many passes.
TOLERANCE, PASSES = 1e-3, 30
#: The most cells that are broadcast to the documents and fitted in one partition; more are joined by a shuffle.
BROADCAST_CELLS = 500_000


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Cells (a column for each key of `targets`, `tokens`) with a `weight` whose sums reach the targets.

    Each set of targets has a category and its `target`, a share; shares are
    taken among the categories that the cells have. The weights sum to 1.
    Categories without a target and cells without tokens get no weight. Targets
    that cannot all be reached are warned of, with the largest factor still off.
    """
    cells = cells.where("tokens > 0").withColumn("weight", F.col("tokens").cast("double"))
    for by, target in targets.items():
        present = cells.groupBy(by).count().join(target, by).select(by, F.col("target").alias(f"target_{by}"))
        cells = cells.join(present, by)
    cells = cells.checkpoint()
    # Few cells stand in one partition, where the passes need no shuffle.
    parts = 1 if cells.count() <= BROADCAST_CELLS else cells.rdd.getNumPartitions()
    cells = cells.coalesce(parts)
    totals = cells.groupBy().agg(*[F.lit(0.0).alias("none")])
    for by in targets:
        share = cells.groupBy(by).agg(F.first(f"target_{by}").alias("t")).agg(F.sum("t").alias(by))
        totals = totals.crossJoin(share)  # one row
    totals = totals.first().asDict()
    for _ in range(PASSES):
        apart = F.lit(0.0)
        for by in targets:
            factor = F.col(f"target_{by}") / F.lit(totals[by]) / F.sum("weight").over(Window.partitionBy(by))
            cells = cells.withColumn(f"factor_{by}", factor).withColumn("weight", F.col("weight") * F.col(f"factor_{by}"))
            apart = F.greatest(apart, F.abs(F.col(f"factor_{by}") - 1))
        cells = cells.withColumn("apart", apart).drop(*[f"factor_{by}" for by in targets]).checkpoint().coalesce(parts)
        remaining = cells.agg(F.max("apart")).first()[0] or 0
        cells = cells.drop("apart")
        if remaining <= TOLERANCE:
            break
    else:
        warnings.warn(f"after {PASSES} passes some categories are still {remaining:.1%} from their targets", stacklevel=2)
    return cells.select(*targets, "tokens", "weight")


def tempered(cells: DataFrame, by: str, power: float) -> DataFrame:
    """Targets proportional to a category's tokens to a power below 1, which lifts small ones."""
    return cells.where("tokens > 0").groupBy(by).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("target"))


def tempered_within(cells: DataFrame, by: str, whole: str, power: float) -> DataFrame:
    """As `tempered`, for categories that each belong to one of `whole`: they share out its target."""
    parts = tempered(cells, by, power).join(cells.groupBy(by).agg(F.first(whole).alias(whole)), by)
    sums = parts.groupBy(whole).agg(F.sum("target").alias("sum"))
    goals = tempered(cells, whole, power).withColumnRenamed("target", "goal")
    return parts.join(sums, whole).join(goals, whole).select(by, (F.col("target") / F.col("sum") * F.col("goal")).alias("target"))


def _scale(cells: DataFrame, wanted: float) -> float:
    """What weights are multiplied by so that the cells give `wanted` tokens, none more than it has."""
    scale = 0.0
    while True:
        full = F.col("weight") * scale >= F.col("tokens")
        taken, free = cells.agg(F.sum(F.when(full, F.col("tokens"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not free:
            return scale
        before, scale = scale, (wanted - (taken or 0)) / free
        if scale <= before * (1 + 1e-9):
            return scale


def mix_sources(
    docs: DataFrame,
    categories: dict[str, Column],
    tokens: Column,
    share: float = 0.5,
    power: float = 0.7,
    targets: dict[str, DataFrame] | None = None,
    within: dict[str, str] | None = None,
    id: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Every row in `document`, with its categories, `tokens`, `probability` and `kept`.

    `categories` names the kinds and how to read them from a row. Their targets
    are the given ones (a category and its `target` share), or today's shares to
    the given power. `within` names kinds that only divide another one, such as
    topics of a language; they share out its targets, so that both can be reached.
    The sample has about `share` of all tokens and no row
    twice; cells that would have to give more than they hold are taken whole.

    The draw hangs on the id and the seed alone, so a repeated run takes the
    same rows. Null categories are `unknown`. Rows without tokens belong to no
    share and are not kept; an empty table gives an empty one.
    """
    named = docs.select(
        F.struct("*").alias("document"),
        *[F.coalesce(column, F.lit("unknown")).alias(name) for name, column in categories.items()],
        F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"),
    )
    cells = named.groupBy(*categories).agg(F.sum("tokens").alias("tokens")).checkpoint()
    goals = {name: tempered(cells, name, power) for name in categories}
    goals |= {name: tempered_within(cells, name, whole, power) for name, whole in (within or {}).items()}
    goals |= targets or {}
    cells = rake(cells, goals)
    total, number = cells.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.count("*")).first()
    chance = F.least(F.lit(1.0), F.col("weight") * _scale(cells, share * total) / F.col("tokens"))
    chances = cells.select(*categories, chance.alias("chance"))
    if number <= BROADCAST_CELLS:
        chances = F.broadcast(chances)
    draw = F.pmod(F.xxhash64(F.lit(seed), f"document.{id}"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    joined = named.join(chances, list(categories), "left")
    probability = F.when(F.col("tokens") > 0, F.coalesce("chance", F.lit(0.0))).otherwise(0.0)
    return joined.select("document", *categories, "tokens", probability.alias("probability"), (draw < probability).alias("kept"))

