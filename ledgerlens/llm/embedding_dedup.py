"""Link embeddings whose cosine reaches a threshold.

Vectors are dealt into blocks around reference vectors. Two blocks are compared
only if their centres are close enough, given how far their members lie from
them. A comparison multiplies the vectors rounded to 8 bits; how much rounding
can change a cosine is bounded by the length of each vector's rounding error,
so only pairs that might reach the threshold are computed again in full.

Equal vectors are one vector with a count. A block pair returns link counts and
one edge for each linked vector, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components

#: Vectors in a block (about), and rows of it that are multiplied at once.
BLOCK, ROWS = 8192, 1024


def _unit(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of unit length in double precision; short vectors are filled up with zeros."""
    rows = column.to_pylist() if len({len(x) for x in column.to_pylist()}) > 1 else None
    if rows is None:
        full = np.array(column.combine_chunks().flatten().to_numpy(zero_copy_only=False), float).reshape(len(column), -1)
        full = np.pad(full, ((0, 0), (0, width - full.shape[1])))
    else:
        full = np.array([[*x, *[0.0] * (width - len(x))] for x in rows], float)
    full /= np.abs(full).max(axis=1, keepdims=True)
    return full / np.sqrt((full**2).sum(axis=1, keepdims=True))


def _rounded(unit: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """8-bit vectors (as exact floats, for fast products) and the length of what rounding changed."""
    whole = np.rint(unit / scale)
    return whole.astype(np.float32 if unit.shape[1] < 1000 else np.float64), np.sqrt(((unit - whole * scale) ** 2).sum(axis=1))


def linked(a: np.ndarray, b: np.ndarray, threshold: float):
    """(rows of a, rows of b, matrix of links between them) for parts of a that have any."""
    scale = max(np.abs(a).max(), np.abs(b).max()) / 127
    (qa, ea), (qb, eb) = _rounded(a, scale), _rounded(b, scale)
    for start in range(0, len(a), ROWS):
        part = slice(start, start + ROWS)
        # cosine = rounded product + error, and |error| <= ea * (1 + eb) + eb, since all lengths are 1
        least = (threshold - ea[part] * (1 + eb.max()) - eb.max() - 1e-6) / scale**2
        maybe = (qa[part] @ qb.T) >= least[:, None].astype(qa.dtype)
        i, j = np.flatnonzero(maybe.any(axis=1)), np.flatnonzero(maybe.any(axis=0))
        if len(i):
            links = (a[part][i] @ b[j].T >= threshold) & maybe[np.ix_(i, j)]
            if links.any():
                yield i + start, j, links


def _compare(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        side = table.column("side").to_numpy()
        width = max(map(len, table.column("vector").to_pylist()))
        unit, keys, copies = _unit(table.column("vector"), width), table.column("key").to_numpy(), table.column("copies").to_numpy()
        first, second = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        within = not (side == 2).sum() == 0
        if within:
            first = second = np.arange(len(side))
        count, edges = np.zeros(len(side), np.int64), []
        if len(first) and len(second):
            for i, j, links in linked(unit[first], unit[second], threshold):
                i, j = first[i], second[j]
                if within:
                    links &= i[:, None] != j[None, :]
                count[i] += links @ copies[j]
                if not within:
                    count[j] += copies[i] @ links
                # The smallest key that each row and column reaches within this part.
                top = np.iinfo(np.int64).max
                low_i, low_j, before = keys[i], keys[j], None
                while before is None or (before != low_i.sum()):
                    before = low_i.sum()
                    low_j = np.minimum(low_j, np.where(links, low_i[:, None], top).min(axis=0))
                    low_i = np.minimum(low_i, np.where(links, low_j[None, :], top).min(axis=1))
                some_i, some_j = links.any(axis=1), links.any(axis=0)
                edges.append(np.stack([np.concatenate([keys[i][some_i], keys[j][some_j]]), np.concatenate([low_i[some_i], low_j[some_j]])]))
        pairs = np.unique(np.concatenate(edges, axis=1), axis=1) if edges else np.empty((2, 0), np.int64)
        at = np.flatnonzero(count)
        return pa.table(
            {
                "key": pa.array(np.concatenate([keys[at], pairs[0]]), pa.int64()),
                "links": pa.array(np.concatenate([count[at], np.zeros(pairs.shape[1], np.int64)]), pa.int64()),
                "least": pa.array([None] * len(at) + pairs[1].tolist(), pa.int64()),
            }
        )

    return run


def _blocks(vectors: DataFrame, threshold: float) -> DataFrame:
    """`vectors` once for each pair of blocks to compare: `pair` and `side` (0, 1; 2 within one block)."""
    spark, total = vectors.sparkSession, vectors.count()
    chosen = vectors.orderBy(F.xxhash64("key")).limit(max(1, -(-total // BLOCK))).select("vector").toArrow().column(0)
    if not len(chosen):
        return vectors.withColumns({"pair": F.lit(0), "side": F.lit(2)})
    width = max(map(len, chosen.to_pylist()))
    centres = _unit(chosen, width)

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                column = pa.chunked_array([batch.column("vector")])
                unit = _unit(column, max(width, max(map(len, column.to_pylist()))))
                cosines = unit[:, :width] @ centres.T
                cell = cosines.argmax(axis=1)
                angle = np.arccos(np.clip(cosines[np.arange(len(cell)), cell], -1, 1))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(angle)], [*batch.schema.names, "cell", "angle"])

    dealt = vectors.mapInArrow(assign, "key long, copies long, vector array<float>, cell int, angle double").checkpoint()
    cells = {x["cell"]: (x["count"], x["far"]) for x in dealt.groupBy("cell").agg(F.count("*").alias("count"), F.max("angle").alias("far")).collect()}
    parts = {cell: -(-count // BLOCK) for cell, (count, _) in cells.items()}
    reach = math.acos(threshold) + 1e-9
    between = np.arccos(np.clip(centres @ centres.T, -1, 1))
    blocks = [(cell, part) for cell in sorted(cells) for part in range(parts[cell])]
    plan, pair = [], 0
    for x, (i, m) in enumerate(blocks):
        plan.append((i, m, pair, 2))
        for j, n in blocks[x + 1 :]:
            if between[i, j] <= cells[i][1] + cells[j][1] + reach:
                pair += 1
                plan += [(i, m, pair, 0), (j, n, pair, 1)]
        pair += 1
    split = F.pmod(F.xxhash64("key"), F.element_at(F.create_map(*[F.lit(x) for item in parts.items() for x in item]), F.col("cell")))
    return dealt.withColumn("part", split.cast("int")).join(spark.createDataFrame(plan, "cell int, part int, pair int, side int"), ["cell", "part"])


def near_vectors(vectors: DataFrame, threshold: float = 0.95, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """`id`, `n_links`, `component_id` and `kept` (id = component_id) for every row.

    Two vectors are linked if their cosine, in double precision, is at least
    `threshold`; `n_links` counts the other vectors linked directly, and
    `component_id` is the smallest id reachable by links. Vectors that are
    null, empty or zero, or hold nulls, NaN or infinities, link with nothing.
    Of vectors of different length the shorter one is filled up with zeros.
    Repeated rows count as vectors of their own; ids are whole numbers.
    """
    x = F.col("vector")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.select(F.col(id).cast("long").alias("key"), F.col(vector).cast("array<float>").alias("vector"))
    usable = rows.where(F.coalesce(finite, F.lit(False)) & F.col("key").isNotNull())
    distinct = usable.groupBy("vector").agg(F.min("key").alias("key"), F.count("*").alias("copies")).select("key", "copies", "vector").checkpoint()
    found = _blocks(distinct, threshold).select("pair", "side", "key", "copies", "vector").groupBy("pair").applyInArrow(_compare(threshold), "key long, links long, least long").checkpoint()
    classes = components(found.where("least is not null"), "key", "least")
    counts = found.groupBy("key").agg(F.sum("links").alias("links"))
    whole = distinct.join(counts, "key", "left").join(classes, F.col("key") == F.col("node"), "left")
    whole = whole.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "key").alias("component"))
    named = usable.join(whole, "vector").groupBy("key").agg(F.max("links").alias("links"), F.min("component").alias("component"))
    result = vectors.select(F.col(id), F.col(id).cast("long").alias("_key")).join(named, F.col("_key") == F.col("key"), "left")
    component = F.coalesce("component", "_key")
    return result.select(id, F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("_key"), F.lit(True)).alias("kept"))
