"""A Merkle tree over a collection, with a proof for every document.

Every group of documents (a source, say) has a tree of its own, and the roots
of these trees are the leaves of a last one, whose root names the whole
collection. A document's proof holds the digests of its siblings on the way up:
who has the document, the proof and the root can check that the document is
part of the collection and unchanged, without seeing any other.

Leaves are appended in order. Subtrees that wait for siblings keep a partial
proof for each of their leaves, and each later subtree that completes a run
extends them. Blocks of leaves grow at once in many tasks; their roots are
appended in the same way, one level up.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlens.llm.ranking import number_rows, stored

#: Nodes that become one parent.
ARITY = 3
#: Levels that one task grows at once, over at most ARITY ** HEIGHT nodes.
HEIGHT = 6
BLOCK = ARITY**HEIGHT

_STEP = "array<struct<left:string,right:string>>"


def digest(*inputs: Column) -> Column:
    """SHA-256 (hex) of values, each written with its length, so that no two lists of values look alike; null is `-`."""
    texts = [x.cast("string") for x in inputs]
    marked = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.left, node, step.right).cast("binary"), 256))


def append_nodes(nodes: list[str], whole: bool) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a subtree and the proof of each node up to it.

    With `whole` the nodes are all there is, and the tree ends with its first
    single node; else it gets the full HEIGHT, since more blocks follow or came before.
    """
    proofs: list[list[tuple[str, str]]] = [[] for _ in nodes]
    waiting: list[list[tuple[str, int, int]]] = [[] for _ in range(HEIGHT + 1)]

    def complete(height: int) -> None:
        run, waiting[height] = waiting[height], []
        roots = [root for root, _, _ in run]
        for i, (_, start, end) in enumerate(run):
            step = ("".join(roots[:i]), "".join(roots[i + 1 :]))
            for proof in proofs[start:end]:
                proof.append(step)
        waiting[height + 1].append((sha256("".join(roots).encode()).hexdigest(), run[0][1], run[-1][2]))

    for i, node in enumerate(nodes):
        waiting[0].append((node, i, i + 1))
        for height in range(HEIGHT):
            if len(waiting[height]) < ARITY:
                break
            complete(height)
    for height in range(HEIGHT):
        if waiting[height] and (not whole or sum(map(len, waiting)) > 1):
            complete(height)
    return max(waiting, key=len)[0][0], proofs


def build_manifest(rows: DataFrame, group: str, leaf: str, order: list[str]) -> DataFrame:
    """Proofs for all rows: `document` (the row), `subroot`, `root` and `proof`.

    `leaf` names the column with a row's digest (see `digest`), `group` the one
    with its tree, within which leaves stand in `order`, nulls first. Trees stand
    by their group's value, null (a group like others) first. `proof` lists, from
    the leaf to the root, the joined digests left and right of the node.

    Rows move between tasks twice, so pass digests rather than texts. Rows that
    tie in `order` stand by their digests; repeated rows are leaves of their own.
    An empty table has no rows and no root.
    """
    leaves = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("document"), F.col(group).alias("tree"), F.col(leaf).alias("node")
    )
    order_keys = [F.col(f"document.`{c}`").asc_nulls_first() for c in order]
    found = _prove(number_rows(leaves, ["tree"], [*order_keys, F.col("node")]), _join_trees)
    return found.select("document", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "proof")


def _join_trees(trees: DataFrame) -> DataFrame:
    """Make the roots of all trees the leaves of a last one."""
    leaves = trees.select(F.col("tree").alias("name"), F.col("place").alias("name_place"), F.lit(0).alias("tree"), "node")
    found = _prove(number_rows(leaves, ["tree"], [F.col("name").asc_nulls_first()]), _end)
    return found.select(
        F.col("name").alias("tree"), F.col("name_place").alias("place"), "proof", F.concat(F.array("node"), "roots").alias("roots")
    )


def _end(trees: DataFrame) -> DataFrame:
    return trees.select("tree", "place", F.array().cast(_STEP).alias("proof"), F.array("node").alias("roots"))


def _prove(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Grow trees from their nodes (tree, node, place, total); add `proof` and `roots` (of this tree and those above it).

    `above` gives both for the roots of the finished trees.
    """
    packed = nodes.withColumn("block", F.floor(F.col("place") / BLOCK))
    result = T.StructType([*packed.schema.fields, *T.StructType.fromDDL(f"parent string, steps {_STEP}").fields])
    steps = to_arrow_schema(result).field("steps").type

    def attach(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        root, proofs = append_nodes(block["node"].to_pylist(), block["total"][0].as_py() <= BLOCK)
        found = [[{"left": left, "right": right} for left, right in proof] for proof in proofs]
        return block.append_column("parent", pa.array([root] * len(block))).append_column("steps", pa.array(found, steps))

    grown = stored(packed.groupBy("tree", "block").applyInArrow(attach, result))
    parents = grown.where(F.col("place") % BLOCK == 0).select(
        "tree", F.col("parent").alias("node"), F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total")
    )
    blocks = grown.agg(F.max("block")).first()[0]
    parents = (_prove(parents, above) if blocks else above(parents)).select(
        F.col("tree").alias("parent_tree"), F.col("place").alias("parent_place"), "proof", "roots"
    )
    joined = grown.join(parents, F.col("tree").eqNullSafe(F.col("parent_tree")) & (F.col("block") == F.col("parent_place")))
    return joined.select(*nodes.columns, F.concat("steps", "proof").alias("proof"), "roots")
