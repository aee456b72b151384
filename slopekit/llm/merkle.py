"""Merkle manifest of a dataset: one root for all rows, and a proof for each row.

Rows are leaves, ordered within their group. Each group has a tree, and the
groups' roots are the leaves of one more tree. A tree's leaves are cut into
blocks that hold a whole subtree each. The blocks then swap the roots of what
they know, round by round, with the blocks that differ from them in one digit of
their number (a butterfly exchange): after round r every block knows the root of
its aligned group of fanout**r blocks, having hashed it itself, and has seen all
siblings on the way. So the upper proofs need no pass back down the tree, and no
task handles more than a block or ``fanout`` rows at once.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slopekit.llm.tables import settled
from slopekit.operators.running import running_sum

BLOCK_LEAVES = 1 << 14
PROOF = "array<struct<before: string, after: string>>"

_LEVEL = pa.struct([("before", pa.string()), ("after", pa.string())])


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of some values in hex; each counts as its length in UTF-8, a colon and itself, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof; null for a null leaf."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_siblings(proof: Column) -> Column:
    """All sibling digests of a proof as one text, from the leaf's level up, each level left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def _height(leaves: int, fanout: int) -> int:
    """How many levels lie above that many leaves."""
    height = 0
    while fanout**height < leaves:
        height += 1
    return height


def _levels(digests: list[str], fanout: int, height: int) -> list[list[str]]:
    """The nodes of a subtree, level by level from its leaves."""
    levels = [digests]
    for _ in range(height):
        below = levels[-1]
        runs = ("".join(below[i : i + fanout]) for i in range(0, len(below), fanout))
        levels.append([sha256(run.encode()).hexdigest() for run in runs])
    return levels


def _in_order(leaves: pa.Table) -> pa.Table:
    return leaves.take(pa.array(np.argsort(leaves["position"].to_numpy())))


def _block_root(fanout: int, block_height: int) -> Callable:
    def root(leaves: pa.Table) -> pa.Table:
        leaves = _in_order(leaves)
        height = min(block_height, _height(leaves["size"][0].as_py(), fanout))
        top = _levels(leaves["digest"].to_pylist(), fanout, height)[-1][0]
        return leaves.slice(0, 1).select(["tree", "block", "size"]).append_column("digest", pa.array([top]))

    return root


def _block_proofs(fanout: int, block_height: int) -> Callable:
    """Proofs of a block's leaves: the siblings inside it, then those that its exchange has gathered."""

    def proofs(leaves: pa.Table, block: pa.Table) -> pa.Table:
        leaves = _in_order(leaves)
        count = len(leaves)
        height = min(block_height, _height(leaves["size"][0].as_py(), fanout))
        before: list[str] = []
        after: list[str] = []
        places = []
        for level, nodes in enumerate(_levels(leaves["digest"].to_pylist(), fanout, height)[:-1]):
            places.append(len(before) + np.arange(count) // fanout**level)
            for i in range(len(nodes)):
                first = i - i % fanout
                before.append("".join(nodes[first:i]))
                after.append("".join(nodes[i + 1 : first + fanout]))
        for level in block["upper"][0].as_py():
            places.append(np.full(count, len(before)))
            before.append(level["before"])
            after.append(level["after"])
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], fields=list(_LEVEL))
        steps = steps.take(pa.array(np.stack(places, axis=1).ravel() if places else np.empty(0, np.int64)))
        proof = pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * len(places), pa.int32()), steps)
        root = pa.array([block["digest"][0].as_py()] * count)
        return leaves.select(["row", "tree"]).append_column("top", root).append_column("proof", proof)

    return proofs


def _exchange(blocks: DataFrame, fanout: int, block_leaves: int) -> DataFrame:
    """Let the blocks of each tree swap roots until all know the tree's root.

    Where a tree's number of blocks is no power of the fanout, empty blocks fill
    it up; they learn roots from the others and pass them on.
    """
    count = F.ceil(F.col("size") / block_leaves)
    blocks = blocks.select("tree", "block", "digest", count.alias("blocks"))
    most = blocks.agg(F.max("blocks")).first()[0] or 1
    rounds = _height(most, fanout)
    steps = [fanout**r for r in range(rounds + 1)]
    width = F.element_at(F.filter(F.array(*[F.lit(s).cast("long") for s in steps]), lambda s: s >= F.col("blocks")), 1)
    known = blocks.withColumn("width", width).select(
        "tree", "blocks", "width", "digest", F.col("block").alias("first"),
        F.explode(F.sequence("block", F.col("width") - 1, "blocks")).alias("block"),
    )
    known = known.select(
        "tree", "blocks", "width", "block", F.when(F.col("block") == F.col("first"), F.col("digest")).alias("digest"),
        F.array().cast(PROOF).alias("upper"),
    )
    for step in steps[:-1]:
        digit = (F.floor(F.col("block") / step) % fanout).cast("int")
        member = F.struct(digit.alias("digit"), "block", "blocks", "width", "digest", "upper")
        groups = known.groupBy("tree", (F.col("block") - digit * step).alias("group")).agg(F.collect_list(member).alias("members"))
        roots = F.transform(F.array_sort("members"), lambda m: F.struct(m["digit"].alias("digit"), m["digest"].alias("digest")))
        swapped = groups.select("tree", roots.alias("roots"), F.inline("members"))

        def joined(wanted: Callable[[Column], Column]) -> Column:
            return F.array_join(F.transform(F.filter("roots", wanted), lambda m: m["digest"]), "")

        own = F.col("digit")
        siblings = F.struct(joined(lambda m: m["digit"] < own).alias("before"), joined(lambda m: m["digit"] > own).alias("after"))
        everything = F.nullif(joined(lambda m: F.lit(True)), F.lit(""))
        rising = F.col("width") > step
        known = swapped.select(
            "tree", "blocks", "width", "block",
            F.when(rising, F.sha2(everything, 256)).otherwise(F.col("digest")).alias("digest"),
            F.when(rising, F.concat("upper", F.array(siblings))).otherwise(F.col("upper")).alias("upper"),
        )
    return settled(known.where(F.col("block") < F.col("blocks")).select("tree", "block", "digest", "upper"))


def _prove(nodes: DataFrame, fanout: int, block_height: int) -> tuple[DataFrame, DataFrame]:
    """Each tree's root, and each leaf's row with its proof; nodes have ``row, tree, size, position, digest``."""
    block_leaves = fanout**block_height
    nodes = nodes.withColumn("block", F.floor(F.col("position") / block_leaves))
    grouped = nodes.groupBy("tree", "block")
    roots = nodes.drop("row").groupBy("tree", "block").applyInArrow(
        _block_root(fanout, block_height), "tree bigint, block bigint, size bigint, digest string"
    )
    known = _exchange(roots, fanout, block_leaves)
    fields = [nodes.schema["row"], nodes.schema["tree"], T.StructField("top", T.StringType())]
    schema = T.StructType(fields).add("proof", T.DataType.fromDDL(PROOF))
    proven = grouped.cogroup(known.groupBy("tree", "block")).applyInArrow(_block_proofs(fanout, block_height), schema)
    return known.where("block = 0").select("tree", "digest"), proven


def merkle_manifest(
    df: DataFrame, group: str, order: str, leaf: str, keep: list[str], fanout: int = 2, block_leaves: int = BLOCK_LEAVES
) -> DataFrame:
    """Build a tree over each group's leaves and one over the groups' roots; prove every row.

    Within a group leaves ascend by ``order``; every ``fanout`` consecutive nodes,
    and the fewer left at the end, become one node, the SHA-256 of their digests in
    hex, while there are several. Groups ascend bytewise. Nulls come first in both
    orders, and a null group is a group. Rows with equal ``order`` ascend by their
    leaf; each repeated row is a leaf of its own. An empty table gives no rows.

    Returns the columns ``keep`` (others don't come through), and ``leaf,
    subroot, root, proof``: the group's root, the dataset's root, and for each
    level from the leaf to the root the digests before and after the row's node.
    """
    block_height = _height(block_leaves + 1, fanout) - 1
    nodes = df.select(
        F.struct(*keep, F.lit(None).cast("int").alias("_")).alias("row"), F.col(group).alias("group"), F.col(order).alias("key"),
        F.col(leaf).alias("digest"), F.monotonically_increasing_id().alias("tie"),
    )
    nodes = running_sum(nodes, ["group"], ["key", "digest", "tie"], {"position": F.lit(1)})
    nodes = settled(nodes.select("row", "group", "digest", (F.col("position") - 1).alias("position")))
    groups = nodes.groupBy("group").agg(F.count("*").alias("size"))
    groups = settled(running_sum(groups, [], ["group"], {"tree": F.lit(1).cast("long")}))
    numbered = nodes.join(groups.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group")))
    row = F.struct(F.col("row"), F.col("digest").alias("leaf"))
    subroots, proven = _prove(numbered.select(row.alias("row"), "tree", "size", "position", "digest"), fanout, block_height)

    tops = subroots.select(
        F.struct("tree", F.col("digest").alias("subroot")).alias("row"), F.lit(0).cast("long").alias("tree"),
        F.lit(groups.count()).cast("long").alias("size"), (F.col("tree") - 1).alias("position"), "digest",
    )
    _, proven_tops = _prove(tops, fanout, block_height)
    tops = proven_tops.select(F.col("row.tree").alias("_tree"), F.col("top").alias("root"), F.col("proof").alias("upper"))
    whole = proven.join(tops, F.col("tree") == F.col("_tree"))
    return whole.select(
        *[F.col("row.row")[k].alias(k) for k in keep], F.col("row.leaf").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat("proof", "upper").alias("proof"),
    )
