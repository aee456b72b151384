"""Dataset manifests against trees built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from slopekit.llm.merkle import fold_proof, leaf_digest, merkle_manifest, proof_siblings


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str], fanout: int) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i : i + fanout]) for i in range(0, len(levels[-1]), fanout)])
    return levels


def _siblings(levels: list[list[str]], at: int, fanout: int) -> str:
    out = ""
    for nodes in levels[:-1]:
        first = at - at % fanout
        out += "".join(nodes[first:at] + nodes[at + 1 : first + fanout])
        at //= fanout
    return out


@pytest.mark.parametrize(("fanout", "block"), [(2, 4), (3, 3), (2, 1024), (4, 1)])
def test_roots_and_proofs(spark, fanout, block):
    sizes = {None: 3, "b": 1, "a": 45, "": 16, "é": 9, "z": 17}
    rows = [(i if i else None, g, f"t{i % 7}") for g, n in sizes.items() for i in range(n)] + [(5, "a", "t5"), (5, "a", "t5")]
    df = spark.createDataFrame(rows, "key int, kind string, root string").repartition(4)
    leaves = df.withColumn("hash", leaf_digest(F.col("key"), F.col("root")))
    found = merkle_manifest(leaves, "kind", "key", "hash", keep=["key", "kind"], fanout=fanout, block_leaves=block)
    proof = F.col("proof")
    got = found.select("*", proof_siblings(proof).alias("siblings"), fold_proof(F.col("leaf"), proof).alias("folded"),
                       fold_proof(F.sha2("leaf", 256), proof).alias("forged")).collect()

    def leaf(key, text):
        return _hash("-" if key is None else f"{len(str(key))}:{key}", f"{len(text)}:{text}")

    groups = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in groups:
        members = sorted(((k is not None, k or 0, leaf(k, t)) for k, kind, t in rows if kind == g))
        trees[g] = [m[2] for m in members], _tree([m[2] for m in members], fanout)
    top = _tree([trees[g][1][-1][0] for g in groups], fanout)
    wanted = [
        (g, node, trees[g][1][-1][0], top[-1][0], _siblings(trees[g][1], i, fanout) + _siblings(top, groups.index(g), fanout))
        for g in groups
        for i, node in enumerate(trees[g][0])
    ]
    text = lambda r: tuple(map(str, r))
    assert sorted([(r["kind"], r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in got], key=text) == sorted(wanted, key=text)
    assert all(r["folded"] == r["root"] != r["forged"] for r in got)


def test_empty_table(spark):
    df = spark.createDataFrame([], "key int, kind string, hash string")
    assert merkle_manifest(df, "kind", "key", "hash", keep=["key"]).collect() == []
