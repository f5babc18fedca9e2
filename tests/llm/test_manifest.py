"""The dataset manifest against a tree built in plain Python."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sparkmill.llm import manifest
from tests.llm.helpers import odd_documents


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the siblings of each leaf from the lowest level up."""
    siblings, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, leaves in enumerate(under):
            for leaf in leaves:
                siblings[leaf] += nodes[i ^ 1:(i ^ 1) + 1]
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        under = [sum(under[i:i + 2], []) for i in range(0, len(under), 2)]
    return nodes[0], siblings


def expected(rows: list[tuple]) -> dict:
    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    parts = {x: sorted((r for r in rows if r[2] == x), key=lambda r: r[0]) for x in langs}
    trees = {x: tree([leaf(r) for r in parts[x]]) for x in langs}
    root, upper = tree([trees[x][0] for x in langs])
    return {r[0]: (leaf(r), trees[x][0], root, digest("".join(trees[x][1][i] + upper[k])),
                   r[3] is None or zlib.crc32(str(r[0]).encode()) % 7 != 0)
            for k, x in enumerate(langs) for i, r in enumerate(parts[x])}


@pytest.mark.parametrize("count", [1, 2, 3, 40])
def test_manifest_of_documents(spark, scratch_dir, count):
    rows = [(i * 3, f"s{i}" if i % 5 else None, [None, "de", "ß", "en", "", "de"][i % 6], i if i % 4 else None, None if i == 7 else f"é\n{i}" * i)
            for i in range(count)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(3).write.parquet(
        f"{scratch_dir}/documents.parquet")
    found = manifest.document_manifest(spark, scratch_dir).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found} == expected(rows)
    assert all((r.folded_root == r.root) == r.verified for r in found)


@pytest.mark.parametrize("sizes", [[1], [2, 1], [4, 5, 3, 17], [64, 33, 31, 1, 70]])
def test_small_blocks_build_the_same_tree_in_many_layers(spark, sizes):
    rows = [(f"t{t}", i, digest(f"{t}-{i}"), (t, i)) for t, size in enumerate(sizes) for i in range(size)]
    leaves = spark.createDataFrame(rows, "tree string, by long, digest string, row struct<t:int,i:int>").repartition(5)
    trees = [tree([r[2] for r in rows if r[0] == f"t{t}"]) for t in range(len(sizes))]
    root, upper = tree([x[0] for x in trees])
    found = manifest.membership_proofs(leaves, block=4).withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.folded) == (digest(f"{r.row.t}-{r.row.i}"), trees[r.row.t][0], root, root)
        assert [s.left + s.right for s in r.proof if s.left + s.right] == trees[r.row.t][1][r.row.i] + upper[r.row.t]


def test_positions_follow_the_order_of_completion():
    for leaves in range(1, 40):
        levels = manifest.height(leaves, 64)
        log = manifest.append_log([digest(str(i)) for i in range(leaves)], levels)
        nodes = [digest(str(i)) for i in range(leaves)]
        for level in range(levels + 1):
            assert [log[manifest.position(level, i, leaves)] for i in range(len(nodes))] == nodes
            nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]


def test_repeated_odd_and_no_rows(spark):
    docs = odd_documents(spark)
    leaves = docs.select(F.col("source").alias("tree"), F.col("doc_id").alias("by"), manifest.row_digest(F.col("doc_id"), F.col("text")).alias("digest"),
                         F.struct("doc_id").alias("row"))
    found = manifest.membership_proofs(leaves)
    assert found.where(manifest.folded(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 9
    assert manifest.membership_proofs(leaves.limit(0)).count() == 0
