"""A Merkle manifest of a dataset: one digest stands for all rows, and each row has a short proof of belonging.

Builders take aligned blocks of consecutive leaves and append every node to the block's log as soon as it is
complete, children before parents. Where a node stands in its log follows from how many leaves lie before its
last one, so proofs read siblings by position; nothing else is stored about the shape of the tree. The last
nodes of all blocks are the leaves of the next layer, until one block holds the rest of the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmill.llm.tables import Scratch, read_rows

#: Leaves of a full block: a power of two.
BLOCK = 1024
HEX = 64
STEP = pa.struct([("left", pa.string()), ("right", pa.string())])


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def position(level: int, number: int, leaves: int) -> int:
    """Where the ``number``-th node of a level stands in the log of a block of so many leaves.

    The first n leaves complete n + n // 2 + n // 4 + ... nodes, which is twice n less the ones in n's binary
    form. A node is written right after its last leaf, behind those of lower levels.
    """
    last = min((number + 1) << level, leaves) - 1
    return 2 * last - last.bit_count() + level


def height(total: int, block: int) -> int:
    """Levels above the leaves of a block in a tree of ``total`` leaves; only a tree's last block ends early."""
    return (min(total, block) - 1).bit_length()


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a block in the order of their completion. A node without a sibling is hashed alone."""
    log, waiting = [], [""] * levels
    for number, node in enumerate(leaves):
        log.append(node)
        for level in range(levels):
            right = number >> level & 1
            if not right and number < len(leaves) - 1:
                waiting[level] = node
                break
            node = digest(waiting[level] + node if right else node)
            log.append(node)
    return log


@lru_cache(maxsize=4)
def siblings(leaves: int, levels: int) -> list[list[tuple[bool, int]]]:
    """For each leaf of a block and each level: whether the sibling is on the left, and its position, or -1."""
    return [[(bool(leaf >> level & 1), position(level, leaf >> level ^ 1, leaves) if (leaf >> level ^ 1) << level < leaves else -1)
             for level in range(levels)] for leaf in range(leaves)]


def build(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """Blocks of ordered leaves -> the same with their log as one text of hexadecimal digits."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            items = row["items"].flatten()
            log = append_log(items.field("digest").to_pylist(), height(row["total"][0].as_py(), block))
            rows = pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items.field("row"))
            yield pa.RecordBatch.from_arrays([row["tree"], row["total"], row["block"], pa.array(["".join(log)]), rows],
                                             ["tree", "total", "block", "log", "rows"])


def extract(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """Logs with the proof of their last node -> every leaf with its own proof."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            log, rows = row["log"][0].as_py(), row["rows"].flatten()
            above = row["proof"].flatten()
            ends = [above.field(c).to_pylist() for c in ("left", "right")]
            left, right, leaves = [], [], len(rows)
            levels = height(row["total"][0].as_py(), block)
            for steps in siblings(leaves, levels):
                for on_left, at in steps:
                    node = log[at * HEX:(at + 1) * HEX] if at >= 0 else ""
                    left.append(node if on_left else "")
                    right.append("" if on_left else node)
                left += ends[0]
                right += ends[1]
            offsets = pa.array(range(0, leaves * (levels + len(above)) + 1, levels + len(above)) if levels + len(above) else [0] * (leaves + 1),
                               pa.int32())
            proof = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], fields=list(STEP)))
            own = [log[a * HEX:(a + 1) * HEX] for a in (position(0, k, leaves) for k in range(leaves))]
            first = row["block"][0].as_py() * block
            same = [pa.array([row[c][0].as_py()] * leaves, pa.string()) for c in ("tree", "subroot", "root")]
            yield pa.RecordBatch.from_arrays([same[0], pa.array(range(first, first + leaves), pa.int64()), pa.array(own), proof, *same[1:], rows],
                                             ["tree", "place", "leaf", "proof", "subroot", "root", "row"])


def numbered(leaves: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Number the leaves of each tree from 0 by ``by`` (null first) and digest, and count them, however many one
    tree has: ranges of leaves are sorted by themselves and start where the tree's earlier ranges end."""
    order = ["tree", F.asc_nulls_first("by"), "digest", "tie"]
    rows = scratch.write(f"{name}-sorted", leaves.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*order)
                         .sortWithinPartitions(*order).select("tree", "digest", "row", F.spark_partition_id().alias("part"),
                                                              F.monotonically_increasing_id().alias("line")))
    whole = Window.partitionBy("tree")
    begins = rows.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("total"))
    return rows.join(begins, ["tree", "part"]).select("tree", "total", (F.col("line") + F.col("shift")).alias("place"), "digest", "row")


def append_logs(leaves: DataFrame, scratch: Scratch, name: str, block: int) -> list[DataFrame]:
    """Write the logs of all trees, layer by layer; each layer has one leaf for a block of the layer below."""
    layers: list[DataFrame] = []
    while not layers or not leaves.isEmpty():
        items = leaves.groupBy("tree", "total", F.expr(f"place div {block}").alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("place", "digest", "row"))).alias("items"))
        kind = leaves.schema["row"].dataType.simpleString()
        layers.append(scratch.write(f"{name}-{len(layers)}", items.mapInArrow(
            lambda batches: build(batches, block), f"tree string, total long, block long, log string, rows array<{kind}>")))
        leaves = layers[-1].where(F.col("total") > block).select(
            "tree", F.ceil(F.col("total") / block).alias("total"), F.col("block").alias("place"),
            last_node().alias("digest"), F.struct(F.lit(0).alias("none")).alias("row"))
    return layers


def last_node() -> Column:
    return F.substring("log", -HEX, HEX)


def proofs(layers: list[DataFrame], tops: DataFrame, block: int) -> DataFrame:
    """The leaves of the lowest layer with their proofs. ``tops`` has what is known of each whole tree: the proof
    of its last node, ``subroot`` and ``root``."""
    above = None
    for layer in reversed(layers):
        ends = layer.where(F.col("total") <= block).select("tree", "block").join(tops, "tree")
        above = ends if above is None else ends.unionByName(above)
        kind = layer.schema["rows"].dataType.elementType.simpleString()
        found = layer.join(above, ["tree", "block"]).mapInArrow(
            lambda batches: extract(batches, block),
            f"tree string, place long, leaf string, proof array<struct<left:string,right:string>>, subroot string, root string, row {kind}")
        above = found.select("tree", F.col("place").alias("block"), "proof", "subroot", "root")
    return found


def membership_proofs(leaves: DataFrame, block: int = BLOCK) -> DataFrame:
    """Build the manifest of all ``leaves`` and prove each.

    ``leaves`` has ``tree`` (text: the part of the dataset with a root of its own, null counts as one), ``by``
    (the order of leaves in a tree, null first), ``digest`` (hexadecimal sha256) and ``row`` (a struct, handed
    through). Equal leaves each keep a place. In a tree, and then over the trees' roots in the byte order of
    ``tree``, every two neighbours become the sha256 of their joined texts, the last one alone if it must.

    A row per leaf: ``leaf``, ``subroot``, ``root``, ``row`` and ``proof``, the siblings from the leaf's level up.
    Hashing left + node + right for each step leads from the leaf to the root; a step without a sibling has two
    empty texts. No leaves give no rows.
    """
    scratch = Scratch(leaves.sparkSession, "manifest")
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")))
    layers = append_logs(numbered(named, scratch, "leaves"), scratch, "log", block)
    ends = [x.where(F.col("total") <= block).select(
        F.lit("").alias("tree"), F.col("tree").alias("by"), last_node().alias("digest"), F.struct("tree").alias("row")) for x in layers]
    roots = ends[0]
    for some in ends[1:]:
        roots = roots.unionByName(some)
    top = append_logs(numbered(roots, scratch, "roots"), scratch, "top", block)
    root = top[-1].select("tree", F.array().cast("array<struct<left:string,right:string>>").alias("proof"),
                          F.lit("").alias("subroot"), last_node().alias("root"))
    tops = proofs(top, root, block).select("row.tree", "proof", F.col("leaf").alias("subroot"), "root")
    return proofs(layers, scratch.write("tops", tops), block).select("leaf", "subroot", "root", "proof", "row")


def row_digest(*columns: Column) -> Column:
    """The sha256 of a row's values, each as its length in bytes, a colon and its text; null is a hyphen."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root to which a proof leads from a leaf."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def joined_proof(proof: Column) -> Column:
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Check every document against the manifest of all, a tree per language.

    What is checked claims one character too many in every seventh document or so, which must not pass.
    """
    docs = read_rows(spark, folder, "documents")
    first, length, text = [F.col("doc_id"), F.col("source"), F.col("lang")], F.col("n_chars").cast("long"), F.col("text")
    forged = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False))
    claimed = F.when(forged, row_digest(*first, length + 1, text)).otherwise(F.col("digest"))
    leaves = docs.withColumn("digest", row_digest(*first, length, text)).select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("by"), "digest", F.struct("doc_id", claimed.alias("claimed")).alias("row"))
    found = membership_proofs(leaves).withColumn("folded_root", folded(F.col("row.claimed"), F.col("proof")))
    return found.select("row.doc_id", "leaf", "subroot", "root", F.sha2(joined_proof(F.col("proof")), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
