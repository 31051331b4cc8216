"""Merkle manifest of a document table: one root for all of it, and a proof for every document.

Every document is a leaf.  Per source, the leaves ascend by id, and runs of
sixteen nodes become their digest until one is left, the source's subroot.  The
subroots make a tree of their own in the same way; its top is the root.

The trees are computed by time-forward processing.  Nodes are labelled so that
children come before their parent, and a priority queue ordered by label carries
each digest forward to the parent that needs it.  A second sweep in reverse order
carries the proofs from the parents down to the leaves.  Trees are cut into blocks
of ``BLOCK`` nodes, so a queue in memory never holds more than a block; between
blocks, Spark's shuffles and stored tables are the external part of the queue.  A
source may hold any share of the documents: its blocks are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raincab.sources.stages import join_path, new_run_dir, write_parquet

RUN = 16
BLOCK_LEVELS = 3
BLOCK = RUN**BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(**changed: Column) -> Column:
    """Digest of a document's fields, each with its length in bytes; ``changed`` gives other values for some."""
    texts = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda own, run: F.sha2(F.concat(run["before"], own, run["after"]), 256))


def _digest(parts: Sequence[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _parents(width: int, whole: int) -> list[int]:
    """Label of every node's parent in a block with ``width`` leaves; the top node has none.

    ``whole`` is the number of nodes in the tree's row of leaves.  If that is more
    than a block, each block rises by the same number of levels.
    """
    parents, start, level = [], 0, 0
    while width > 1 or (whole > BLOCK and level < BLOCK_LEVELS):
        parents += [start + width + i // RUN for i in range(width)]
        start, width, level = start + width, -(-width // RUN), level + 1
    return parents


def digests_forward(leaves: Sequence[str], parents: Sequence[int]) -> list[str]:
    """Digest of every node by label; the last is the top."""
    queue: list[tuple[int, int, str]] = []
    nodes: list[str] = []
    for label in range(len(parents) + 1):
        if label < len(leaves):
            digest = leaves[label]
        else:
            children = []
            while queue and queue[0][0] == label:
                children.append(heappop(queue)[2])
            digest = _digest(children)
        nodes.append(digest)
        if label < len(parents):
            heappush(queue, (parents[label], label, digest))
    return nodes


def proofs_backward(nodes: Sequence[str], parents: Sequence[int], leaves: int, above: list[dict]) -> list[list[dict]]:
    """Proof of every leaf: the siblings on its way up, followed by ``above``, the proof of the top node."""
    children: dict[int, list[int]] = {}
    for label, parent in enumerate(parents):
        children.setdefault(parent, []).append(label)
    queue: list[tuple[int, list[dict]]] = [(-len(parents), above)]
    proofs: list[list[dict]] = [[]] * leaves
    while queue:
        label, proof = heappop(queue)
        run = children.get(-label)
        if run is None:
            proofs[-label] = proof
            continue
        for i, child in enumerate(run):
            before, after = ("".join(nodes[c] for c in side) for side in (run[:i], run[i + 1 :]))
            heappush(queue, (-child, [{"before": before, "after": after}, *proof]))
    return proofs


def _placed(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Store the rows and add ``place``, their number within ``tree`` from 0, and ``whole``, the rows of the tree.

    Rows are sorted in stretches that follow each other, and each stretch starts
    where the counts of those before it end.
    """
    keys = ["tree", *order]
    in_order = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    numbered = in_order.select("*", F.spark_partition_id().alias("stretch"), F.monotonically_increasing_id().alias("nth"))
    stored = write_parquet(numbered, folder)
    counts = stored.groupBy("tree", "stretch").agg(F.min("nth").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(
        "tree", "stretch", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("whole")
    )
    placed = stored.join(starts, ["tree", "stretch"])
    return placed.select(*rows.columns, (F.col("nth") + F.col("shift")).alias("place"), "whole")


def _rise(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The given nodes (tree, place, whole, digest) and the tops of their blocks, row above row, up to one node a tree."""

    def top(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        whole = int(block["whole"].iloc[0])
        digest = digests_forward(block["digest"].tolist(), _parents(len(block), whole))[-1]
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "whole": [-(-whole // BLOCK)], "digest": [digest]})

    rows = [nodes]
    while (rows[-1].agg(F.max("whole")).first()[0] or 0) > 1:
        blocks = rows[-1].select("tree", "place", "whole", "digest").groupBy("tree", _block().alias("block"))
        tops = blocks.applyInPandas(top, "tree string, place bigint, whole bigint, digest string")
        rows.append(write_parquet(tops, join_path(folder, f"row={len(rows)}")))
    return rows


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK)


def _descend(rows: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """Add ``proof`` to the lowest row, given the proofs (tree, place, proof) of the uppermost."""
    for row in rows[-2::-1]:
        columns = [f for f in row.schema if f.name != "proof"]

        def prove(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
            block = block.sort_values("place")
            parents = _parents(len(block), int(block["whole"].iloc[0]))
            nodes = digests_forward(block["digest"].tolist(), parents)
            top = [{"before": r["before"], "after": r["after"]} for r in above["proof"].iloc[0]]
            return block.drop(columns="_block").assign(proof=proofs_backward(nodes, parents, len(block), top))

        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns) + f", proof {PROOF}"
        blocks = row.withColumn("_block", _block()).groupBy("tree", "_block")
        above = proofs.select("tree", F.col("place").alias("_block"), "proof").groupBy("tree", "_block")
        proofs = blocks.cogroup(above).applyInPandas(prove, schema)
    return proofs


def manifest(spark: SparkSession, docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: doc_id, leaf, subroot, root, proof, and the text columns named in ``keep``.

    ``proof`` lists, from the leaf up to the root, the digests before and after
    the own one in each run; ``folded_root`` leads from a leaf and its proof to the
    root.  A missing value differs from an empty one, and documents without a
    source form the first tree.  Rows with equal ids are leaves of their own,
    ordered by digest.  An empty table gives an empty result.
    """
    folder = new_run_dir(spark, "merkle")
    kept = [F.col(c).alias(f"_kept{i}") for i, c in enumerate(keep)]
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree")
    leaves = docs.select(F.col("doc_id").cast("bigint"), tree, leaf_digest().alias("digest"), *kept)
    leaves = write_parquet(leaves, join_path(folder, "leaves"))
    leaves = _placed(leaves, ["doc_id", "digest"], join_path(folder, "placed"))
    leaves = leaves.withColumn("doc_id", F.col("doc_id").cast("string"))  # pandas has no whole numbers beside nulls
    of_source = _rise(leaves, join_path(folder, "source"))

    subroots = of_source[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    over_all = _rise(_placed(subroots, ["source"], join_path(folder, "subroots")), join_path(folder, "all"))
    no_proof = F.array().cast(PROOF).alias("proof")
    proven = _descend(over_all, over_all[-1].select("*", no_proof)).select("source", "digest", "proof")
    proven = write_parquet(proven, join_path(folder, "proven"))
    tops = proven.select(F.col("source").alias("tree"), F.lit(0).cast("bigint").alias("place"), "proof")
    if len(of_source) == 1:
        tops = of_source[0].join(tops.drop("place"), "tree")
    ends = proven.select(
        F.col("source").alias("tree"), F.col("digest").alias("subroot"), folded_root(F.col("digest"), F.col("proof")).alias("root")
    )
    found = [F.col("doc_id").cast("bigint"), F.col("digest").alias("leaf"), "subroot", "root", "proof"]
    again = [F.col(f"_kept{i}").alias(c) for i, c in enumerate(keep)]
    return _descend(of_source, tops).join(ends, "tree").select(*found, *again)
