"""Connected components of a link table, by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raincab.sources.stages import join_path, new_run_dir, write_parquet


def _print(edges: DataFrame) -> tuple:
    """Count and hash sum of a set of edges, equal for equal sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    others = edges.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return least.select("u", F.col("m").alias("v")).unionByName(others).distinct()


def smallest_reachable(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable over the links (a, b), for each node that isn't the smallest.

    Every round is written to the shared folder, so a lost executor costs one
    round at most.  The number of rounds grows with the logarithm of the
    longest chain.
    """
    folder = new_run_dir(spark, "components")
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = write_parquet(edges, join_path(folder, "round=0"))
    before, turn = None, 0
    while (now := _print(edges)) != before and now[0]:
        before, turn = now, turn + 1
        edges = write_parquet(_small_star(_large_star(edges)), join_path(folder, f"round={turn}"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
