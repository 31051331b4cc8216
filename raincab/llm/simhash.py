"""Near-duplicate detection with 64-bit SimHash fingerprints and pigeonring filtering.

Fingerprints are cut into one segment more than the number of bits allowed to
differ, laid on a ring.  For two fingerprints within that distance there is a
segment from which every chain of consecutive segments differs in fewer bits
than it has segments: none in the first, one at most in the first two, and so
on.  The first two segments form the join key (the second in all forms with one
bit changed), longer chains are tested on the joined rows, and what is left is
compared in full.

Documents with the same fingerprint are one node throughout, however many they
are, so copies are never paired.  Nor are all fingerprints of a dense cluster: each
is first compared with two others of its join key only, which puts nearly all of the
cluster in a few groups.  The full search then leaves out pairs within a group and
gives one link for each two groups that belong together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raincab.llm.components import smallest_reachable
from raincab.llm.exact_dedup import one_per_text
from raincab.sources.stages import join_path, new_run_dir, write_parquet

SHINGLE_WORDS = 4
MAX_BITS = 4
_PIECE = 1 << 15


def fingerprint(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles, repeats included.

    A bit is set if it is set in over half of the shingles' XXH64 hashes (seed
    42).  Fewer words than a shingle has are one shingle; no words give zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    skip = min(words_each, len(words)) - 1
    starts, ends = starts[: len(words) - skip], ends[skip:]
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), _PIECE):
        spans = zip(starts[at : at + _PIECE].tolist(), ends[at : at + _PIECE].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts)).view(">u8")[0])


def with_fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp): the fingerprint of every document as a signed 64-bit number."""

    @F.pandas_udf("bigint")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words_each) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col("doc_id").cast("bigint"), prints("text").alias("fp"))


def segments(parts: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of ``parts`` nearly equal segments of 64 bits."""
    cuts = [64 * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _masks(max_bits: int) -> list[list[int]]:
    """For each first segment, the bit masks of the chains of 1, 2, ... segments."""
    cut = segments(max_bits + 1)
    ring = [((1 << width) - 1) << low for low, width in cut]
    return [[_signed(sum(ring[(i + j) % len(ring)] for j in range(n + 1))) for n in range(len(ring))] for i in range(len(ring))]


def _keys(max_bits: int) -> list[Column]:
    """The join keys of a fingerprint: its first two segments from each start on the ring."""
    if max_bits < 1:
        raise ValueError("max_bits must be 1 at least; equal fingerprints need no search")
    first_two = [chain[1] for chain in _masks(max_bits)]
    return [F.struct(F.lit(i).alias("first"), F.col("fp").bitwiseAND(F.lit(mask)).alias("key")) for i, mask in enumerate(first_two)]


def links(prints: DataFrame, max_bits: int = MAX_BITS, group: str = "fp") -> DataFrame:
    """(a, b): the groups a < b of which some fingerprints in ``fp`` differ in ``max_bits`` bits at most.

    Every fingerprint is a group of its own unless the column ``group`` says otherwise.
    """
    keys, cut, masks = _keys(max_bits), segments(max_bits + 1), _masks(max_bits)
    probes = []
    for i, key in enumerate(keys):
        low, width = cut[(i + 1) % len(cut)]
        changed = [0, *(1 << (low + j) for j in range(width))]
        probes += [F.struct(key["first"].alias("first"), key["key"].bitwiseXOR(F.lit(_signed(c))).alias("key")) for c in changed]
    right = prints.select(F.col("fp").alias("b"), F.col(group).alias("group_b"), F.inline(F.array(*keys)))
    left = prints.select(F.col("fp").alias("a"), F.col(group).alias("group_a"), F.inline(F.array(*probes)))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    near = F.bit_count(differ) <= max_bits
    for n in range(2, max_bits):
        chains = F.array(*[F.lit(chain[n]) for chain in masks])
        near &= F.bit_count(differ.bitwiseAND(F.get(chains, left["first"]))) <= n
    same = (left["first"] == right["first"]) & (left["key"] == right["key"])
    apart = (F.col("a") < F.col("b")) & (F.col("group_a") != F.col("group_b"))
    found = left.join(right, same & apart & near)
    return found.select(F.least("group_a", "group_b").alias("a"), F.greatest("group_a", "group_b").alias("b")).distinct()


def nearby_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): some of the links, two at most for each fingerprint and join key: to the one before it and to the first."""
    keyed = prints.select("fp", F.inline(F.array(*_keys(max_bits))))
    in_order = Window.partitionBy("first", "key").orderBy("fp")
    others = F.array(F.lag("fp").over(in_order), F.first("fp").over(in_order))
    pairs = keyed.select(F.col("fp").alias("b"), others.alias("others")).select("b", F.explode("others").alias("a"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return pairs.filter((F.col("a") != F.col("b")) & near).select("a", "b").distinct()


def linked_groups(spark: SparkSession, prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fp, root): each of the different fingerprints in ``fp`` with the name of all that it is linked to over any number of links."""
    folder = new_run_dir(spark, "simhash-groups")
    nearby = write_parquet(nearby_links(prints, max_bits), join_path(folder, "nearby"))
    grouped = prints.select("fp").join(smallest_reachable(spark, nearby).withColumnRenamed("node", "fp"), "fp", "left")
    grouped = write_parquet(grouped.select("fp", F.coalesce("root", "fp").alias("group")), join_path(folder, "groups"))
    between = write_parquet(links(grouped, max_bits, "group"), join_path(folder, "between"))
    roots = smallest_reachable(spark, between).withColumnRenamed("node", "group")
    return grouped.join(roots, "group", "left").select("fp", F.coalesce("root", "group").alias("root"))


def near_duplicates(
    spark: SparkSession, docs: DataFrame, words_each: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits), component_id.

    Fingerprints are linked at ``max_bits`` or fewer differing bits; a
    document's component is named by the smallest doc_id reachable over links.
    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows each get their row; an empty table gives an empty result.
    """
    folder = new_run_dir(spark, "simhash")
    prints = write_parquet(with_fingerprints(docs, words_each), join_path(folder, "prints"))
    nodes = write_parquet(prints.groupBy("fp").agg(F.min("doc_id").alias("smallest")), join_path(folder, "nodes"))
    rooted = nodes.join(linked_groups(spark, nodes, max_bits), "fp")
    named = rooted.join(rooted.groupBy("root").agg(F.min("smallest").alias("component_id")), "root").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", hex_digits(F.col("fp")).alias("fingerprint"), "component_id")


def hex_digits(fp: Column) -> Column:
    """A 64-bit number as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def keep_one(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id, with all its columns.

    An id with different texts stays, with all of them, if one of them does.
    Documents without an id can't be named as a duplicate; they stay, one for
    each text.
    """
    groups = near_duplicates(spark, docs).groupBy("doc_id")
    dropped = groups.agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("gone")).filter("gone")
    return one_per_text(docs.join(dropped, "doc_id", "left_anti"))
