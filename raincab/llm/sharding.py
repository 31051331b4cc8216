"""Proportional stratified interleaving: shards that all match the mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked.  Row i of a
source of n rows gets the fraction (2i - 1) / 2n; sorted by fraction, the rows of
every source are spread evenly over the whole order, so any run of it has the
mixture of the whole.  The order is cut into shards whose numbers of rows are at
most one apart.

Neither ranking needs all rows of a source, or of the table, in one place: rows
are ranked within narrow bands of the sort key, and each band starts where the
counts of the bands before it end.  All of it is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BANDS = 1024


def _rows(docs: DataFrame, seed: int) -> DataFrame:
    """The narrow row that is sharded: id, source, size, checksum and its place in the seeded shuffle."""
    text = F.coalesce(F.col("text"), F.lit(""))
    mixed = F.xxhash64(F.lit(seed), F.col("doc_id"))
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(F.col("source"), F.lit("")).alias("source"),
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        mixed.alias("mixed"),
        F.pmod(F.shiftrightunsigned(mixed, 40), F.lit(BANDS)).alias("band"),
    )


def _band_starts(docs: DataFrame, seed: int) -> DataFrame:
    """Per source and shuffle band: rows of the source in earlier bands, and in all."""
    counts = _rows(docs, seed).groupBy("source", "band").agg(F.count(F.lit(1)).alias("n"))
    of_source = Window.partitionBy("source")
    before = of_source.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        "source", "band", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(of_source).alias("own")
    )


def _slice_starts(starts: DataFrame) -> DataFrame:
    """Per slice of the fractions: rows of all sources in earlier slices, and in the table.

    Row i of n falls into slice (2i - 1) * BANDS div 2n, so the rows before
    slice b are those with i < n * b / BANDS + 1/2.
    """
    sources = starts.select("source", "own").distinct()
    slices = sources.select("own", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("slice"))
    earlier = F.expr(f"(2 * own * slice + {BANDS} - 1) div {2 * BANDS}")
    return slices.groupBy("slice").agg(F.sum(earlier).alias("earlier"), F.sum("own").alias("total"))


def _cut(place: Column, total: Column, shards: int) -> tuple[Column, Column]:
    """(shard, slot) of a place in the order; the first shards take one row more where needed."""
    short, longer = F.floor(total / shards), F.pmod(total, F.lit(shards))
    head = longer * (short + 1)
    in_head = place < head
    rest = F.greatest(short, F.lit(1))
    shard = F.when(in_head, F.floor(place / (short + 1))).otherwise(longer + F.floor((place - head) / rest))
    slot = F.when(in_head, F.pmod(place, short + 1)).otherwise(F.pmod(place - head, rest))
    return shard.cast("int"), slot.cast("bigint")


def assign_shards(docs: DataFrame, shards: int = 24, seed: int = 11) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    The law is ``rows``: the shards' numbers of rows are at most one apart.
    Slots count from 0 in each shard without gaps.  A null source is a source
    of its own, together with the empty one; a null text has no bytes.  Equal
    rows each get their own slot, and an empty table gives an empty result.
    """
    starts = _band_starts(docs, seed)
    in_band = Window.partitionBy("source", "band").orderBy("mixed", "doc_id", "text_crc32", "size")
    ranked = (
        _rows(docs, seed)
        .withColumn("rank", F.row_number().over(in_band))
        .join(starts, ["source", "band"])
        .withColumn("odd", 2 * (F.col("before") + F.col("rank")) - 1)
        .withColumn("slice", F.expr(f"odd * {BANDS} div (2 * own)").cast("int"))
    )
    in_slice = Window.partitionBy("slice").orderBy(F.col("odd") / F.col("own"), "source", "odd")
    placed = (
        ranked.withColumn("nth", F.row_number().over(in_slice))
        .join(_slice_starts(starts), "slice")
        .withColumn("place", F.col("earlier") + F.col("nth") - 1)
    )
    shard, slot = _cut(F.col("place"), F.col("total"), shards)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        shard.alias("shard"),
        slot.alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
