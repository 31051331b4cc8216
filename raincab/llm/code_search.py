"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

An embedding's code has one bit per dimension: whether the value is above zero.
Codes are cut into segments, each with an index of its own.  A segment has about as
many bits as it takes to number all codes, so that a value lists few codes however
large the table is.  Round r looks up the
segment values that differ from a query's in exactly r bits.  After it, every
code within ``segments * (r + 1) - 1`` bits of the query has been seen, since at
least one of its segments differs in r bits or fewer.  A query is finished when
its k-th verified distance lies within that bound; the others go into the next
round with a larger radius.

Equal codes are one entry of the index, which lists no more ids for it than a
result can hold, so a code that very many rows share costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raincab.llm.simhash import segments
from raincab.sources.stages import join_path, new_run_dir, write_parquet

CODE_BITS = 64


def sign_code(embedding: Column) -> Column:
    """The code of an embedding of up to 64 dimensions, as a 64-bit number; null for a null or empty one.

    Longer embeddings are an error: their codes would not fit.
    """
    bits = F.transform(embedding, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), i)).otherwise(0))
    code = F.aggregate(bits, F.lit(0).cast("bigint"), lambda acc, b: acc.bitwiseOR(b))
    too_long = F.raise_error(F.lit(f"embeddings have more than {CODE_BITS} dimensions")).cast("bigint")
    return F.when(F.size(embedding) > CODE_BITS, too_long).when(F.size(embedding) > 0, code)


def segment_cuts(codes: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the segments for so many codes."""
    return segments(max(2, round(CODE_BITS / max(8, codes.bit_length()))))


def _segment(code: Column, cut: tuple[int, int]) -> Column:
    low, width = cut
    return F.shiftrightunsigned(code, low).bitwiseAND(F.lit((1 << width) - 1))


def _segments(code: Column, cuts: list[tuple[int, int]]) -> Column:
    """Array of (segment, value) of a code."""
    return F.array(*[F.struct(F.lit(i).alias("segment"), _segment(code, cut).alias("value")) for i, cut in enumerate(cuts)])


def _more_flips(flips: DataFrame, width: int) -> DataFrame:
    """The masks with one more bit set, given all masks (flip) with some number of them; ``next`` is the lowest bit free."""
    bit = F.explode(F.expr(f"filter(sequence(0, {width - 1}), b -> b >= next)")).alias("bit")
    grown = flips.select("flip", bit)
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))
    return grown.select(F.col("flip").bitwiseOR(one).alias("flip"), (F.col("bit") + 1).alias("next"))


def _lookup(queries: DataFrame, index: DataFrame, flips: DataFrame, radius: int, cuts: list[tuple[int, int]]) -> DataFrame:
    """(query_id, code, distance) of the codes first reached at ``radius``, up to each query's bound.

    A code counts at the first of its segments that differs in ``radius`` bits,
    and only if none differs in fewer, so no code is found twice.
    """
    asked = queries.select("query_id", "query_code", "bound", F.inline(_segments(F.col("query_code"), cuts)))
    widths = F.array(*[F.lit(1 << width) for _, width in cuts])
    probes = asked.join(flips, F.col("flip") < F.get(widths, F.col("segment")))
    probes = probes.withColumn("value", F.col("value").bitwiseXOR(F.col("flip")))
    differ = F.col("query_code").bitwiseXOR(F.col("code"))
    first = F.bit_count(differ) <= F.col("bound")
    for i, cut in enumerate(cuts):
        own = F.bit_count(_segment(differ, cut))
        first &= F.when(probes["segment"] > i, own > radius).otherwise(own >= radius)
    same = (probes["segment"] == index["segment"]) & (probes["value"] == index["value"])
    # Spark can't foresee how many probes there are, and would send them all to every task.
    return probes.hint("merge").join(index, same & first).select("query_id", "code", F.bit_count(differ).alias("distance"))


def nearest_codes(spark: SparkSession, vectors: DataFrame, asks: Column, k: int = 10) -> DataFrame:
    """The k nearest other rows of each row for which ``asks`` is true, by Hamming distance.

    ``vectors`` has vec_id and embedding, ``asks`` is a condition on vec_id.
    Returns query_id, rank, vec_id, distance.  Equal distances go to the
    smaller vec_id.  Rows without an embedding neither ask nor answer; of a
    repeated id the smallest code counts.  With fewer than k other rows, all of
    them are returned; an empty table gives an empty result.
    """
    folder = new_run_dir(spark, "code-search")
    codes = vectors.select("vec_id", sign_code(F.col("embedding")).alias("code")).filter("code IS NOT NULL")
    codes = write_parquet(codes.groupBy("vec_id").agg(F.min("code").alias("code")), join_path(folder, "codes"))
    same_code = Window.partitionBy("code").orderBy("vec_id")
    members = codes.withColumn("nth", F.row_number().over(same_code)).filter(F.col("nth") <= k + 1).drop("nth")
    members = write_parquet(members, join_path(folder, "members"))
    different = members.select("code").distinct()
    cuts = segment_cuts(different.count())
    widest = max(width for _, width in cuts)
    index = write_parquet(different.select("code", F.inline(_segments(F.col("code"), cuts))), join_path(folder, "index"))
    flips = spark.range(1).select(F.col("id").alias("flip"), F.lit(0).alias("next"))
    wanted = min(k, codes.count() - 1)

    state = codes.filter(asks).select(
        F.col("vec_id").alias("query_id"), F.col("code").alias("query_code"), F.lit(CODE_BITS).alias("bound"), F.lit(False).alias("done")
    )
    state = write_parquet(state, join_path(folder, "round=0", "state"))
    best = spark.createDataFrame([], "query_id BIGINT, vec_id BIGINT, distance INT, rank INT")
    nearest = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    for radius in range(widest + 1):
        active = state.filter("NOT done")
        if wanted < 1 or active.isEmpty():
            break
        here = join_path(folder, f"round={radius + 1}")
        found = _lookup(active, index, flips, radius, cuts).join(members, "code").filter("vec_id != query_id")
        found = best.drop("rank").unionByName(found.drop("code"))
        best = found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
        best = write_parquet(best, join_path(here, "best"))
        reached = best.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("last"))
        full = F.coalesce(F.col("n") >= wanted, F.lit(False))
        covered = full & ((F.col("last") < len(cuts) * (radius + 1)) | F.lit(wanted < k))
        state = state.join(reached, "query_id", "left").select(
            "query_id",
            "query_code",
            F.when(full, F.col("last")).otherwise(CODE_BITS).alias("bound"),
            (F.col("done") | covered).alias("done"),
        )
        state = write_parquet(state, join_path(here, "state"))
        flips = _more_flips(flips, widest)
    return best.select("query_id", "rank", "vec_id", "distance")
