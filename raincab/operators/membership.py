"""A broadcast filter of fixed size for joins that keep few rows of a wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 26


def likely_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``keys``, and a few others.

    A bitmap over hashed keys is broadcast.  It takes 8 MB whatever the number
    of keys, so most rows that a following join would drop never reach its
    exchange; with very many keys it lets more rows pass, but never fewer.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    at = F.bitmap_bit_position(slot)
    bitmap = keys.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) != 0
    near = rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(slot) == F.col("_bucket"))
    return near.filter(is_set).drop("_bucket", "_bits")
