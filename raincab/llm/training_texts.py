"""Bounded training samples of labelled and unlabelled documents, and the held-out fold.

A document is held out when the CRC-32 of its id, as text, leaves 2 modulo 4.
Held-out labels never reach a training sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raincab.sources.stages import join_path, new_run_dir, write_parquet

LONG_SHARE = 0.05  # of a sample's bytes; longer documents come last

def held_out(doc_id: Column) -> Column:
    """True for documents whose labels are kept for measuring."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def labelled_ids(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, y) of at most ``rows`` labelled training documents, drawn by a hash of the id.

    Missing labels are skipped; of contradicting labels the smaller counts.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.min(label).cast("int").alias("y"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def sample_texts(docs: DataFrame, ids: DataFrame, max_bytes: int) -> list[tuple[str | None, int]]:
    """(text, y) of the documents in ``ids`` (a bounded table), in hash order up to ``max_bytes`` of text.

    Documents with over ``LONG_SHARE`` of these bytes, repeated rows taken
    together, come after all others, the shortest first: none keeps others out.
    """
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size"))
    sizes = sized.select("doc_id", "size").join(F.broadcast(ids), "doc_id").groupBy("doc_id", "y", "size").count()
    sizes = sizes.withColumn("bytes", F.col("count") * (F.col("size") + 1))
    long = F.when(F.col("bytes") > LONG_SHARE * max_bytes, F.col("bytes")).otherwise(0)
    order = Window.orderBy(long, F.xxhash64("doc_id"), "doc_id", "y", "size").rowsBetween(Window.unboundedPreceding, 0)
    kept = sizes.withColumn("upto", F.sum("bytes").over(order)).filter(F.col("upto") <= max_bytes)
    kept = write_parquet(kept.select("doc_id", "size", "y", "upto"), join_path(new_run_dir(docs.sparkSession, "sample"), "kept"))
    rows = sized.join(F.broadcast(kept), ["doc_id", "size"]).select("upto", "text", "y").collect()
    return [(r.text, r.y) for r in sorted(rows, key=lambda r: (r.upto, r.text or ""))]
