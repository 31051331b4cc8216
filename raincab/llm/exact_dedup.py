"""Exact deduplication of texts with disk-backed streaming state.

A store folder holds three things, all on the shared file system:

- the ledger: per row the digest of its normalised text, its id and where its
  content lies (file); one narrow row per document, appended by ``record``;
- the state of a Structured Streaming query over the ledger, kept in RocksDB
  and never expired: per digest the smallest id with its content's location and
  the number of rows;
- the changes each micro-batch made to that state.

Later deliveries are recorded in the same store and only they are read by the
next ``update_state``.  A digest seen more than once is a hit.  ``decide`` reads the
texts of hits again and compares them in full.  Where the row that stays came with
an earlier delivery, its text is read from the stored location.  If two texts ever
share a digest they are told apart by their bytes.

Hot texts are harmless: counts are partial sums before any exchange, and equal
texts collapse within each task before the comparison.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raincab.operators.membership import likely_in
from raincab.sources.stages import join_path, new_run_dir, path_exists, write_parquet

LEDGER_SCHEMA = "doc_id BIGINT, digest STRING, file STRING"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty.

    The pattern skips single spaces, which are right already.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the UTF-8 text."""
    return F.sha2(text, 256)


def _texts(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """(doc_id, text, file, digest) of the documents, with their normalised texts."""
    text = normalised(F.col("text")).alias("text")
    rows = docs.select(F.col("doc_id").cast("bigint"), text, F.input_file_name().alias("file"))
    return rows.withColumn("digest", digest(F.col("text")))


def _located(spark: SparkSession, rows: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """The texts of recorded rows (doc_id, digest, file), read from the Parquet files that hold them."""
    files = [unquote(r.file) for r in rows.select("file").distinct().collect() if r.file]
    if not files:
        return rows.limit(0).withColumn("text", F.lit("")).select("doc_id", "text", "file", "digest")
    read = _texts(spark.read.parquet(*files), digest)
    r = rows.distinct().alias("r")
    same = (F.col("r.digest") == read["digest"]) & F.col("r.doc_id").eqNullSafe(read["doc_id"]) & (F.col("r.file") == read["file"])
    return read.join(r, same, "left_semi")


def _counted(texts: DataFrame) -> DataFrame:
    """Per digest: how many different texts have it, and how many rows."""
    groups = texts.groupBy("digest", "text").agg(F.count(F.lit(1)).alias("n"))
    return groups.groupBy("digest").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("found"))


def record(docs: DataFrame, store: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Append the documents' digests, ids and content locations to the store's ledger."""
    rows = _texts(docs, digest).select("doc_id", "digest", "file")
    rows.write.mode("append").parquet(join_path(store, "ledger"))


def update_state(spark: SparkSession, store: str, files_per_batch: int = 1000) -> None:
    """Bring the keyed state up to date with the ledger; reads only what was recorded since the last call.

    A batch that is repeated after a failure replaces its own changes.
    """
    session = spark.newSession()
    for key in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(key, spark.conf.get(key))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")  # many small stores
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", "256")
    ledger = session.readStream.schema(LEDGER_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    state = (
        ledger.parquet(join_path(store, "ledger"))
        .groupBy("digest")
        .agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "file")).alias("keeper"), F.count(F.lit(1)).alias("n"))
    )

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(join_path(store, "changes", f"batch={batch}"))

    query = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", join_path(store, "state"))
        .foreachBatch(save)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_state(spark: SparkSession, store: str) -> DataFrame:
    """Per digest its latest state: keep_id, keep_file and the number of rows n."""
    if not path_exists(spark, join_path(store, "changes")):
        return spark.createDataFrame([], "digest STRING, keep_id BIGINT, keep_file STRING, n BIGINT")
    changes = spark.read.schema("digest STRING, keeper STRUCT<unnamed: BOOLEAN, doc_id: BIGINT, file: STRING>, n BIGINT, batch BIGINT")
    latest = (
        changes.parquet(join_path(store, "changes"))
        .groupBy("digest")
        .agg(F.max(F.struct("batch", "keeper", "n")).alias("s"))
    )
    return latest.select("digest", F.col("s.keeper.doc_id").alias("keep_id"), F.col("s.keeper.file").alias("keep_file"), F.col("s.n").alias("n"))


def decide(spark: SparkSession, docs: DataFrame, store: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Per ledger row: doc_id, keep_id, group_size, kept, digest; hits are compared byte by byte.

    ``docs`` holds the documents recorded last and ``digest`` is what all were
    recorded with.  Earlier deliveries must still lie where they were; those not
    read from Parquet files can't be compared again.
    """
    folder = new_run_dir(spark, "dedup")
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(join_path(store, "ledger"))
    state = current_state(spark, store)
    compared = likely_in(_texts(docs, digest), state.filter("n > 1"), "digest")
    counted = write_parquet(_counted(compared), join_path(folder, "compared"))
    clashes = counted.filter("texts > 1").select("digest")
    earlier = state.filter("n > 1").join(counted, "digest").filter("n > found")
    earlier = write_parquet(earlier.select(F.col("keep_id").alias("doc_id"), "digest", F.col("keep_file").alias("file")), join_path(folder, "earlier"))
    if not earlier.isEmpty():
        both = compared.join(earlier.select("digest"), "digest", "left_semi").unionByName(_located(spark, earlier, digest))
        clashes = clashes.union(_counted(both).filter("texts > 1").select("digest"))
    clashes = write_parquet(clashes.distinct(), join_path(folder, "clashes"))
    decided = ledger.join(state.select("digest", "keep_id", "n"), "digest").drop("file")
    if not clashes.isEmpty():
        given = compared.join(clashes, "digest", "left_semi")
        row = ["doc_id", "digest", "file"]
        others = ledger.join(clashes, "digest", "left_semi").select(*row).exceptAll(given.select(*row))
        texts = given.unionByName(_located(spark, others, digest))
        groups = texts.groupBy("digest", "text").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
        apart = texts.join(groups, ["digest", "text"]).select("digest", "doc_id", "keep_id", "n")
        decided = decided.join(clashes, "digest", "left_anti").unionByName(apart)
    return decided.select(
        "doc_id", "keep_id", F.col("n").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def deduplicate(spark: SparkSession, docs: DataFrame, store: str | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after white-space runs become single
    spaces; null counts as empty.  The smallest doc_id of equal texts stays.
    Rows that share text and doc_id all count and are all marked as kept.  Rows
    without a doc_id stay only where no equal text has one.  An empty table
    gives an empty result; further columns are ignored.
    """
    store = store or new_run_dir(spark, "exact-dedup")
    record(docs, store)
    update_state(spark, store)
    return decide(spark, docs, store).withColumnRenamed("digest", "text_sha256")


def one_per_text(docs: DataFrame, dropped: DataFrame | None = None) -> DataFrame:
    """One row for each doc_id and text, without those in ``dropped`` (doc_id, digest)."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    keyed = docs.select(whole, "doc_id", sha256(normalised(F.col("text"))).alias("digest"))
    if dropped is not None:
        keyed = keyed.join(dropped.select("doc_id", "digest"), ["doc_id", "digest"], "left_anti")
    return keyed.dropDuplicates(["doc_id", "digest"]).select("doc.*")


def keep_first(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; repeated rows become one.

    Different texts under one id are judged each by itself.  Documents without
    an id stay, one for each text.
    """
    dropped = deduplicate(spark, docs).filter(~F.col("kept")).select("doc_id", F.col("text_sha256").alias("digest"))
    return one_per_text(docs, dropped)
