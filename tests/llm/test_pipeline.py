"""The whole pipeline over documents with columns whose names the stages might use themselves."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from raincab.sources.tables import read_table


def _with_clashing_columns(docs):
    names = ["rate", "_rate", "_digest", "digest", "_doc", "doc", "fp", "gone", "topic words", "weight", "score"]
    return docs.select("*", *[F.lit(name).alias(name) for name in names])


def test_all_stages_keep_columns_and_good_documents(spark, sf001):
    docs = _with_clashing_columns(read_table(spark, sf001, "documents"))
    quality = {r.doc_id: r.quality for r in read_table(spark, sf001, "labels").collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        rows = docs.collect()
        assert docs.columns[-1] == "score" and {r["topic words"] for r in rows} == {"topic words"}, name
        after = {r.doc_id: r.text for r in rows}
        assert len(after) == len(rows) and after.items() <= before.items()
        dropped = [i for i in before if i not in after]
        if name == "quality classifier":
            assert all(quality.get(i) != 1 for i in dropped)
        if name == "exact deduplication":
            texts = Counter(" ".join(t.split()) for t in after.values())
            assert max(texts.values()) == 1 and all(" ".join(before[i].split()) in texts for i in dropped)
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001).toPandas()
    assert packed.groupby("doc_id").length.sum().to_dict() == {i: len(t.encode()) + 1 for i, t in before.items()}


def test_run_applies_all_stages(spark, sf001, tmp_path):
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.count() > 0 and packed.select("doc_id").distinct().count() <= read_table(spark, sf001, "documents").count()
    empty = tmp_path / "empty"
    for table in ("documents", "labels"):
        read_table(spark, sf001, table).limit(0).write.parquet(f"{empty}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
