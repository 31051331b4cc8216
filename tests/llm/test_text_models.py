"""Quality and toxicity classifiers: held-out accuracy and defined results for odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from raincab.llm import quality, toxicity
from raincab.llm.text_features import BLOCK_BYTES, FeatureSpec, linear_sums, text_counts
from raincab.llm.training_texts import sample_texts

# Words made up for this test.
CLEAN = "the river runs past a quiet mill and under seven old bridges before it meets the sea".split()
ODD_DOCS = [(1, None), (2, ""), (3, "   \n"), (4, "word " * 200_000), (5, "a" * 700_000), (5, "a"), (6, "\x00 😀")]


def _text(rng, extra=()):
    words = list(rng.choice(CLEAN, 60)) + list(extra)
    rng.shuffle(words)
    return " ".join(words)


def _tables(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t, _ in rows], "doc_id bigint, text string, score string, predicted int")
    labels = spark.createDataFrame([(i, y, y) for i, _, y in rows if y is not None], "doc_id bigint, quality int, toxic int")
    return docs, labels


def test_sums_over_blocks_equal_counted_features():
    spec = FeatureSpec(bits=12)
    table = np.random.default_rng(0).normal(size=1 << 12)
    texts = ["one two two", None, "", "x" * 10, "la le lu " * (BLOCK_BYTES // 4), "end"]
    total, count = linear_sums(texts, table, spec)
    for i, text in enumerate(texts):
        ids, n = text_counts(text, spec)
        assert count[i] == n.sum()
        assert total[i] == pytest.approx(float(table[ids] @ n), abs=1e-3)


def test_quality_is_learned_from_other_documents(spark):
    rng = np.random.default_rng(1)
    rows = [(i, _text(rng), 1) if i % 3 else (i, " ".join(w + "###" for w in _text(rng).split()), 0) for i in range(300)]
    docs, labels = _tables(spark, rows)
    found = quality.score_documents(docs, labels).collect()
    truth = {i: y for i, _, y in rows}
    held = [r for r in found if r.held_out]
    assert len(found) == 300 and held and found[0].__fields__ == ["doc_id", "held_out", "score", "predicted"]
    assert all(r.predicted == truth[r.doc_id] for r in held)


def test_toxicity_is_learned_from_positives_and_unlabelled_text(spark):
    rng = np.random.default_rng(2)
    rows = [(i, _text(rng, ["blockhead"] if i % 5 == 0 else []), int(i % 5 == 0)) for i in range(600)]
    docs, labels = _tables(spark, rows)
    held = [r for r in toxicity.score_documents(docs, labels).collect() if r.held_out]
    assert held and all(r.predicted == (r.doc_id % 5 == 0) for r in held)


@pytest.mark.parametrize("model", [quality, toxicity])
def test_odd_rows_are_scored_and_empty_tables_give_empty_results(spark, model):
    odd = [(i, t if t is None or i != 6 else "\x00 x", None) for i, t in ODD_DOCS]
    docs, labels = _tables(spark, odd)
    for known in (labels, spark.createDataFrame([(1, 1, 1), (2, None, None), (3, 0, 0)], labels.schema)):
        found = model.score_documents(docs, known).collect()
        assert len(found) == len(odd) and all(0 <= r.score <= 1 for r in found)
    assert model.score_documents(docs.limit(0), labels).count() == 0


def test_long_documents_keep_no_others_out_of_the_sample(spark):
    ids = spark.range(40).selectExpr("id AS doc_id", "1 AS y")
    for size, taken in ((5000, 0), (400, 1)):
        docs = ids.selectExpr("doc_id", f"repeat('a', IF(doc_id % 2 = 0, {size}, 20)) AS text")
        found = [len(text) for text, _ in sample_texts(docs, ids, 1000)]
        assert found == [20] * 20 + [size] * taken
