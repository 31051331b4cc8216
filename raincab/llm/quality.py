"""Quality classifier: supervised subword embeddings.

Every hashed word, word pair and character n-gram has a learned vector.  A
document is the average of the vectors of its features; a softmax layer on the
average gives the class.  Vectors and layer are trained together by stochastic
gradient descent in NumPy, on a bounded sample of labelled documents.

Averaging and the layer before the softmax are linear, so for scoring each
vector is folded into one number: the share it adds to the difference between
the two classes.  Whole texts are scored, in blocks, inside Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincab.llm.text_features import FeatureSpec, linear_sums, text_counts
from raincab.llm.training_texts import held_out, labelled_ids, sample_texts

SPEC = FeatureSpec(bits=18, char_sizes=(3, 4), pairs=True)
SAMPLE_ROWS = 3000
SAMPLE_BYTES = 12_000_000
KEEP_FROM = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Trained classifier, folded for scoring: per bucket the pull towards class 1, and the bias."""

    pull: np.ndarray
    bias: float
    spec: FeatureSpec = SPEC

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability of class 1 for each text; a text without words gets the one of the bias alone."""
        total, count = linear_sums(texts, self.pull, self.spec)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -30, 30)))


def train(
    samples: list[tuple[str | None, int]],
    spec: FeatureSpec = SPEC,
    dim: int = 8,
    steps: int = 15_000,
    rate: float = 0.7,
    seed: int = 7,
) -> QualityModel:
    """Fit vectors and softmax layer by stochastic gradient descent, one document a step.

    The number of steps does not depend on the sample, so a small one is read more often.

    With fewer than two classes in the sample nothing can be learned: every
    text then gets the smoothed share of class 1.
    """
    labels = np.array([y for _, y in samples], np.int64)
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(1 << spec.bits, np.float32), float(np.log(share / (1 - share))), spec)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (1 << spec.bits, dim)).astype(np.float32)
    layer, bias = np.zeros((dim, 2), np.float32), np.zeros(2, np.float32)
    counted = [text_counts(text, spec) for text, _ in samples]
    rounds = -(-steps // len(counted))
    order = np.concatenate([rng.permutation(len(counted)) for _ in range(rounds)])[:steps]
    for step, i in enumerate(order):
        ids, n = counted[i]
        share = n / max(float(n.sum()), 1.0)
        now = rate * (1 - step / steps)
        mean = share @ vectors[ids]
        logits = mean @ layer + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[i]] -= 1
        back = layer @ error
        layer -= now * np.outer(mean, error)
        bias -= now * error
        vectors[ids] -= now * np.outer(share, back)
    pull = vectors @ (layer[:, 1] - layer[:, 0])
    return QualityModel(pull.astype(np.float32), float(bias[1] - bias[0]), spec)


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, max_bytes: int = SAMPLE_BYTES) -> QualityModel:
    """Train on at most ``rows`` labelled documents and ``max_bytes`` of their text, held-out ones excluded."""
    return train(sample_texts(docs, labelled_ids(labels, "quality", rows), max_bytes))


def score(model: QualityModel, text: Column) -> Column:
    """Probability (0 to 1) that ``text`` is of quality 1; never null."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()))

    return scored(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted (1 from a score of 0.7).

    Null and empty texts are scored like any other; repeated rows each get
    their row; further columns of the tables are ignored.
    """
    model = fit(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents predicted to be of quality 1, with all their columns."""
    return docs.filter(score(fit(docs, labels), F.col("text")) >= KEEP_FROM)
