"""Toxicity classifier: non-negative positive-unlabelled learning.

Only confirmed toxic documents carry a label; all other training texts count
as unlabelled, a mix that holds toxic documents at the class prior.  The
classifier is linear in which hashed words and character n-grams occur, and is
trained in NumPy on the risk

    prior * R(toxic as toxic) + max(0, R(unlabelled as clean) - prior * R(toxic as clean))

whose second part estimates the risk on clean text.  Where that estimate falls
below zero the model has begun to fit single texts, and the step goes back up
on it instead.  Evidence is a feature that occurs more often in toxic than in
unlabelled text; an L1 penalty keeps few of them, so the length of a text
doesn't raise its score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincab.llm.text_features import FeatureSpec, block_features, blocks, text_counts
from raincab.llm.training_texts import held_out, labelled_ids, sample_texts

SPEC = FeatureSpec(bits=18, char_sizes=(4, 6), pairs=False, lower_case=True)
PRIOR_ROWS = 20_000
TOXIC_ROWS = 2000
UNLABELLED_ROWS = 5000
SAMPLE_BYTES = 12_000_000
TOXIC_FROM = 0.3


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each bucket's presence, and the bias."""

    weight: np.ndarray
    bias: float
    spec: FeatureSpec = SPEC

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; a text without words gets the one of the bias alone."""
        total, bits = np.full(len(texts), self.bias), self.spec.bits
        seen: set[int] = set()  # of the one text that continues in the next block
        for block, owner, at, to in blocks(texts, self.spec.lower_case):
            found = [np.zeros(0, np.int64)]
            for where, bucket in block_features(block, self.spec):
                hit = np.flatnonzero(self.weight[bucket])
                part = np.searchsorted(at, where[hit], "right") - 1
                inside = where[hit] < to[part]
                found.append((owner[part[inside]] << bits) | bucket[hit][inside])
            keys = np.unique(np.concatenate(found))
            if seen:
                keys = np.array([k for k in keys.tolist() if k not in seen], np.int64)
            np.add.at(total, keys >> bits, self.weight[keys & ((1 << bits) - 1)])
            last = int(owner[-1])
            seen = {k for k in seen if k >> bits == last} | set(keys[keys >> bits == last].tolist())
        return _sigmoid(total)


def _flat(texts: list[str | None], spec: FeatureSpec) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, text index) of every distinct feature of every text."""
    ids = [text_counts(t, spec)[0] for t in texts]
    return np.concatenate([np.zeros(0, np.int32), *ids]), np.repeat(np.arange(len(ids)), [len(i) for i in ids])


def train(
    toxic: list[str | None],
    unlabelled: list[str | None],
    prior: float,
    spec: FeatureSpec = SPEC,
    steps: int = 150,
    rate: float = 0.5,
    penalty: float = 1e-3,
) -> ToxicityModel:
    """Minimise the non-negative risk by proximal gradient steps scaled per feature.

    Without toxic or unlabelled examples every text gets the prior.
    """
    prior = min(max(prior, 1e-3), 1 - 1e-3)
    size, bias = 1 << spec.bits, float(np.log(prior / (1 - prior)))
    weight = np.zeros(size)
    if not toxic or not unlabelled:
        return ToxicityModel(weight.astype(np.float32), bias, spec)
    (pos, of_pos), (unl, of_unl) = _flat(toxic, spec), _flat(unlabelled, spec)
    n_pos, n_unl = len(toxic), len(unlabelled)
    often = np.bincount(pos, minlength=size)
    telling = (often >= max(2, n_pos / 200)) & (often / n_pos > 2 * np.bincount(unl, minlength=size) / n_unl)
    of_pos, pos = of_pos[telling[pos]], pos[telling[pos]]
    of_unl, unl = of_unl[telling[unl]], unl[telling[unl]]
    squares, bias_squares = np.full(size, 1e-12), 1e-12
    for _ in range(steps):
        z_pos = np.bincount(of_pos, weight[pos], n_pos) + bias
        z_unl = np.bincount(of_unl, weight[unl], n_unl) + bias
        clean_risk = np.logaddexp(0, z_unl).mean() - prior * np.logaddexp(0, z_pos).mean()
        if clean_risk >= 0:
            g_pos, g_unl = np.full(n_pos, -prior / n_pos), _sigmoid(z_unl) / n_unl
        else:
            g_pos, g_unl = prior * _sigmoid(z_pos) / n_pos, -_sigmoid(z_unl) / n_unl
        slope = np.bincount(pos, g_pos[of_pos], size) + np.bincount(unl, g_unl[of_unl], size)
        squares += slope**2
        pace = rate / np.sqrt(squares)
        weight = np.where(telling, np.maximum(weight - pace * (slope + penalty), 0), 0)
        bias_slope = g_pos.sum() + g_unl.sum()
        bias_squares += bias_slope**2
        bias -= rate * bias_slope / np.sqrt(bias_squares)
    return ToxicityModel(weight.astype(np.float32), float(bias), spec)


def fit(docs: DataFrame, labels: DataFrame, max_bytes: int = SAMPLE_BYTES) -> ToxicityModel:
    """Train on bounded samples, held-out documents excluded.

    The samples hold at most ``TOXIC_ROWS`` confirmed toxic and
    ``UNLABELLED_ROWS`` unlabelled documents, drawn whatever their label, and
    ``max_bytes`` of text each.  The prior is the share of toxic documents
    among at most ``PRIOR_ROWS`` labelled ones.
    """
    share = labelled_ids(labels, "toxic", PRIOR_ROWS).agg(F.avg("y")).first()[0]
    toxic = labelled_ids(labels.filter(F.col("toxic") == 1), "toxic", TOXIC_ROWS)
    any_doc = docs.filter(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id")
    any_doc = any_doc.orderBy(F.xxhash64("doc_id"), "doc_id").limit(UNLABELLED_ROWS)
    unlabelled = any_doc.distinct().withColumn("y", F.lit(0))
    return train(
        [text for text, _ in sample_texts(docs, toxic, max_bytes)],
        [text for text, _ in sample_texts(docs, unlabelled, max_bytes)],
        share or 0.0,
    )


def score(model: ToxicityModel, text: Column) -> Column:
    """Probability (0 to 1) that ``text`` is toxic; never null."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()))

    return scored(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted (1 from a score of 0.3).

    Null and empty texts are scored like any other; repeated rows each get
    their row; further columns of the tables are ignored.
    """
    model = fit(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
