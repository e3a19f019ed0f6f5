"""Toxicity scores from a sparse logistic regression on hashed word n-grams.

Features of a text are its words, word pairs and pairs with one word between,
hashed to a fixed number of bins; each counts once. The weights are learned
with FTRL-proximal: every coordinate has its own learning rate, and an L1
penalty keeps most weights at exactly zero, so the model that is sent to the
tasks stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwise.llm.sampling import sample_by_class
from pairwise.llm.textbatch import Texts, hash_spans, mix, only_words, slices, split_words

BITS = 22


def hashed_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bin of every n-gram; words are lower case and without ASCII marks."""
    plain = Texts(only_words(texts.data), texts.offsets)
    words = split_words(plain)
    text = words.text_of()
    h = hash_spans(plain.data, words.start, words.end)
    texts_of, bins = [text], [h]
    for gap in (1, 2):
        whole = text[:-gap] == text[gap:]
        texts_of.append(text[:-gap][whole])
        bins.append(mix(h[:-gap] * np.uint64(2 * gap + 1) + h[gap:])[whole])
    return np.concatenate(texts_of), (np.concatenate(bins) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class SparseLogistic:
    """Non-zero weights by bin, and the intercept."""

    bins: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, rows: list[np.ndarray], labels: np.ndarray, alpha=0.3, beta=1.0, l1=3.0, l2=0.1, passes=4, least=5, seed=3
    ) -> SparseLogistic:
        """FTRL-proximal over the rows' bins in random order; bin ``1 << BITS`` is the intercept.

        A bin takes part once ``least`` rows have it: rarer ones could only be
        learned by heart.
        """
        z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
        seen = np.zeros(1 << BITS, np.int32)
        for r in rows:
            seen[r] += 1
        rows = [np.append(r[seen[r] >= least].astype(np.int64), 1 << BITS) for r in rows]

        def weights(i):
            penalty = np.where(i == 1 << BITS, 0.0, l1)
            return -np.sign(z[i]) * np.maximum(np.abs(z[i]) - penalty, 0) / ((beta + np.sqrt(n[i])) / alpha + l2)

        # Both labels weigh the same, however rare one is.
        share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
        weight = np.where(labels == 1, max(1.0, (1 - share) / share), max(1.0, share / (1 - share)))
        rng = np.random.default_rng(seed)
        for _ in range(passes):
            for k in rng.permutation(len(rows)):
                i = rows[k]
                w = weights(i)
                g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
                g *= weight[k]
                z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
                n[i] += g * g
        w = weights(np.arange(len(z)))
        bins = np.flatnonzero(w[:-1])
        return cls(bins, w[bins], float(w[-1]))

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << BITS, np.float32)
        out[self.bins] = self.weights
        return out


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", per_label: int = 4000
) -> SparseLogistic | None:
    """Learn ``labels.toxic`` from up to ``per_label`` documents of each label; None without labels."""
    known = labels.select(F.col(id_column).alias("id"), "toxic").filter("toxic is not null")
    sample = F.broadcast(sample_by_class(known, "toxic", "id", per_label))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(sample, "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                text, bins = hashed_features(texts)
                both = np.unique(text << BITS | bins)
                edges = np.searchsorted(both, np.arange(len(texts) + 1) << BITS)
                own = (both & ((1 << BITS) - 1)).astype(np.uint32)
                out = [own[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
                yield pa.record_batch([part.column("id"), part.column("toxic"), pa.array(out, pa.binary())], ["id", "toxic", "bins"])

    kind = rows.schema["id"].dataType.simpleString()
    found = sorted(rows.select("id", F.col("toxic").cast("int"), "text").mapInArrow(run, f"id {kind}, toxic int, bins binary").collect())
    if not found:
        return None
    return SparseLogistic.fit([np.frombuffer(r["bins"], np.uint32) for r in found], np.array([r["toxic"] for r in found]))


def score_toxicity(
    docs: DataFrame, model: SparseLogistic | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is toxic.

    Null and empty texts get the score of a text without words; without a
    model every score is 0.
    """
    given = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    if model is None:
        return given.select("doc_id", F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = shared.value.dense()
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                text, bins = hashed_features(texts)
                some = dense[bins] != 0
                both = np.unique(text[some] << BITS | bins[some])
                total = np.bincount(both >> BITS, dense[both & ((1 << BITS) - 1)], len(texts)) + shared.value.intercept
                yield pa.record_batch([rows.column("doc_id"), 1 / (1 + np.exp(-np.clip(total, -35, 35)))], ["doc_id", "score"])

    kind = given.schema["doc_id"].dataType.simpleString()
    return given.mapInArrow(run, f"doc_id {kind}, score double")
