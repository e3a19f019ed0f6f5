"""Language identification with a string kernel.

Two texts are compared by the byte n-grams of one to three letters that both
contain (a blended-spectrum presence kernel, normalised by the texts' own
numbers of n-grams). A Nyström map over landmark texts turns the kernel into a
finite one, and kernel ridge regression separates each language from the rest.

A prediction is ``k(x, landmarks) @ weights``. Since the kernel is an inner
product of presence vectors, the landmarks' vectors are multiplied into the
weights once, and batches of texts are scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairwise.llm.sampling import sample_by_class
from pairwise.llm.textbatch import Texts, lower_ascii, slices

#: N-grams are hashed to so many bins.
BINS = 1 << 14
ORDERS = 3
#: Texts whose presence vectors are held at once.
_GROUP = 128
UNKNOWN = "und"

_LETTERS = np.zeros(256, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def presence(texts: Texts) -> Iterator[np.ndarray]:
    """Presence vectors of groups of texts: one row each, one column per bin."""
    for a in range(0, len(texts), _GROUP):
        at = texts.offsets[a : a + _GROUP + 1]
        data = _LETTERS[lower_ascii(texts.data[at[0] : at[-1]])].astype(np.uint32)
        text = np.repeat(np.arange(len(at) - 1, dtype=np.int64) * BINS, np.diff(at))
        out = np.zeros((len(at) - 1) * BINS, bool)
        gram = np.zeros(len(data), np.uint32)
        for k in range(ORDERS):
            n = len(data) - k
            if n <= 0:
                break
            gram = gram[:n] * np.uint32(256) + data[k:]
            bins = (gram * np.uint32(2654435761) + np.uint32(k * 7919)) * np.uint32(2246822519) >> np.uint32(18)
            whole = text[:n] == text[k:]
            out[(text[:n] + bins)[whole]] = True
        yield out.reshape(-1, BINS)


@dataclass
class KernelClassifier:
    """Weights per bin and class; scores are -1 to 1 for the learned texts."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, labels: list[str], landmarks: int, ridge: float) -> KernelClassifier:
        """Fit on presence vectors; every few-th text of each class is a landmark."""
        classes = sorted(set(labels))
        target = np.where(np.array(labels)[:, None] == np.array(classes)[None, :], 1.0, -1.0)
        x = vectors.astype(np.float32)
        x /= np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))
        order = np.argsort([labels[:i].count(y) for i, y in enumerate(labels)], kind="stable")
        marks = x[order[:landmarks]]
        values, basis = np.linalg.eigh((marks @ marks.T).astype(np.float64))
        good = values > 1e-6 * values.max()
        root = basis[:, good] / np.sqrt(values[good])
        mapped = (x @ marks.T).astype(np.float64) @ root
        inner = mapped.T @ mapped + ridge * np.eye(mapped.shape[1])
        solved = root @ np.linalg.solve(inner, mapped.T @ target)
        return cls(classes, marks.T @ solved.astype(np.float32))

    def predict(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best class of each vector, and its score moved to the range 0 to 1."""
        size = np.sqrt(np.maximum(vectors.sum(axis=1), 1))
        score = (vectors.astype(np.float32) @ self.weights) / size[:, None]
        best = score.argmax(axis=1)
        return best, np.clip((score[np.arange(len(best)), best] + 1) / 2, 0, 1)


def fit_languages(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    per_language: int = 400,
    landmarks: int = 256,
    ridge: float = 0.1,
) -> KernelClassifier | None:
    """Learn languages from up to ``per_language`` texts of each; None if there are none."""
    usable = labelled.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                bits = [np.packbits(row).tobytes() for group in presence(texts) for row in group]
                yield pa.record_batch([rows.column("id"), rows.column("lang"), pa.array(bits, pa.binary())], ["id", "lang", "bits"])

    sample = sample_by_class(usable, "lang", "id", per_language)
    kind = sample.schema["id"].dataType.simpleString()
    rows = sorted(sample.mapInArrow(vectors, f"id {kind}, lang string, bits binary").collect(), key=lambda r: (r["id"], r["bits"]))
    if not rows:
        return None
    bits = np.unpackbits(np.stack([np.frombuffer(r["bits"], np.uint8) for r in rows]), axis=1)
    return KernelClassifier.fit(bits, [r["lang"] for r in rows], landmarks, ridge)


def identify_languages(docs: DataFrame, model: KernelClassifier | None, text_column: str = "text") -> DataFrame:
    """``row`` (a struct of all columns), ``lang_pred`` and ``score`` for every text.

    A text that is null, empty or without letters gets ``und`` and 0, as does
    every text if there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                best, score = zip(*(model.predict(v) for v in presence(texts)))
                known = rows.column("letters").to_numpy(zero_copy_only=False)
                names = np.array(model.classes, object)[np.concatenate(best)]
                yield pa.record_batch(
                    [
                        rows.column("row"),
                        pa.array(np.where(known, names, UNKNOWN), pa.string()),
                        np.where(known, np.concatenate(score), 0.0).astype(np.float64),
                    ],
                    ["row", "lang_pred", "score"],
                )

    text = F.col(f"`{text_column}`")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    if model is None:
        return docs.select(row.alias("row"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    given = docs.select(row.alias("row"), text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    schema = T.StructType().add("row", given.schema["row"].dataType).add("lang_pred", "string").add("score", "double")
    return given.mapInArrow(run, schema)
