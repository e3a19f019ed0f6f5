"""Sums of matrices over all texts of a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pairwise.llm.textbatch import slices


def add_by_term(parts: DataFrame) -> DataFrame:
    """Add up ``(term, vector)`` rows by term; vectors are float32 numbers as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, None
        for batch in batches:
            for term, vector in zip(batch.column("term").to_pylist(), batch.column("vector")):
                vector = np.frombuffer(vector.as_buffer(), np.float32)
                if term != current:
                    if current is not None:
                        yield pa.record_batch([pa.array([current]), pa.array([total.tobytes()])], ["term", "vector"])
                    current, total = term, np.zeros(len(vector), np.float32)
                total += vector
        if current is not None:
            yield pa.record_batch([pa.array([current]), pa.array([total.tobytes()])], ["term", "vector"])

    return parts.repartition("term").sortWithinPartitions("term").mapInArrow(run, "term bigint, vector binary")


def term_rows(total: np.ndarray) -> list[pa.Array]:
    """Terms and vectors of the lines of a matrix that are not empty."""
    used = np.flatnonzero(total.any(axis=1))
    return [pa.array(used), pa.array([total[i].astype(np.float32).tobytes() for i in used], pa.binary())]


def collect_by_term(parts: DataFrame, width: int, terms: int) -> np.ndarray:
    """``(term, vector)`` rows added up by term, as a matrix of one row per term."""
    out = np.zeros((terms, width), np.float32)
    for row in add_by_term(parts).collect():
        out[row["term"]] = np.frombuffer(row["vector"], np.float32)
    return out


def sum_over_texts(docs: DataFrame, partial, width: int, terms: int) -> np.ndarray:
    """Sum of what ``partial`` adds to a matrix of one row per term, over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((terms, width), np.float32)
        for batch in batches:
            for _, texts in slices(batch, "text"):
                partial(texts, total)
        yield pa.record_batch(term_rows(total), ["term", "vector"])

    return collect_by_term(docs.mapInArrow(run, "term bigint, vector binary"), width, terms)
