"""Whitening of embeddings along the leading components of their covariance.

Entries are put on a grid of whole numbers first, so sums, products and
deviations are exact and do not depend on how the rows are spread. One pass
finds the means, a second one the covariance of the centred rows, a third one
the covariance that whitening leaves. Tasks send sums, never rows: what reaches
the driver has the size of one covariance matrix. Its leading eigenvectors come
from :mod:`.spectrum`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairwise.llm.spectrum import leading_eigenpairs

#: Steps of the grid per unit, and the number added to each entry.
GRID, OFFSET = 64, 1_000_000
#: Entries beyond this size on the grid are brought back to it, so that they fit a 64-bit number.
_LARGEST = float(1 << 52)


@dataclass
class Whitening:
    """What is needed to whiten rows: their number and sums, and the leading components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``: n times the distance of each entry from its mean, exactly."""
        return x * self.n - self.sums

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.n @ self.vectors.T / np.sqrt(self.values)


def _grid(column: pa.Array, width: int | None = None) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Usable vectors by length: their rows and their entries on the grid."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    given = column.is_valid().to_numpy(zero_copy_only=False)
    sizes = np.where(given, lengths, 0)
    first = np.cumsum(sizes) - sizes
    out = {}
    for size in np.unique(sizes) if width is None else [width]:
        rows = np.flatnonzero((sizes == size) & given)
        if not size or not len(rows):
            continue
        vectors = flat[first[rows][:, None] + np.arange(size)]
        finite = np.isfinite(vectors).all(axis=1)
        steps = np.clip(np.floor(GRID * vectors[finite]), -_LARGEST, _LARGEST)
        out[int(size)] = rows[finite], steps.astype(np.int64) + OFFSET
    return out


def _products(vectors: DataFrame, values_of: Callable[[np.ndarray], np.ndarray], width: int, size: int) -> np.ndarray:
    """Sum over all rows of the outer product of ``(1, values)`` with itself."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            for _, x in _grid(batch.column(0), width).values():
                values = np.column_stack([np.ones(len(x)), values_of(x)])
                total += values.T @ values
        yield pa.record_batch([np.arange(size + 1), pa.array([r.tobytes() for r in total], pa.binary())], ["line", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, sums in zip(batch.column("line").to_pylist(), batch.column("sums")):
                totals[line] = totals.get(line, 0) + np.frombuffer(sums.as_buffer())
        yield pa.record_batch(
            [pa.array(totals.keys(), pa.int64()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["line", "sums"]
        )

    schema = "line bigint, sums binary"
    out = np.zeros((size + 1, size + 1))
    for row in vectors.mapInArrow(partial, schema).repartition("line").mapInArrow(add, schema).collect():
        out[row["line"]] = np.frombuffer(row["sums"])
    return out


def fit_whitening(df: DataFrame, column: str = "embedding", most: int = 32) -> Whitening | None:
    """Fit on all usable vectors: not null, with finite entries only.

    Vectors whose length is not the most common one (ties: the larger) are
    not usable either. There are at most ``most`` components, and none in
    directions in which the vectors do not vary. None without usable vectors.
    """
    vectors = df.select(F.col(column).alias("vector"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, (rows, x) in _grid(batch.column(0)).items():
                yield pa.record_batch(
                    [pa.array([size]), pa.array([len(rows)]), pa.array([x.sum(axis=0).tolist()], pa.list_(pa.int64()))],
                    ["size", "n", "sums"],
                )

    parts = vectors.mapInArrow(count, "size bigint, n bigint, sums array<bigint>")
    lengths = parts.groupBy("size").agg(F.sum("n").alias("n")).filter("n > 0")
    best = lengths.orderBy(F.col("n").desc(), F.col("size").desc()).first()
    if best is None:
        return None
    width, n = best["size"], best["n"]
    by_entry = parts.filter(F.col("size") == width).select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("s"))
    sums = np.zeros(width, np.int64)
    for row in by_entry.collect():
        sums[row["pos"]] = row["s"]
    # Centred at the nearest whole number, the rows stay exact; what is left of the mean is taken off after.
    centre = np.rint(sums / n).astype(np.int64)
    rest = (sums - n * centre) / n
    products = _products(vectors, lambda x: (x - centre).astype(np.float64), width, width)
    covariance = products[1:, 1:] / n - np.outer(rest, rest)
    values, components = leading_eigenpairs(covariance, most)
    return Whitening(n, sums, values, components, values / np.trace(covariance) if len(values) else values)


def identity_error(df: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    size = len(model.values)
    products = _products(df.select(column), model.project, len(model.sums), size) / model.n
    covariance = products[1:, 1:] - np.outer(products[0, 1:], products[0, 1:])
    return float(np.abs(covariance - np.eye(size)).max()) if size else 0.0


def whiten(df: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """``row`` (a struct of the other columns), ``deviation`` and ``whitened`` for every usable vector.

    ``whitened`` lists the components, the leading one first. ``deviation`` is
    the sum of the squared exact deviations; it is null where it exceeds a
    64-bit number.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c != column]
    given = df.select(F.struct(*others).alias("row"), F.col(column).alias("vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(model.values)
        for batch in batches:
            for rows, x in _grid(batch.column("vector"), len(model.sums)).values():
                deviations = model.deviations(x)
                too_large = (deviations.astype(np.float64) ** 2).sum(axis=1) >= 2.0**63
                ends = np.arange(0, size * len(x) + 1, size, np.int32) if size else np.zeros(len(x) + 1, np.int32)
                whitened = pa.ListArray.from_arrays(ends, model.project(x).ravel())
                exact = pa.array((deviations**2).sum(axis=1), mask=too_large)
                yield pa.record_batch([batch.column("row").take(pa.array(rows)), exact, whitened], ["row", "deviation", "whitened"])

    schema = T.StructType().add("row", given.schema["row"].dataType)
    return given.mapInArrow(run, schema.add("deviation", "long").add("whitened", T.ArrayType(T.DoubleType())))
