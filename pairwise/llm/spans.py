"""Rows, packets and spans that the passage operators exchange.

Tasks send what they find as packets: one row per bucket of keys, with numpy
arrays as binary columns. Spans of a text travel as pairs of 64-bit numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairwise.llm.textbatch import texts_of


def with_row_key(docs: DataFrame, text_column: str) -> DataFrame:
    """``row`` (all columns but the text), ``text`` and ``row_key``.

    The key is a hash of id-like columns and text, so that rows which agree in
    everything share their result, whatever the id column holds.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    row = F.struct(*others) if others else F.struct(F.lit(None).cast("int").alias("none"))
    plain = [F.col(f"`{f.name}`") for f in docs.schema.fields if not isinstance(f.dataType, T.MapType)]
    return docs.select(row.alias("row"), F.col(text_column).alias("text"), F.xxhash64(*plain).alias("row_key"))


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``start``, one range after another."""
    ends = np.cumsum(size)
    return np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)


def spans_by_row(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """One output row per text with its spans as pairs of 64-bit numbers."""
    order = np.lexsort((start, row))
    pairs = np.stack([start[order], end[order]], axis=1).astype(np.int64)
    first = np.flatnonzero(np.diff(row[order], prepend=row[order][:1] + 1)) if len(row) else np.zeros(0, np.int64)
    offsets = np.append(first, len(row)) * 16
    spans = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(pairs)]
    )
    return pa.record_batch([row[order][first], spans.cast(pa.binary())], ["row_key", "spans"])


def by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list[pa.Scalar]]]:
    """Gather the rows of each bucket from batches that are ordered by ``bucket``."""
    current, held = None, []
    for batch in batches:
        for k, bucket in enumerate(batch.column("bucket").to_pylist()):
            if bucket != current and held:
                yield {n: [h[n] for h in held] for n in held[0]}
                held = []
            current = bucket
            held.append({n: batch.column(n)[k] for n in batch.schema.names})
    if held:
        yield {n: [h[n] for h in held] for n in held[0]}


def covered(first: np.ndarray, counts: np.ndarray, spans: pa.Array, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a span; ``spans`` lists those of each text, which begins at ``first``."""
    change = np.zeros(total + 1, np.int64)
    lists = spans.cast(pa.list_(pa.large_binary()))
    per_text = np.diff(lists.offsets.to_numpy())
    values = lists.flatten()
    if len(values):
        flat = texts_of(values)
        pairs = np.frombuffer(flat.data.tobytes(), np.int64).reshape(-1, 2)
        text = np.repeat(np.repeat(np.arange(len(first)), per_text), np.diff(flat.offsets) // 16)
        change += np.bincount(first[text] + np.minimum(pairs[:, 0], counts[text]), minlength=total + 1)
        change -= np.bincount(first[text] + np.minimum(pairs[:, 1], counts[text]), minlength=total + 1)
    return np.cumsum(change[:-1]) > 0
