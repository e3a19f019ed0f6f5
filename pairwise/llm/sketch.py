"""A count-min sketch that tells which 64-bit keys occur more than once.

Every task sketches its own keys. The partial sketches are added up cell by
cell on the executors, one segment of cells at a time, and only one bit per
cell is left in the end: whether two or more keys fell into it. A key whose
cells all have that bit may be repeated; any other key occurs exactly once.
Counts are only ever overestimated, so no repeated key is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from pairwise.llm.textbatch import mix

ROWS = 2
#: Cells of a row as a power of two; the merged sketch has ROWS * 2**BITS bits (32 MB).
BITS = 27
#: Bounds of that power where the number of keys sets it (256 MB at most).
_LEAST_BITS, _MOST_BITS = 20, 30
_SEGMENT_BITS = 16
_SALTS = (np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25))
#: Keys that a task sketches before it hands on what it has.
_FLUSH = 4 << 20


def sketch_bits(keys: int) -> int:
    """A size at which about one in twenty keys that occur once passes for repeated."""
    return min(max((4 * keys).bit_length() - 1, _LEAST_BITS), _MOST_BITS)


def _cells(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mix(keys * _SALTS[row]) >> np.uint64(64 - bits)).astype(np.int64)


def _partial(keys: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
    """The cells that keys fall into, once or twice each, by segment."""
    segments, offsets = [], []
    for row in range(ROWS):
        cells = np.sort(_cells(keys, row, bits))
        extra = np.zeros(len(cells), bool)
        extra[2:] = cells[2:] == cells[:-2]
        cells = cells[~extra]
        first = np.arange(1 << (bits - _SEGMENT_BITS), dtype=np.int64) << _SEGMENT_BITS
        parts = np.split((cells & ((1 << _SEGMENT_BITS) - 1)).astype(np.uint16), np.searchsorted(cells, first[1:]))
        for k, part in enumerate(parts):
            if len(part):
                segments.append((row << (bits - _SEGMENT_BITS)) + k)
                offsets.append(part.tobytes())
    yield pa.record_batch([pa.array(segments, pa.int32()), pa.array(offsets, pa.binary())], ["segment", "cells"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up partial sketches that arrive ordered by segment; keep the bit "two or more"."""
    current, counts = None, np.zeros(1 << _SEGMENT_BITS, np.uint8)

    def close() -> pa.RecordBatch:
        bits = np.packbits(counts >= 2, bitorder="little").tobytes()
        return pa.record_batch([pa.array([current], pa.int32()), pa.array([bits], pa.binary())], ["segment", "bits"])

    for batch in batches:
        for segment, cells in zip(batch.column("segment").to_pylist(), batch.column("cells")):
            if segment != current:
                if current is not None:
                    yield close()
                current = segment
                counts[:] = 0
            more = np.bincount(np.frombuffer(cells.as_buffer(), np.uint16), minlength=len(counts))
            counts = np.minimum(counts + more, 2).astype(np.uint8)
    if current is not None:
        yield close()


def repeat_sketch(
    df: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]], bits: int = BITS
) -> Broadcast:
    """Sketch the keys that ``keys_of`` finds in the batches of ``df``; broadcast the merged bits.

    A row has ``2 ** bits`` cells. A sketch that does not grow with the keys fills
    up and lets all of them through; :func:`sketch_bits` gives a fitting size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for keys in keys_of(batch):
                held.append(keys)
                n += len(keys)
                if n >= _FLUSH:
                    yield from _partial(np.concatenate(held), bits)
                    held, n = [], 0
        if n:
            yield from _partial(np.concatenate(held), bits)

    partial = df.mapInArrow(run, "segment int, cells binary")
    merged = (
        partial.repartition("segment").sortWithinPartitions("segment").mapInArrow(_merge, "segment int, bits binary")
    )
    size = 1 << (_SEGMENT_BITS - 3)
    cells = np.zeros((ROWS << (bits - _SEGMENT_BITS), size), np.uint8)
    for row in merged.collect():
        cells[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return df.sparkSession.sparkContext.broadcast(cells.reshape(ROWS, -1))


def maybe_repeated(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key, False if it occurs once only."""
    out = np.ones(len(keys), bool)
    for row in range(ROWS):
        cells = _cells(keys, row, bits.shape[1].bit_length() + 2)
        out &= (bits[row][cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
    return out
