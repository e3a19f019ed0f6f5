"""Vectorised views of text batches: words, hashes and windows.

Tasks receive texts as Arrow columns. The functions here work on the
column's own UTF-8 buffer with numpy, so that no Python object is made per
word. A word is a maximal run of bytes other than the six ASCII white space
characters (space and U+0009 to U+000D); that splits UTF-8 exactly as it
splits the decoded text.

Words and word windows are identified by 64-bit hashes. Two different words
share a hash with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about so many bytes, which bounds memory.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Lower-case letters, digits and the bytes of other alphabets stay; all else is a space.
_PLAIN = np.full(256, 32, np.uint8)
for _to, _from, _many in ((48, 48, 10), (97, 65, 26), (97, 97, 26), (128, 128, 128)):
    _PLAIN[_from : _from + _many] = np.arange(_to, _to + _many)

_MIX_A = np.uint64(0x9E3779B97F4A7C15)
_MIX_B = np.uint64(0xBF58476D1CE4E5B9)
ROLL = 0xD6E8FEB86659FD93
ROLL_INVERSE = pow(ROLL, -1, 1 << 64)
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


@dataclass
class Texts:
    """Texts laid end to end: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


@dataclass
class Words:
    """Words of a batch in order; text i has words ``first[i]`` to ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """View a string or binary column as texts; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(raw[at[0] : at[-1]], at - at[0])


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each.

    A single longer text makes a run of its own.
    """
    texts = texts_of(batch.column(column))
    a = 0
    while a < len(texts):
        b = int(np.searchsorted(texts.offsets, texts.offsets[a] + size, side="right")) - 1
        b = min(max(b, a + 1), len(texts))
        lo, hi = texts.offsets[a], texts.offsets[b]
        yield batch.slice(a, b - a), Texts(texts.data[lo:hi], texts.offsets[a : b + 1] - lo)
        a = b


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A copy with A-Z in lower case."""
    upper = (data - np.uint8(65)) < np.uint8(26)
    return data + upper.view(np.uint8) * np.uint8(32)


def only_words(data: np.ndarray) -> np.ndarray:
    """A copy with A-Z in lower case and a space for every ASCII character but letters and digits."""
    return _PLAIN[data]


def split_words(texts: Texts) -> Words:
    """Find the words of every text."""
    inside = ~_SPACE[texts.data]
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[0] = edge[-1] = True
    edge[texts.offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, texts.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = (x ^ (x >> np.uint64(31))) * _MIX_B
    return x ^ (x >> np.uint64(29))


def eight_bytes(data: np.ndarray, order: str = "<") -> np.ndarray:
    """At each position, the next eight bytes as a 64-bit number; zeros follow the end."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    return np.ndarray((len(data) + 1,), np.dtype(f"{order}u8"), padded, strides=(1,))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hashes of the byte strings ``data[start:end]``, eight bytes at a time."""
    eight = eight_bytes(data)
    size = end - start
    h = (size + seed).astype(np.uint64) * _MIX_A
    h = mix((h ^ (eight[start] & _MASKS[np.minimum(size, 8)])) * _MIX_A)
    rest = np.flatnonzero(size > 8)
    done = 8
    while len(rest):
        left = size[rest] - done
        piece = eight[start[rest] + done] & _MASKS[np.minimum(left, 8)]
        h[rest] = mix((h[rest] ^ piece) * _MIX_A)
        rest = rest[left > 8]
        done += 8
    return h


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive hashes, by prefix sums.

    The result has ``len(hashes) - width + 1`` values, or none.
    """
    n = len(hashes)
    if n < width:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers(ROLL, n), out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * powers(ROLL_INVERSE, n - width + 1))


def whole_windows(words: Words, width: int) -> np.ndarray:
    """For every run of ``width`` words, whether it lies in one text."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, bool)
    last = np.repeat(words.first[1:], words.counts)[:n]
    return np.arange(width, n + width) <= last


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values, in log2(width) passes."""
    if len(values) < width:
        return values[:0]
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out
