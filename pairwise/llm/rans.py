"""Range asymmetric numeral coding of token ids with a static frequency table.

A block codes a run of ids in interleaved lanes: id ``t * lanes + k`` is step
``t`` of lane ``k``, and one numpy operation advances all lanes. Every
``SEGMENT`` steps the decoder's state is kept as a checkpoint, with the
position in the word stream and a checksum of the segment's ids, so any
segment can be decoded by itself and is verified when it is.

Block layout, little-endian: magic ``TRB1``; uint32 ids, lanes, segments and
words; per segment uint32 position in the words, uint32 CRC-32 of its ids as
uint32 values and ``lanes`` uint64 states; then the uint32 words.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TRB1"
#: Frequencies of a table add up to ``1 << SCALE``.
SCALE = 18
MAX_LANES = 4096
SEGMENT = 64
_HEAD = struct.Struct("<4s4I")
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE)


class FrequencyTable:
    """Frequencies of ids scaled to ``1 << SCALE``; every counted id keeps at least 1."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        if int(self.frequencies.sum()) != 1 << SCALE:
            raise ValueError("frequencies do not add up to the scale")
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.slots = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Scale counts by largest remainders; ``counts`` needs one positive entry."""
        counts = np.asarray(counts, dtype=np.float64)
        seen = np.flatnonzero(counts)
        if not 0 < len(seen) <= 1 << SCALE:
            raise ValueError(f"between 1 and {1 << SCALE} different ids can be coded")
        share = counts[seen] / counts.sum() * ((1 << SCALE) - len(seen))
        whole = np.floor(share).astype(np.int64)
        short = (1 << SCALE) - len(seen) - int(whole.sum())
        whole[np.argsort(whole - share, kind="stable")[:short]] += 1
        out = np.zeros(len(counts), np.int64)
        out[seen] = whole + 1
        return cls(out)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Code a run of ids; each must have a frequency in ``table``."""
    n = len(ids)
    lanes = min(MAX_LANES, max(1, n // SEGMENT))
    steps = -(-n // lanes)
    x = np.full(lanes, _LOW)
    chunks, states, left = [], [], []
    written = 0
    for t in range(steps - 1, -1, -1):
        row = ids[t * lanes : (t + 1) * lanes]
        f, start = table.frequencies[row], table.starts[row]
        if not f.all():
            raise ValueError("an id is not in the frequency table")
        y = x[: len(row)]
        full = y >= f << np.uint64(63 - SCALE)
        if full.any():
            chunks.append(y[full].astype(np.uint32))
            written += len(chunks[-1])
            y = np.where(full, y >> _WORD, y)
        whole = y // f
        x[: len(row)] = (whole << _SCALE) + (y - whole * f) + start
        if t % SEGMENT == 0:
            states.append(x.copy())
            left.append(written)
    words = np.concatenate(chunks[::-1]) if chunks else np.zeros(0, np.uint32)
    parts = [_HEAD.pack(MAGIC, n, lanes, len(states), len(words))]
    for k, (state, ahead) in enumerate(zip(reversed(states), reversed(left))):
        segment = ids[k * SEGMENT * lanes : (k + 1) * SEGMENT * lanes]
        parts += [struct.pack("<2I", written - ahead, _checksum(segment)), state.astype("<u8").tobytes()]
    return b"".join([*parts, words.astype("<u4").tobytes()])


def decode_block(block: bytes, table: FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of segments ``first`` to ``last`` (excluded; by default all)."""
    magic, n, lanes, segments, n_words = _HEAD.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a block of coded ids")
    entry = 8 + 8 * lanes
    words = np.frombuffer(block, "<u4", n_words, _HEAD.size + segments * entry)
    out = []
    for k in range(first, segments if last is None else min(last, segments)):
        at, checksum = struct.unpack_from("<2I", block, _HEAD.size + k * entry)
        x = np.frombuffer(block, "<u8", lanes, _HEAD.size + k * entry + 8).astype(np.uint64)
        low, high = k * SEGMENT * lanes, min((k + 1) * SEGMENT * lanes, n)
        ids = np.empty(high - low, np.uint32)
        for a in range(0, high - low, lanes):
            y = x[: min(lanes, high - low - a)]
            slot = y & np.uint64((1 << SCALE) - 1)
            row = table.slots[slot]
            ids[a : a + len(row)] = row
            y = table.frequencies[row] * (y >> _SCALE) + slot - table.starts[row]
            short = np.flatnonzero(y < _LOW)
            if len(short):
                y[short] = (y[short] << _WORD) | words[at : at + len(short)]
                at += len(short)
            x[: len(row)] = y
        if _checksum(ids) != checksum:
            raise ValueError(f"segment {k} of a block of coded ids is damaged")
        out.append(ids)
    return np.concatenate(out) if out else np.zeros(0, np.uint32)
