"""Suffix sorting by hash comparison.

Polynomial prefix hashes tell in constant time whether two stretches are equal.
Binary search over the length of the common extension, in blocks of eight bytes,
then finds the block in which two suffixes differ, so a comparison takes a
logarithmic number of steps. A merge sort of such comparisons orders the
suffixes; of those whose hashes agree over the whole length only one takes part,
and the others follow it. Equal neighbours are verified byte by byte, so a hash
collision cannot join different strings.
"""

from __future__ import annotations

import numpy as np

from pairwise.llm.spans import ranges
from pairwise.llm.textbatch import ROLL, ROLL_INVERSE, eight_bytes, powers


class Suffixes:
    """Suffixes of ``data``, compared on their first ``limit`` bytes, which are eight at least."""

    def __init__(self, data: np.ndarray, limit: int):
        if limit < 8:
            raise ValueError("limit must be at least 8")
        self.limit = limit
        self.data = np.concatenate([data, np.zeros(limit + 1, np.uint8)])
        self.eight = eight_bytes(self.data, ">").astype(np.uint64)
        values = (self.data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        values ^= values >> np.uint64(32)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(ROLL, len(values)), out=self.sums[1:])
        self.unroll = powers(ROLL_INVERSE, len(values))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whole blocks of eight bytes that suffixes ``a`` and ``b`` have in common before ``limit``."""
        low = np.zeros(len(a), np.int64)
        ua, ub, sa, sb = self.unroll[a], self.unroll[b], self.sums[a], self.sums[b]
        most = (self.limit - 1) // 8
        step = 1 << most.bit_length() >> 1
        while step:
            blocks = np.minimum(low + step, most)
            same = (self.sums[a + 8 * blocks] - sa) * ua == (self.sums[b + 8 * blocks] - sb) * ub
            low = np.where(same, blocks, low)
            step >>= 1
        return low

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before suffix ``b``; False for equal ones."""
        at = np.minimum(8 * self.common(a, b), self.limit - 8)
        return self.eight[a + at] < self.eight[b + at]

    def sort(self, starts: np.ndarray) -> np.ndarray:
        """``starts`` in the order of their suffixes; stable."""
        whole = (self.sums[starts + self.limit] - self.sums[starts]) * self.unroll[starts]
        by_hash = np.argsort(whole, kind="stable")
        whole = whole[by_hash]
        first = np.flatnonzero(np.concatenate([[True], whole[1:] != whole[:-1]])[: len(whole)])
        size = np.diff(np.append(first, len(whole)))
        leads = starts[by_hash[first]]
        number = np.zeros(len(self.data), np.int64)
        number[leads] = np.arange(len(leads))
        ranked = number[self._merge_sort(leads)]
        return starts[by_hash[ranges(first[ranked], size[ranked])]]

    def _merge_sort(self, starts: np.ndarray) -> np.ndarray:
        """``starts`` in the order of their suffixes.

        The first eight bytes are sorted as numbers. Runs that agree in them
        are merge sorted, all runs at once: an element's place in a merge is
        its own rank plus its rank among the other half, found by bisection.
        """
        head = self.eight[starts]
        order = np.argsort(head, kind="stable")
        out, head = starts[order], head[order]
        new = np.flatnonzero(np.diff(head, prepend=head[:1] ^ np.uint64(1)))
        size = np.diff(np.append(new, len(head)))
        begin, size = np.repeat(new, size), np.repeat(size, size)
        some = np.flatnonzero(size > 1)
        begin, size = begin[some], size[some]
        width = 1
        while len(some):
            rank = some - begin
            half = rank // width
            other = begin + (half ^ 1) * width
            low = np.minimum(other, begin + size)
            high = np.minimum(other + width, begin + size)
            base, right = low.copy(), half & 1 == 1
            mine = out[some]
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) >> 1
                theirs, own, r = out[middle], mine[open_], right[open_]
                # Of equal suffixes, those of the left half stay first.
                first = np.where(r, own, theirs)
                second = np.where(r, theirs, own)
                less = self.before(first, second)
                ahead = np.where(r, ~less, less)
                low[open_] = np.where(ahead, middle + 1, low[open_])
                high[open_] = np.where(ahead, high[open_], middle)
            place = begin + (half & ~1) * width + rank % width + low - base
            out[place] = mine
            width *= 2
            going = size > width
            some, begin, size = some[going], begin[going], size[going]
        return out

    def equal_to_next(self, order: np.ndarray) -> np.ndarray:
        """For each suffix but the last, whether the next agrees in all ``limit`` bytes, verified."""
        a, b = order[:-1], order[1:]
        same = np.arange(len(a))
        for k in [*range(0, self.limit - 8, 8), self.limit - 8]:
            same = same[self.eight[a[same] + k] == self.eight[b[same] + k]]
        out = np.zeros(len(a), bool)
        out[same] = True
        return out
