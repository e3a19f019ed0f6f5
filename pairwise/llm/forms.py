"""Memory of word forms: texts repeat their words, so each form is encoded once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from pairwise.llm.spans import ranges


class FormMemory:
    """Ids of known forms by hash, for one worker; starts anew beyond ``most`` forms."""

    def __init__(self, most: int = 2_000_000):
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def ids(
        self, hashes: np.ndarray, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a sequence of forms, and the number of ids of each.

        ``encode`` gets the positions of forms not yet known and returns their
        ids, one form after another, and the number of ids of each.
        """
        distinct, which = np.unique(hashes, return_inverse=True)
        # Any position of a form will do, and unlike the first one it needs no stable sort.
        sample = np.empty(len(distinct), np.int64)
        sample[which] = np.arange(len(hashes))
        if len(self.hashes) > self.most:
            self._forget()
        found = np.searchsorted(self.hashes, distinct)
        known = found < len(self.hashes)
        known[known] = self.hashes[found[known]] == distinct[known]
        new = np.flatnonzero(~known)
        if len(new):
            ids, length = encode(sample[new])
            at = len(self.pool) + np.cumsum(length) - length
            self.pool = np.concatenate([self.pool, ids.astype(np.uint32)])
            both = np.concatenate([self.hashes, distinct[new]])
            order = np.argsort(both, kind="stable")
            self.hashes = both[order]
            self.at = np.concatenate([self.at, at])[order]
            self.length = np.concatenate([self.length, length])[order]
            found = np.searchsorted(self.hashes, distinct)
        length = self.length[found][which]
        return self.pool[ranges(self.at[found][which], length)], length
