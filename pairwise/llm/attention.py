"""A small causal self-attention language model over subword ids, in numpy.

Ids are embedded by how typical they are of each of a few clusters of texts,
and by whether they end a word. One attention head looks back over a window and
mixes the embeddings it attends to; from that and the current id the model
weighs a number of id distributions, whose mixture predicts the next id.

All that is kept by id comes from :meth:`Clusters.counts` and from
:class:`Training`, which can be added up over any number of texts. The head's
weights, a few hundred numbers, are trained on some texts first and then by
every task on its own texts; the tasks' weights are averaged.

Texts are scored in overlapping windows: each window predicts only the ids of
its second half, so every id is scored once and has at least half a window of
context (fewer only at the start of a text).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WINDOW = 32
_HALF = WINDOW // 2
CLUSTERS = 8
_WIDTH = CLUSTERS + 1
_KEYS = 4
_BOUND = 30
#: Windows that go through the model together.
_AT_ONCE = 1024


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def _row_sums(x: np.ndarray) -> np.ndarray:
    """Sums over the short last axis, which a matrix product adds up fastest."""
    return (x.reshape(-1, x.shape[-1]) @ np.ones((x.shape[-1], 1), x.dtype)).reshape(*x.shape[:-1], 1)


def windows(ids: np.ndarray, lengths: np.ndarray, start_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ids, the ids to predict from their second halves (-1: none), and each window's text.

    A text is preceded by half a window of ``start_id``.
    """
    per_text = -(-lengths // _HALF)
    text = np.repeat(np.arange(len(lengths)), per_text)
    # All texts in one line of half windows, each after two of ``start_id``; windows are views of it.
    before = WINDOW // _HALF
    block = np.cumsum(per_text + before) - per_text - before
    line = np.full((int((per_text + before).sum()) + before + 1, _HALF), -1, np.int32)
    for k in range(before):
        line[block + k] = start_id
    line = line.ravel()
    begin = np.cumsum(lengths) - lengths
    line[np.arange(len(ids)) + np.repeat((block + before) * _HALF - begin, lengths)] = ids
    views = np.lib.stride_tricks.sliding_window_view(line, WINDOW + _HALF)[::_HALF]
    own = np.arange(len(text)) + before * text
    return np.maximum(views[own, _HALF - 1 : -1], 0), views[own, -_HALF:], text


def distributions(counts: np.ndarray) -> np.ndarray:
    """Each column of counts as probabilities, smoothed by all columns together."""
    overall = counts.sum(axis=1, keepdims=True) + 0.1
    counts = counts + overall / overall.sum() * 100
    return (counts / counts.sum(axis=0)).astype(np.float32)


@dataclass
class Clusters:
    """Probability of each id in each cluster of texts, and the clusters' shares of the texts."""

    table: np.ndarray
    share: np.ndarray

    @classmethod
    def find(cls, ids: np.ndarray, lengths: np.ndarray, size: int, seed: int = 2) -> Clusters:
        """Cluster some texts by expectation maximisation."""
        text = np.repeat(np.arange(len(lengths)), lengths)
        overall = np.bincount(ids, minlength=size) + 0.1
        overall /= overall.sum()
        belief = np.random.default_rng(seed).dirichlet(np.full(CLUSTERS, 0.3), len(lengths))
        for _ in range(25):
            table = np.stack([np.bincount(ids, belief[text, c], size) for c in range(CLUSTERS)], axis=1) + overall[:, None] * 50
            found = cls(table / table.sum(axis=0), belief.mean(axis=0))
            belief = found.belief(ids, lengths)
        return found

    def belief(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of each cluster for each text; no text is without ids."""
        logs = np.log(self.table)
        begin = np.cumsum(lengths) - lengths
        by_cluster = [np.add.reduceat(np.ascontiguousarray(logs[:, c])[ids], begin) for c in range(CLUSTERS)]
        return _softmax(np.stack(by_cluster, axis=1) + np.log(self.share + 1e-3))

    def counts(self, ids: np.ndarray, lengths: np.ndarray, ends_word: np.ndarray, start_id: int) -> np.ndarray:
        """Occurrences of each id by cluster, within words and after a word's end."""
        after = ends_word[np.concatenate([[start_id], ids[:-1]])] > 0
        belief = self.belief(ids, lengths)
        key, size = ids * 2 + after, len(ends_word)
        by_cluster = [np.bincount(key, np.repeat(belief[:, c], lengths), 2 * size).reshape(size, 2) for c in range(CLUSTERS)]
        return np.concatenate(by_cluster, axis=1)


@dataclass
class AttentionModel:
    """Embedding and mixture tables by id, and the head's weights."""

    embedding: np.ndarray
    mixture: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, own: np.ndarray):
        e = self.embedding.take(own.ravel(), axis=0).reshape(*own.shape, _WIDTH)
        w = self.weights
        late = e[:, -_HALF:].reshape(-1, _WIDTH)
        # Queries times keys, both products of embeddings, in one step.
        q = (late @ (w["query"] @ w["key"].T)).reshape(len(own), _HALF, _WIDTH)
        # Scores within bounds have finite exponentials, so no row needs a shift of its own.
        attention = q @ e.transpose(0, 2, 1)
        np.clip(attention, -_BOUND, _BOUND, out=attention)
        attention += self._places()
        np.exp(attention, out=attention)
        total = _row_sums(attention)
        seen = (attention @ e / total).reshape(-1, _WIDTH)
        share = late @ w["out"][:_WIDTH]
        share += seen @ w["out"][_WIDTH:]
        share += w["bias"]
        np.clip(share, -_BOUND, _BOUND, out=share)
        np.exp(share, out=share)
        share /= _row_sums(share)
        return e, attention, total, seen, share.reshape(len(own), _HALF, -1)

    def _places(self) -> np.ndarray:
        """Bias by distance; later positions are masked."""
        distance = np.arange(_HALF, WINDOW)[:, None] - np.arange(WINDOW)[None, :]
        return np.where(distance >= 0, np.clip(self.weights["distance"], -_BOUND, _BOUND)[np.maximum(distance, 0)], -1e9).astype(np.float32)

    def log10(self, ids: np.ndarray, lengths: np.ndarray, start_id: int) -> np.ndarray:
        """Log10 probability of every id, given those before it in its run."""
        own, goal, _ = windows(ids, lengths, start_id)
        out = np.zeros(goal.shape)
        for a in range(0, len(own), _AT_ONCE):
            p = self._forward(own[a : a + _AT_ONCE])[-1]
            p *= self._mixture_of(goal[a : a + _AT_ONCE])
            out[a : a + _AT_ONCE] = np.log10(np.maximum(_row_sums(p)[:, :, 0], 1e-30))
        return out[goal >= 0]

    @classmethod
    def fit(
        cls,
        counts: np.ndarray,
        ids: np.ndarray,
        lengths: np.ndarray,
        ends_word: np.ndarray,
        start_id: int,
        steps: int = 400,
        seed: int = 2,
    ) -> AttentionModel:
        """Embed ids by the clusters' ``counts`` over all texts, and train the head on the given texts.

        Head and mixture are only a start for :class:`Training` over all texts.
        """
        rng = np.random.default_rng(seed)
        counts = counts.astype(np.float64)
        overall = counts.sum(axis=1) + 0.1
        overall /= overall.sum()
        table = counts[:, ::2] + counts[:, 1::2] + overall[:, None] * 50
        odds = np.clip(np.log(table / table.sum(axis=0) / overall[:, None]), -3, 3)
        embedding = np.concatenate([odds, ends_word[:, None]], axis=1).astype(np.float32)
        # Each cluster has one distribution within words and one after a word's end.
        parts = 2 * CLUSTERS
        weights = {
            "query": rng.normal(0, 0.1, (_WIDTH, _KEYS)),
            "key": rng.normal(0, 0.1, (_WIDTH, _KEYS)),
            "distance": np.zeros(WINDOW),
            "out": np.zeros((2 * _WIDTH, parts)),
            "bias": np.zeros(parts),
        }
        for c in range(CLUSTERS):
            weights["out"][_WIDTH + c, 2 * c : 2 * c + 2] = 2
        weights["out"][CLUSTERS, ::2], weights["out"][CLUSTERS, 1::2] = -2, 2
        model = cls(embedding, distributions(counts), {n: w.astype(np.float32) for n, w in weights.items()})
        own, goal, _ = windows(ids, lengths, start_id)
        training = Training(model)
        for step in range(1, steps + 1):
            pick = rng.integers(len(own), size=min(512, len(own)))
            training.step(own[pick], goal[pick], 0.02)
            if step % 50 == 0:
                model.mixture = distributions(training.gathered())
                training.gathered()[:] *= 0.5
        return model

    def _owners(self, share: np.ndarray, goal: np.ndarray) -> np.ndarray:
        joint = self._mixture_of(goal)
        joint *= share
        joint /= np.maximum(_row_sums(joint), 1e-30)
        return joint

    def _mixture_of(self, goal: np.ndarray) -> np.ndarray:
        return self.mixture.take(np.maximum(goal, 0).ravel(), axis=0).reshape(*goal.shape, -1)

    def gradients(self, own: np.ndarray, goal: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Slopes of the mean log probability, and each distribution's share of the ids to predict."""
        e, attention, total, seen, share = self._forward(own)
        valid = goal >= 0
        owner = self._owners(share, goal)
        up = owner - share
        up *= valid[:, :, None] / np.float32(valid.sum())
        up = up.reshape(-1, share.shape[2])
        late = e[:, -_HALF:].reshape(-1, _WIDTH)
        back = up @ self.weights["out"][_WIDTH:].T
        back /= total.reshape(-1, 1)
        # A key matters by what attending to it adds to the part of the texts seen already.
        score = back.reshape(len(own), _HALF, _WIDTH) @ e.transpose(0, 2, 1)
        score -= _row_sums(back * seen).reshape(len(own), _HALF, 1)
        score *= attention
        # Queries and keys are products of embeddings, so one product of embeddings serves both slopes.
        both = late.T @ (score @ e).reshape(-1, _WIDTH)
        by_place = np.ones(len(own), np.float32) @ score.reshape(len(own), -1)
        distance = np.arange(_HALF, WINDOW)[:, None] - np.arange(WINDOW)[None, :]
        slopes = {
            "out": np.concatenate([late.T @ up, seen.T @ up]),
            "bias": up.sum(axis=0),
            "query": both @ self.weights["key"],
            "key": both.T @ self.weights["query"],
            "distance": np.bincount(np.maximum(distance, 0).ravel(), by_place, WINDOW).astype(np.float32),
        }
        return slopes, owner


class Training:
    """Trains a model's head on windows of texts, and gathers how the mixture's distributions share the ids."""

    def __init__(self, model: AttentionModel):
        self.model = model
        self._gathered = np.zeros(model.mixture.shape)
        self._held: list[tuple[np.ndarray, np.ndarray]] = []
        self.steps = self.windows = 0
        self._slope = {n: [np.zeros_like(w), np.zeros_like(w)] for n, w in model.weights.items()}

    def step(self, own: np.ndarray, goal: np.ndarray, rate: float) -> None:
        """One step of Adam."""
        slopes, owner = self.model.gradients(own, goal)
        self.steps += 1
        self.windows += len(own)
        for n, g in slopes.items():
            mean, square = self._slope[n]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            self.model.weights[n] += rate * (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-8)
        valid = goal >= 0
        self._held.append((goal[valid], np.ascontiguousarray(owner[valid].T)))
        if len(self._held) >= 16:
            self.gathered()

    def gathered(self) -> np.ndarray:
        """By id and distribution, the occurrences predicted so far."""
        if self._held:
            target, owner = (np.concatenate(x, axis=-1) for x in zip(*self._held))
            for k, share in enumerate(owner):
                self._gathered[:, k] += np.bincount(target, share, len(self._gathered))
            self._held = []
        return self._gathered

    def learn(self, ids: np.ndarray, lengths: np.ndarray, start_id: int, rate: float = 0.002) -> None:
        """Go through whole texts once."""
        own, goal, _ = windows(ids, lengths, start_id)
        for a in range(0, len(own), _AT_ONCE):
            self.step(own[a : a + _AT_ONCE], goal[a : a + _AT_ONCE], rate)
