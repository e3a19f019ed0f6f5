"""Benchmark passages in a corpus, verbatim or rephrased, by latent semantic retrieval.

1. Texts are cut into overlapping passages, each twice as long as the longest
   benchmark item, so that every occurrence of an item lies in one of them.
   Passages are vectors of TF-IDF weights over the words of the benchmark; the
   frequencies are those of the whole corpus.
2. A randomised SVD finds the main directions of these vectors: every task
   multiplies its passages with a random matrix and back, and the small
   products are added up.
3. In that space every passage is compared with every item by cosine, one
   matrix product for a batch of passages. An item that is copied often has
   words of little weight, which the words around a copy can outweigh. So a
   passage is a candidate too if it holds that share of the item's vector,
   whatever else it holds.
4. A candidate is confirmed if enough of the item's words follow in order in the
   passage (longest common subsequence) and enough of its answer words, the
   rarest ones, are there. Both are looked for in stretches that suit the
   item's own length, so that words scattered over a long passage do not add up.

All that is sent to tasks has the size of the benchmark, which is worked on in
blocks of at most ``BLOCK`` items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairwise.llm.spans import ranges
from pairwise.llm.sums import sum_over_texts
from pairwise.llm.textbatch import Texts, hash_spans, only_words, slices, split_words, texts_of

#: Benchmark items that share a latent space.
BLOCK = 1000
#: Words in a larger share of passages than this are counted in a dense matrix.
COMMON = 0.02
ANSWER_WORDS = 5
_TABLE_BITS = 20
#: Words of passages that are compared with items together, by half their length.
_WORDS_AT_ONCE = 1 << 18
LEAK = T.ArrayType(
    T.StructType().add("item_id", "long").add("cosine", "double").add("in_order", "double").add("answer", "double")
)


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words without ASCII punctuation, and where each text's words begin."""
    plain = Texts(only_words(texts.data), texts.offsets)
    words = split_words(plain)
    return hash_spans(plain.data, words.start, words.end), words.first


class Terms:
    """Numbers of the benchmark's words; other words have none."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self._slot(self.hashes)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known words, and their numbers."""
        place = np.flatnonzero(self.table[self._slot(hashes)])
        term = np.minimum(np.searchsorted(self.hashes, hashes[place]), len(self.hashes) - 1)
        known = self.hashes[term] == hashes[place]
        return place[known], term[known]


@dataclass
class Passages:
    """Known words of a batch by passage: passage number and term, in order of passage."""

    passage: np.ndarray
    term: np.ndarray
    text: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, first: np.ndarray, terms: Terms, stride: int) -> Passages:
        """Passages start every ``stride`` words and are twice as long."""
        counts = np.diff(first)
        number = np.maximum(-(-counts // stride) - 1, counts > 0)
        text = np.repeat(np.arange(len(counts)), number)
        begins = np.cumsum(number) - number
        start = first[text] + (np.arange(len(text)) - begins[text]) * stride
        place, term = terms.find(hashes)
        own = np.searchsorted(first, place, side="right") - 1
        step = (place - first[own]) // stride
        late, early = np.minimum(step, number[own] - 1), np.maximum(step - 1, 0)
        twice = early < late
        passage = np.concatenate([begins[own] + late, (begins[own] + early)[twice]])
        order = np.argsort(passage, kind="stable")
        return cls(passage[order], np.concatenate([term, term[twice]])[order], text, start)

    def project(self, space: Space, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passages with known words, their TF-IDF vectors multiplied by ``basis``, and the vectors' lengths."""
        new = np.diff(self.passage, prepend=-1) > 0
        row, scaled = np.cumsum(new) - 1, basis * space.weight[:, None]
        dense, (rare, term) = space.split(row, self.term, int(new.sum()))
        rows = dense @ scaled[space.frequent]
        if len(rare):
            heads = np.flatnonzero(np.diff(rare, prepend=-1))
            rows[rare[heads]] += np.add.reduceat(scaled[term], heads, axis=0)
        # A repeated word counts with the root of its occurrences, as part of the norm.
        size = np.sqrt(np.bincount(row, space.weight[self.term] ** 2, len(rows))).astype(np.float32)
        return self.passage[new], rows, size


@dataclass
class Space:
    """Weights of the terms, and which of them are frequent."""

    weight: np.ndarray
    frequent: np.ndarray

    @classmethod
    def of(cls, frequency: np.ndarray, number: float) -> Space:
        """Inverse document frequencies plus one: a word in every passage still has weight."""
        weight = 1 + np.log((number + 1) / (frequency + 1))
        return cls(weight.astype(np.float32), np.flatnonzero(frequency > max(10, COMMON * number)))

    def split(self, row: np.ndarray, term: np.ndarray, rows: int) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Occurrences of the frequent terms by row, and row and term of each other occurrence."""
        column = np.full(len(self.weight), -1)
        column[self.frequent] = np.arange(len(self.frequent))
        place = column[term]
        often, width = place >= 0, len(self.frequent)
        dense = np.bincount(row[often] * width + place[often], minlength=rows * width)
        return dense.reshape(rows, width).astype(np.float32), (row[~often], term[~often])


def in_order(passages: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of each row pair; zeros match nothing."""
    best = np.zeros((len(passages), passages.shape[1] + 1), np.int16)
    for k in range(items.shape[1]):
        word = items[:, k : k + 1]
        step = best[:, :-1] + ((passages == word) & (word != 0))
        best[:, 1:] = np.maximum.accumulate(np.maximum(best[:, 1:], step), axis=1)
    return best[:, -1]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    least_cosine: float = 0.4,
    least_in_order: float = 0.7,
    least_answer: float = 0.6,
) -> DataFrame:
    """``row`` (a struct of all columns) and ``leaks``, the benchmark items found in the text.

    ``benchmark`` has ``item_id`` and ``text``; items without words are left
    out. ``in_order`` and ``answer`` are shares of the item's words and answer
    words. ``cosine`` is below ``least_cosine`` where other words of the passage
    outweigh an item that it holds. Null and empty texts, and any text if the benchmark is empty, have
    no leaks.
    """
    texts = docs.select(F.lower(F.col(f"`{text_column}`")).alias("text"))
    models = []
    items = benchmark.filter("text is not null").select(F.col("item_id").cast("bigint"), F.lower("text").alias("text")).orderBy("item_id", "text")
    held: list = []
    for item in items.toLocalIterator():
        held.append(item)
        if len(held) == BLOCK:
            models.append(_fit(texts, held))
            held = []
    if held:
        models.append(_fit(texts, held))
    shared = docs.sparkSession.sparkContext.broadcast([m for m in models if m is not None])
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    given = docs.select(row.alias("row"), F.lower(F.col(f"`{text_column}`")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(
            pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("in_order", pa.float64()), ("answer", pa.float64())])
        )
        for batch in batches:
            for rows, part in slices(batch, "text"):
                found: list[dict] = [{} for _ in range(len(part))]
                hashes, first = _words(part)
                for model in shared.value:
                    for text, item, *scores in model.search(hashes, first, least_cosine, least_in_order, least_answer):
                        if scores[1] > found[text].get(item, (0, 0, 0))[1]:
                            found[text][item] = scores
                leaks = [[(i, *s) for i, s in sorted(f.items())] for f in found]
                names = ("item_id", "cosine", "in_order", "answer")
                yield pa.record_batch([rows.column("row"), pa.array([[dict(zip(names, x)) for x in l] for l in leaks], kind)], ["row", "leaks"])

    return given.mapInArrow(run, T.StructType().add("row", given.schema["row"].dataType).add("leaks", LEAK))


@dataclass
class LatentIndex:
    """Benchmark items in the latent space (unit vectors and lengths), with their words for confirmation."""

    terms: Terms
    space: Space
    basis: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    words: np.ndarray
    sizes: np.ndarray
    answers: np.ndarray

    def search(self, hashes, first, least_cosine, least_in_order, least_answer):
        """Confirmed leaks: text, item id, cosine, shares of words in order and of answer words."""
        stride = self.words.shape[1]
        passages = Passages.of(hashes, first, self.terms, stride)
        which, rows, _ = passages.project(self.space, self.basis)
        length = np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
        padded = np.concatenate([hashes, np.zeros(2 * stride, np.uint64)])
        for a in range(0, len(rows), 4096):
            along, own_length = rows[a : a + 4096] @ self.vectors.T, length[a : a + 4096]
            near, item = np.nonzero(along >= least_cosine * np.minimum(own_length, self.lengths))
            cosine = along / own_length
            at_once = max(1, _WORDS_AT_ONCE // stride)
            for b in range(0, len(near), at_once):
                n, i = near[b : b + at_once], item[b : b + at_once]
                start = passages.first[which[a + n]]
                text = passages.text[which[a + n]]
                own = padded[start[:, None] + np.arange(2 * stride)]
                own[np.arange(2 * stride) >= (first[text + 1] - start)[:, None]] = 0
                for pair, stretch, width in _stretches(own, self.sizes[i], stride):
                    answer = self.answers[i[pair]]
                    there = ((stretch[:, None, :] == answer[:, :, None]) & (answer != 0)[:, :, None]).any(axis=2).sum(axis=1)
                    there = there / np.maximum((answer != 0).sum(axis=1), 1)
                    some = np.flatnonzero(there >= least_answer)
                    k = pair[some]
                    order = in_order(stretch[some], self.words[i[k], :width]) / self.sizes[i[k]]
                    for j in np.flatnonzero(order >= least_in_order):
                        near_cosine = float(cosine[n[k[j]], i[k[j]]])
                        yield int(text[k[j]]), int(self.ids[i[k[j]]]), near_cosine, float(order[j]), float(there[some[j]])


def _stretches(passages: np.ndarray, sizes: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Cut passages of ``2 * most`` words into overlapping stretches for items of the given sizes.

    Gives the passage of each stretch, the stretches, and half their length: a
    power of two of at least one and a half times the item, or ``most``. Any
    run of that half length lies in one stretch.
    """
    widths = np.minimum(1 << np.ceil(np.log2(1.5 * sizes)).astype(np.int64), most)
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        starts = np.arange(0, max(1, 2 * most - width), width)
        padded = np.pad(passages[own], ((0, 0), (0, starts[-1] + 2 * width - 2 * most)))
        cut = padded[:, starts[:, None] + np.arange(2 * width)]
        yield np.repeat(own, len(starts)), cut.reshape(-1, 2 * width), width


def _fit(texts: DataFrame, items: list, seed: int = 5) -> LatentIndex | None:
    """Weigh the items' words by the corpus and find the latent space of its passages."""
    hashes, first = _words(texts_of(pa.array([r["text"] for r in items], pa.string())))
    sizes = np.diff(first)
    if not len(hashes):
        return None
    terms, stride = Terms(hashes), int(sizes.max())
    n = len(terms.hashes)

    def count(part: Texts, total: np.ndarray) -> None:
        own, at = _words(part)
        passages = Passages.of(own, at, terms, stride)
        total[:, 0] += np.bincount(np.unique(passages.passage * n + passages.term) % n, minlength=n)
        total[:, 1] += len(passages.first)

    frequency = sum_over_texts(texts, count, 2, n)
    number = max(1.0, float(frequency[:, 1].max(initial=0)))
    space = Space.of(frequency[:, 0], number)
    weight = space.weight
    rank = min(n, len(items) + 16)
    rng = np.random.default_rng(seed)
    start = rng.standard_normal((n, rank)).astype(np.float32)

    def multiply(part: Texts, total: np.ndarray) -> None:
        own, at = _words(part)
        passages = Passages.of(own, at, terms, stride)
        which, rows, size = passages.project(space, start)
        if not len(which):
            return
        rows /= size[:, None]
        dense, (rare, term) = space.split(np.searchsorted(which, passages.passage), passages.term, len(which))
        total[space.frequent] += dense.T @ rows * weight[space.frequent, None]
        order = np.argsort(term, kind="stable")
        if len(order):
            heads = np.flatnonzero(np.diff(term[order], prepend=-1))
            total[term[order][heads]] += np.add.reduceat(rows[rare[order]], heads, axis=0) * weight[term[order][heads], None]

    product = sum_over_texts(texts, multiply, rank, n)
    # The items are passages too. They weigh as much as the corpus, so that no item is lost among the main directions.
    items_only = np.zeros_like(product)
    multiply(texts_of(pa.array([r["text"] for r in items], pa.string())), items_only)
    product += items_only * (max(1.0, float(np.linalg.norm(product))) / max(1e-9, float(np.linalg.norm(items_only))))
    basis = np.linalg.qr(product.astype(np.float64))[0].astype(np.float32) if product.any() else start * 0
    text = np.repeat(np.arange(len(items)), sizes)
    own = Passages(text, terms.find(hashes)[1], np.arange(len(items)), first[:-1])
    which, rows, _ = own.project(space, basis)
    vectors, lengths = np.zeros((len(items), rank), np.float32), np.zeros(len(items), np.float32)
    lengths[which] = np.maximum(np.linalg.norm(rows, axis=1), 1e-9)
    vectors[which] = rows / lengths[which, None]
    words = np.zeros((len(items), stride), np.uint64)
    words[text, ranges(np.zeros(len(items), np.int64), sizes)] = hashes
    answers = np.zeros((len(items), ANSWER_WORDS), np.uint64)
    for k in range(len(items)):
        distinct = np.unique(own.term[first[k] : first[k + 1]])
        rarest = distinct[np.argsort(-weight[distinct], kind="stable")][:ANSWER_WORDS]
        answers[k, : len(rarest)] = terms.hashes[rarest]
    good = sizes > 0
    ids = np.array([r["item_id"] for r in items], np.int64)
    return LatentIndex(terms, space, basis, vectors[good], lengths[good], ids[good], words[good], sizes[good], answers[good])
