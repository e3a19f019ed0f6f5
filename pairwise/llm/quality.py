"""Quality rules: statistics of each text, judged by fixed limits and an isolation forest.

The forest splits the space of rule statistics at random until documents stand
alone. Unusual documents are alone after few splits, so a short average path
marks an anomaly. The path length below which a document is rejected is
calibrated on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairwise.llm.sampling import sample_by_class
from pairwise.llm.stored import stored
from pairwise.llm.textbatch import Texts, hash_spans, hash_windows, mix, slices, split_words, whole_windows

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
REPEAT_WIDTH = 8
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words")


def _duplicates(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items have an equal item in the same text, and which have an earlier one."""
    keys = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice | again, again


def text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """The rule statistics of each text; see :func:`rule_statistics`."""
    n = len(texts)
    words = split_words(texts)
    text = words.text_of()
    hashes = hash_spans(texts.data, words.start, words.end)
    upto = lambda flags: np.concatenate([[0], np.cumsum(flags)])
    chars = upto((texts.data & 0xC0) != 0x80)
    symbols = upto(_SYMBOL[texts.data])[texts.offsets]

    window = np.flatnonzero(whole_windows(words, REPEAT_WIDTH))
    twice, _ = _duplicates(text[window], hash_windows(hashes, REPEAT_WIDTH)[window])
    change = np.zeros(len(words) + 1, np.int64)
    change += np.bincount(window[twice], minlength=len(change))
    change -= np.bincount(window[twice] + REPEAT_WIDTH, minlength=len(change))
    in_repeat = np.cumsum(change[:-1]) > 0

    start = np.unique(np.concatenate([texts.offsets[:-1], np.flatnonzero(texts.data == 10) + 1]))
    start = start[start < len(texts.data)]
    line_text = np.searchsorted(texts.offsets, start, side="right") - 1
    end = np.minimum(np.append(start[1:], len(texts.data)), texts.offsets[line_text + 1])
    end -= texts.data[end - 1] == 10
    worded = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    line_text, start, end = line_text[worded], start[worded], end[worded]
    _, again = _duplicates(line_text, hash_spans(texts.data, start, end))
    _, word_again = _duplicates(text, hashes)
    return {
        "n_words": words.counts,
        "word_chars": np.bincount(text, chars[words.end] - chars[words.start], n).astype(np.int64),
        "n_symbols": np.diff(symbols),
        "n_dup_lines": np.bincount(line_text[again], minlength=n),
        "n_repeat_words": np.bincount(text[in_repeat], minlength=n),
        "n_lines": np.bincount(line_text, minlength=n),
        "n_distinct_words": words.counts - np.bincount(text[word_again], minlength=n),
    }


def rule_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and the statistics of each whole text; all are 0 for a null or empty text.

    Words, their characters, symbols (``#*$%&|<>``), lines equal to an earlier
    line, words in eight-word windows found twice or more in the text, lines
    with a word, and distinct words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                found = text_statistics(texts)
                yield pa.record_batch([rows.column("doc_id"), *(found[s] for s in STATISTICS)], ["doc_id", *STATISTICS])

    given = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = given.schema["doc_id"].dataType.simpleString()
    return given.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{s} bigint" for s in STATISTICS))


#: Names of the :func:`features`, in their order.
FEATURES = ["word_length", "symbols", "dup_lines", "repeat_words", "variety"]
#: Rows up to which places in an order are exact; among more, a place is off by one in so many.
_RANKS = 100_000


def features(s: dict[str, np.ndarray]) -> np.ndarray:
    """Statistics as sizes and shares that do not depend on a text's length."""
    words, lines = np.maximum(s["n_words"], 1), np.maximum(s["n_lines"], 1)
    return np.stack(
        [
            s["word_chars"] / words,
            s["n_symbols"] / words,
            s["n_dup_lines"] / lines,
            s["n_repeat_words"] / words,
            # Distinct words fall behind all words by a power of the length.
            np.log(np.maximum(s["n_distinct_words"], 1)) / np.log(words + 1),
        ],
        axis=1,
    )


@dataclass
class IsolationForest:
    """Trees as arrays: split feature and value, and the depth reached at each leaf.

    ``low`` and ``high`` bound what is usual for each feature in good documents;
    the trees see only by how much a document is outside.
    """

    feature: np.ndarray
    value: np.ndarray
    depth: np.ndarray
    levels: int
    low: np.ndarray
    high: np.ndarray
    threshold: float = 0.0

    @classmethod
    def fit(
        cls, x: np.ndarray, low_: np.ndarray, high_: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7
    ) -> IsolationForest:
        """Fit on all rows, by how far their features are outside ``low_`` to ``high_``."""
        rng = np.random.default_rng(seed)
        x = x - np.clip(x, low_, high_)
        levels = int(np.ceil(np.log2(max(2, min(sample, len(x)))))) + 2
        size = (1 << (levels + 1)) - 1
        feature = np.zeros((trees, size), np.int64)
        value = np.full((trees, size), np.inf)
        depth = np.zeros((trees, size))
        for t in range(trees):
            held = {0: x[rng.choice(len(x), min(sample, len(x)), replace=False)]}
            level = {0: 0}
            while held:
                node, rows = held.popitem()
                low, high = rows.min(axis=0), rows.max(axis=0)
                open_ = np.flatnonzero(high > low)
                if level[node] == levels or len(rows) < 2 or not len(open_):
                    # The expected further path of so many rows.
                    m = len(rows)
                    more = 0.0 if m < 2 else 2 * (np.log(m - 1) + 0.5772156649) - 2 * (m - 1) / m if m > 2 else 1.0
                    reached, below = level[node] + more, [node]
                    while below:  # a settled node passes its depth down its left side
                        n = below.pop()
                        depth[t, n] = reached
                        if 2 * n + 1 < size:
                            below.append(2 * n + 1)
                    continue
                f = rng.choice(open_)
                v = rng.uniform(low[f], high[f])
                feature[t, node], value[t, node] = f, v
                left = rows[:, f] <= v
                for child, part in ((2 * node + 1, rows[left]), (2 * node + 2, rows[~left])):
                    if len(part):
                        held[child], level[child] = part, level[node] + 1
        return cls(feature, value, depth, levels, low_, high_)

    def path(self, x: np.ndarray) -> np.ndarray:
        """Average path length of each row over the trees."""
        x = x - np.clip(x, self.low, self.high)
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, value, depth in zip(self.feature, self.value, self.depth):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.levels):
                node = 2 * node + 1 + (x[rows, feature[node]] > value[node])
            total += depth[node]
        return total / len(self.feature)


def _in_order(rows: DataFrame, columns: list[str], places: list[int], n: int) -> np.ndarray:
    """The values at ``places`` of each sorted column of ``n`` rows; above ``_RANKS`` rows, their neighbours.

    Mergeable summaries of bounded size find them, so no task sees all values.
    """
    shares = [(k + 0.5) / n for k in places]
    found = rows.agg(*[F.percentile_approx(c, shares, _RANKS).alias(c) for c in columns]).first()
    return np.array([found[c] for c in columns]).T


def usual_range(good: DataFrame, n: int, usual: float = 0.998) -> tuple[np.ndarray, np.ndarray]:
    """Between which values the middle share ``usual`` of each of the :data:`FEATURES` lies."""
    at = [(n - 1) * q for q in ((1 - usual) / 2, (1 + usual) / 2)]
    places = [k for h in at for k in (int(h), min(int(h) + 1, n - 1))]
    a, b, c, d = _in_order(good, FEATURES, places, n)
    return np.quantile([a, b], at[0] % 1, axis=0), np.quantile([c, d], at[1] % 1, axis=0)


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    per_label: int = 4000,
    most_lost: float = 0.005,
) -> DataFrame:
    """Statistics of every text with ``base_failed``, ``path`` (the forest's) and ``kept``.

    ``labels`` has ``quality`` (1 good, 0 bad) for some ids; the forest is fit
    on up to ``per_label`` documents of each label. What is usual, and the path
    length that rejects a share ``most_lost`` of the good documents, come from
    all labelled good ones. ``base_failed`` marks texts
    under 20 words or with over 30% of their words in repeated windows. Without
    labels only the fixed limits count.
    """
    statistics = stored(rule_statistics(docs, id_column, text_column), "rule-statistics")
    known = labels.select(F.col(id_column).alias("doc_id"), "quality").filter("quality is not null and doc_id is not null")
    sound = "not (n_words < 20 or 100 * n_repeat_words > 30 * n_words)"
    sample = sample_by_class(known, "quality", "doc_id", per_label)
    # The sample has a proven bound, so it is sent to the statistics.
    table = statistics.filter(sound).join(F.broadcast(sample), "doc_id").orderBy("doc_id").toPandas()

    def as_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = features({s: batch.column(s).to_numpy() for s in STATISTICS})
            yield pa.record_batch(list(x.T.copy()), FEATURES)

    good = statistics.filter(sound).join(known.filter("quality = 1"), "doc_id").select(*STATISTICS)
    good = stored(good.mapInArrow(as_features, ", ".join(f"{f} double" for f in FEATURES)), "good-features")
    n, forest = good.count(), None
    if n:
        fitted = IsolationForest.fit(features({s: table[s].to_numpy() for s in STATISTICS}), *usual_range(good, n))

        def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = np.stack([batch.column(f).to_numpy() for f in FEATURES], axis=1)
                yield pa.record_batch([fitted.path(x)], ["path"])

        forest = replace(fitted, threshold=float(_in_order(good.mapInArrow(paths, "path double"), ["path"], [int(most_lost * n)], n)[0, 0]))
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = shared.value
        for batch in batches:
            s = {name: batch.column(name).to_numpy() for name in STATISTICS}
            failed = (s["n_words"] < 20) | (100 * s["n_repeat_words"] > 30 * s["n_words"])
            path = forest.path(features(s)) if forest else np.zeros(batch.num_rows)
            usual = path >= forest.threshold if forest else ~failed
            yield pa.record_batch(
                [*batch.columns, failed, path, ~failed & usual], [*batch.schema.names, "base_failed", "path", "kept"]
            )

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in statistics.schema.fields)
    return statistics.mapInArrow(run, f"{fields}, base_failed boolean, path double, kept boolean")
