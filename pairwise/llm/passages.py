"""Removal of word passages that occur more than once in the corpus.

A window is a run of ``width`` consecutive words of one text. Every word
covered by a window whose words also occur in a row anywhere else, in the same
text or another, is removed. The steps:

1. Each window is represented by its anchor, the run of ``GRAM`` words in it
   with the smallest hash. Equal windows have equal anchors, and neighbouring
   windows mostly share theirs. A count-min sketch of all anchors, merged over
   the partitions, overestimates how often each window occurs.
2. Only windows whose anchor may be repeated are sent on, grouped by anchor,
   and compared exactly by 128 bits of hashes.
3. The repeated windows of each text come back to it by a join on the row's
   key, and the words they cover are cut.

A task sends on at most two copies of the same stretch of text: those two find
each other, which also settles the rest. So a passage that a large part of the
corpus shares costs two rows per task, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairwise.llm.sketch import maybe_repeated, repeat_sketch
from pairwise.llm.spans import by_bucket, covered, ranges, spans_by_row, with_row_key
from pairwise.llm.textbatch import Texts, hash_spans, hash_windows, slices, sliding_min, split_words, whole_windows

#: Words of an anchor.
GRAM = 8
_PLACE = np.uint64((1 << 23) - 1)
#: Windows that a task collects before it sends them on.
_FLUSH = 1 << 19


def _anchored(texts: Texts, width: int):
    """Runs of windows with a common anchor: anchor, first window, windows; and the words' hashes."""
    words = split_words(texts)
    hashes = hash_spans(texts.data, words.start, words.end)
    gram = min(GRAM, width)
    grams = hash_windows(hashes, gram)
    window = np.flatnonzero(whole_windows(words, width))
    place = np.zeros(0, np.int64)
    if len(window) and len(grams) <= int(_PLACE):
        ranked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        place = (sliding_min(ranked, width - gram + 1)[window] & _PLACE).astype(np.int64)
    elif len(window):  # one text of over eight million words: rank by hash, find places by search
        lowest = sliding_min(grams, width - gram + 1)[window]
        order = np.lexsort((np.arange(len(grams)), grams))
        ranked = grams[order]
        place = np.empty(len(window), np.int64)
        for a in range(0, len(window), 1 << 20):
            low = lowest[a : a + (1 << 20)]
            at = np.searchsorted(ranked, low)
            while len(behind := np.flatnonzero(order[at] < window[a : a + (1 << 20)])):
                at[behind] += 1
            place[a : a + (1 << 20)] = order[at]
    begins = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(window, prepend=-2) != 1))
    sizes = np.diff(np.append(begins, len(place)))
    return words, hashes, grams[place[begins]], window[begins], sizes


def _send(buckets: int, held: list) -> pa.RecordBatch:
    """One row per bucket of anchors: runs with their window hashes, or settled runs without."""
    anchor, row, place, size, keys = (np.concatenate(x) for x in zip(*held))
    first = np.cumsum(size) - size
    # Copies of the same run: the third and later ones are known to be repeated.
    content = keys[first] * np.uint64(31) + keys[first + size - 1] * np.uint64(37) + size.astype(np.uint64)
    order = np.lexsort((content, anchor))
    a, c = anchor[order], content[order]
    later = np.zeros(len(a), bool)
    later[2:] = (a[2:] == a[:-2]) & (c[2:] == c[:-2])
    settled = np.zeros(len(a), bool)
    settled[order] = later
    bucket = (anchor % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((settled, bucket))
    columns = []
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(bounds)):
        own = order[bounds[b] : bounds[b + 1]]
        sent = own[~settled[own]]
        values = (anchor[sent], row[own], place[own].astype(np.uint32), size[own].astype(np.uint32))
        columns.append([int(b), *(v.tobytes() for v in values), keys[ranges(first[sent], size[sent])].tobytes()])
    types = [pa.int32(), *[pa.binary()] * 5]
    names = ["bucket", "anchor", "row_key", "place", "size", "keys"]
    return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*columns), types)], names)


def _compare(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_bucket(batches):
            column = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in rows[name]]
            anchors, keys = column("anchor", np.uint64), np.concatenate(column("keys", np.uint64))
            row, place, size = column("row_key", np.int64), column("place", np.uint32), column("size", np.uint32)
            sent = np.concatenate([np.arange(len(r)) < len(a) for r, a in zip(row, anchors)])
            row, place, size = np.concatenate(row), np.concatenate(place).astype(np.int64), np.concatenate(size).astype(np.int64)
            run_of = np.repeat(np.arange(int(sent.sum())), size[sent])
            anchor = np.concatenate(anchors)[run_of]
            order = np.argsort(keys)
            same = (keys[order][1:] == keys[order][:-1]) & (anchor[order][1:] == anchor[order][:-1])
            repeated = np.zeros(len(keys), bool)
            repeated[order[1:][same]] = True
            repeated[order[:-1][same]] = True
            # Neighbouring repeated windows of a run become one span of words.
            new_run = np.diff(run_of, prepend=-1) != 0
            begins = np.flatnonzero(repeated & (new_run | ~np.concatenate([[False], repeated[:-1]])))
            stops = np.flatnonzero(repeated & np.concatenate([(new_run | ~repeated)[1:], [True]]))
            first = np.cumsum(size[sent]) - size[sent]
            of = run_of[begins]
            start = place[sent][of] + begins - first[of]
            yield spans_by_row(
                np.concatenate([row[sent][of], row[~sent]]),
                np.concatenate([start, place[~sent]]),
                np.concatenate([start + stops - begins + width, place[~sent] + size[~sent] - 1 + width]),
            )

    return run


def remove_repeated_passages(docs: DataFrame, width: int = 35, text_column: str = "text") -> DataFrame:
    """Cut the words of every window of ``width`` words that occurs elsewhere too.

    Returns ``row`` (a struct of the other columns, unchanged), ``text`` (the
    kept words joined by one space), ``n_words`` and ``n_removed``. A null or
    empty text has no words and gives an empty text; a text shorter than the
    window is kept whole. Repeated rows are copies of each other like any two
    texts, so both lose their passages.
    """
    spark = docs.sparkSession
    keyed = with_row_key(docs, text_column)

    def anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, texts in slices(batch, "text"):
            yield _anchored(texts, width)[2]

    sketch = repeat_sketch(docs.select(F.col(text_column).alias("text")), anchors)
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                words, hashes, anchor, window, size = _anchored(texts, width)
                some = maybe_repeated(sketch.value, anchor)
                anchor, window, size = anchor[some], window[some], size[some]
                if not len(anchor):
                    continue
                text = np.searchsorted(words.first, window, side="right") - 1
                keys = hash_windows(hashes, width)[ranges(window, size)]
                row = rows.column("row_key").to_numpy(zero_copy_only=False)[text]
                held.append((anchor, row, window - words.first[text], size, keys))
                n += len(keys)
                if n >= _FLUSH:
                    yield _send(buckets, held)
                    held, n = [], 0
        if held:
            yield _send(buckets, held)

    sent = keyed.select("row_key", "text").mapInArrow(
        candidates, "bucket int, anchor binary, row_key binary, place binary, size binary, keys binary"
    )
    spans = (
        sent.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_compare(width), "row_key bigint, spans binary")
        .groupBy("row_key")
        .agg(F.collect_list("spans").alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                words = split_words(texts)
                gone = covered(words.first[:-1], words.counts, rows.column("spans"), len(words))
                start, size = words.start[~gone], (words.end - words.start)[~gone] + 1
                kept = np.append(texts.data, np.uint8(32))[np.minimum(ranges(start, size), len(texts.data))]
                ends = np.cumsum(size)
                kept[ends - 1] = 32
                upto = np.concatenate([[0], np.cumsum(~gone)])[words.first]
                edge = np.concatenate([[0], ends])[upto]
                out = [kept[a : max(a, b - 1)].tobytes() for a, b in zip(edge[:-1].tolist(), edge[1:].tolist())]
                yield pa.record_batch(
                    [rows.column("row"), pa.array(out, pa.binary()).cast(pa.string()), words.counts, words.counts - np.diff(upto)],
                    ["row", "text", "n_words", "n_removed"],
                )

    joined = keyed.join(spans, "row_key", "left").select("row", "text", F.coalesce("spans", F.array()).alias("spans"))
    row_type = keyed.schema["row"].dataType
    schema = T.StructType().add("row", row_type).add("text", "string").add("n_words", "long").add("n_removed", "long")
    return joined.mapInArrow(cut, schema)
