"""Removal of byte strings that already occur in an earlier document.

Every byte covered by a string of ``width`` bytes that also starts in a
document with a smaller id is removed. The steps:

1. Texts are cut into chunks where their content says so. A chunk, with the
   ``width - 1`` bytes after it, that also occurs in an earlier document is
   settled as a whole; that takes care of copied documents at the price of one
   small row per chunk.
2. The strings that start elsewhere are grouped by anchor, the 16 bytes in them
   with the smallest hash, which equal strings share. A sketch of all anchors
   leaves out those that occur once.
3. The stretches around each anchor are gathered by anchor, and all their
   strings are ordered by a suffix sort (:mod:`.suffixes`). Equal strings are
   then neighbours, and all but those of the earliest document are removed.

The earliest document with a string always sends it: were its chunk settled, a
still earlier document would hold the string too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairwise.llm.sketch import maybe_repeated, repeat_sketch, sketch_bits
from pairwise.llm.spans import by_bucket, covered, ranges, spans_by_row, with_row_key
from pairwise.llm.stored import stored
from pairwise.llm.suffixes import Suffixes
from pairwise.llm.textbatch import Texts, eight_bytes, hash_spans, mix, slices, sliding_min

GRAM = 16
#: Chunks end where a gram's hash has this many zero bits: every 256 bytes on average.
_CHUNK_BITS = 8
#: Bytes of text around anchors that a task collects before it sends them on.
_FLUSH = 4 << 20
#: Bytes of text whose anchors share a bucket; a task compares one bucket at a time.
_BUCKET_BYTES = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _grams(data: np.ndarray) -> np.ndarray:
    """Hashes of the 16 bytes at each position that has as many."""
    n = len(data) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    eight = eight_bytes(data)
    return mix((mix(eight[:n] * _MULTIPLIER) ^ eight[8 : n + 8]) * _MULTIPLIER)


def _chunks(texts: Texts, grams: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end of each chunk that has a whole string starting in it."""
    cuts = np.flatnonzero(grams >> np.uint64(64 - _CHUNK_BITS) == 0)
    start = np.unique(np.concatenate([texts.offsets[:-1], cuts]))
    start = start[start < len(texts.data)]
    text = np.searchsorted(texts.offsets, start, side="right") - 1
    end = np.minimum(np.append(start[1:], len(texts.data)) + width - 1, texts.offsets[text + 1])
    whole = end - start >= width
    return text[whole], start[whole], end[whole]


def _anchored(texts: Texts, grams: np.ndarray, width: int, skip: np.ndarray | None = None):
    """Runs of strings with a common anchor: anchor, first start and number of strings."""
    n = len(texts.data) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    # The place of an anchor is kept in the low bits; texts are far shorter than 2**31 bytes.
    bits = np.uint64(max(20, int(len(texts.data)).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    ranked = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    place = (sliding_min(ranked, width - GRAM + 1) & low).astype(np.int64)
    good = np.zeros(n + width, bool)
    for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
        good[a : max(a, b - width + 1)] = True
    good = good[:n]
    if skip is not None:
        good &= ~skip[:n]
    start = np.flatnonzero(good)
    place = place[start]
    begins = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
    return grams[place[begins]], start[begins], np.diff(np.append(begins, len(start)))


def _send(buckets: int, width: int, held: list) -> pa.RecordBatch:
    """One row per bucket of anchors. Copies of the same stretch after the first are settled here."""
    anchor, content, doc, row, place, size, text = (np.concatenate(x) for x in zip(*held))
    span = size + width - 1
    first = np.cumsum(span) - span
    order = np.lexsort((doc, content, anchor))
    a, c, d = anchor[order], content[order], doc[order]
    same = (a[1:] == a[:-1]) & (c[1:] == c[:-1])
    lead = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), np.arange(len(a)), 0))
    settled = np.zeros(len(a), bool)
    settled[order] = d > d[lead]
    # Rows of one document that agree need each other's fate only; all of them are sent.
    bucket = (anchor % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((settled, bucket))
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    columns = []
    for b in np.flatnonzero(np.diff(bounds)):
        own = order[bounds[b] : bounds[b + 1]]
        sent = own[~settled[own]]
        values = (doc[sent], row[own], place[own].astype(np.uint32), size[own].astype(np.uint8))
        columns.append([int(b), *(v.tobytes() for v in values), pa.compress(text[ranges(first[sent], span[sent])].tobytes(), "zstd", asbytes=True), int(span[sent].sum())])
    types = [pa.int32(), *[pa.binary()] * 5, pa.int64()]
    names = ["bucket", "doc", "row_key", "place", "size", "stretch", "n_bytes"]
    return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*columns), types)], names)


def _compare(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in by_bucket(batches):
            column = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in rows[name]]
            docs, row = column("doc", np.int64), column("row_key", np.int64)
            sent = np.concatenate([np.arange(len(r)) < len(d) for r, d in zip(row, docs)])
            doc, row = np.concatenate(docs), np.concatenate(row)
            place, size = np.concatenate(column("place", np.uint32)).astype(np.int64), np.concatenate(column("size", np.uint8)).astype(np.int64)
            span = size[sent] + width - 1
            first = np.cumsum(span) - span
            packed = zip(rows["stretch"], rows["n_bytes"])
            text = [np.frombuffer(pa.decompress(x.as_buffer(), n.as_py(), "zstd"), np.uint8) for x, n in packed]
            suffixes = Suffixes(np.concatenate(text), width)
            starts = ranges(first, size[sent])
            order = suffixes.sort(starts)
            run_of = np.zeros(len(suffixes.data), np.int32)
            run_of[starts] = np.repeat(np.arange(len(doc)), size[sent])
            of = run_of[order]
            groups = np.flatnonzero(np.concatenate([[True], ~suffixes.equal_to_next(order)])) if len(order) else order
            earliest = np.minimum.reduceat(doc[of], groups) if len(order) else doc[:0]
            later = doc[of] > np.repeat(earliest, np.diff(np.append(groups, len(order))))
            at = np.sort(order[later])
            new = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            begins, stops = at[new], at[np.append(new[1:], len(at)) - 1] if len(at) else at
            of = run_of[begins]
            start = place[sent][of] + begins - first[of]
            yield spans_by_row(
                np.concatenate([row[sent][of], row[~sent]]),
                np.concatenate([start, place[~sent]]),
                np.concatenate([start + stops - begins + width, place[~sent] + size[~sent] - 1 + width]),
            )

    return run


def remove_earlier_strings(
    docs: DataFrame, width: int = 50, id_column: str = "doc_id", text_column: str = "text", as_text: bool = False
) -> DataFrame:
    """Cut all bytes in strings of ``width`` UTF-8 bytes that an earlier document holds too.

    ``width`` is at least 16 and at most 255. Returns ``row`` (a struct of the
    other columns, unchanged), ``kept`` (the remaining bytes; a cut may divide
    a character; with ``as_text`` they are a text without the divided ones), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed
    runs). A null or empty text is empty. A null id counts as smaller than any
    other; rows with equal ids do not affect each other.
    """
    if not GRAM <= width <= 255:
        raise ValueError("width must lie between 16 and 255")
    keyed = with_row_key(docs, text_column)
    doc = F.coalesce(F.col(f"row.`{id_column}`").cast("bigint"), F.lit(-(1 << 63))).alias("doc")
    ordered = keyed.select("row_key", "text", doc)

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                text, start, end = _chunks(texts, _grams(texts.data), width)
                hashes = [hash_spans(texts.data, start, end, seed).view(np.int64) for seed in (0, 1 << 40)]
                own = [rows.column(c).to_numpy(zero_copy_only=False)[text] for c in ("row_key", "doc")]
                at = texts.offsets[text]
                yield pa.record_batch([*hashes, *own, start - at, end - at], ["h1", "h2", "row_key", "doc", "start", "end"])

    chunks = stored(
        ordered.mapInArrow(cut_up, "h1 bigint, h2 bigint, row_key bigint, doc bigint, start bigint, end bigint"), "chunks"
    )
    earliest = chunks.groupBy("h1", "h2").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("last > first")
    settled = (
        chunks.join(earliest, ["h1", "h2"])
        .filter("doc > first")
        .groupBy("row_key")
        .agg(F.collect_set(F.struct("start", "end")).alias("settled"))
    )

    def anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, texts in slices(batch, "text"):
            yield _anchored(texts, _grams(texts.data), width)[0]

    n_bytes = chunks.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
    # The smallest of w neighbouring hashes changes about every (w + 1) / 2 places.
    sketch = repeat_sketch(ordered.select("text"), anchors, sketch_bits(2 * n_bytes // (width - GRAM + 2)))
    buckets = 1 + n_bytes // _BUCKET_BYTES

    def settled_bytes(rows: pa.RecordBatch, texts: Texts, reach: int) -> np.ndarray:
        """Bytes of settled chunks, less the last ``reach`` of each."""
        lists = rows.column("settled")
        counts = np.diff(lists.offsets.to_numpy())
        pairs = lists.flatten()
        start, end = (pairs.field(k).to_numpy() for k in (0, 1))
        at = np.repeat(texts.offsets[:-1], counts)
        change = np.bincount(at + start, minlength=len(texts.data) + 1)
        return np.cumsum((change - np.bincount(at + end - reach, minlength=len(texts.data) + 1))[:-1]) > 0

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                if not len(texts.data):
                    continue
                skip = settled_bytes(rows, texts, width - 1)
                anchor, start, size = _anchored(texts, _grams(texts.data), width, skip)
                some = maybe_repeated(sketch.value, anchor)
                anchor, start, size = anchor[some], start[some], size[some]
                if not len(anchor):
                    continue
                text = np.searchsorted(texts.offsets, start, side="right") - 1
                doc, row = (rows.column(c).to_numpy(zero_copy_only=False)[text] for c in ("doc", "row_key"))
                content = hash_spans(texts.data, start, start + size + width - 1)
                stretch = texts.data[ranges(start, size + width - 1)]
                held.append((anchor, content, doc, row, start - texts.offsets[text], size, stretch))
                n += len(stretch)
                if n >= _FLUSH:
                    yield _send(buckets, width, held)
                    held, n = [], 0
        if held:
            yield _send(buckets, width, held)

    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    # Both passes take all columns: then they share one exchange of the texts.
    marked = keyed.select("*", doc).join(settled, "row_key", "left").select(
        "row_key", "row", "text", "doc", F.coalesce("settled", none).alias("settled")
    )
    sent = marked.mapInArrow(candidates, "bucket int, doc binary, row_key binary, place binary, size binary, stretch binary, n_bytes bigint")
    found = (
        sent.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_compare(width), "row_key bigint, spans binary")
        .groupBy("row_key")
        .agg(F.collect_list("spans").alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                sizes = np.diff(texts.offsets)
                gone = covered(texts.offsets[:-1], sizes, rows.column("spans"), len(texts.data))
                gone |= settled_bytes(rows, texts, 0)
                kept = texts.data[~gone]
                before = np.concatenate([[0], np.cumsum(~gone)])[texts.offsets]
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                edge = texts.offsets[:-1][texts.offsets[:-1] < len(gone)]
                begins[edge] = gone[edge]
                spans = np.diff(np.concatenate([[0], np.cumsum(begins)])[texts.offsets])
                out = [kept[a:b].tobytes() for a, b in zip(before[:-1].tolist(), before[1:].tolist())]
                if as_text:
                    out = [x.decode("utf-8", "ignore").encode() if cuts else x for x, cuts in zip(out, spans.tolist())]
                yield pa.record_batch(
                    [rows.column("row"), pa.array(out, pa.binary()).cast(kept_type), sizes, sizes - np.diff(before), spans],
                    ["row", "kept", "n_bytes", "n_removed", "n_spans"],
                )

    kept_type = pa.string() if as_text else pa.binary()
    joined = marked.join(found, "row_key", "left").select(
        "row", "text", "doc", "settled", F.coalesce("spans", F.array().cast("array<binary>")).alias("spans")
    )
    schema = T.StructType().add("row", keyed.schema["row"].dataType).add("kept", "string" if as_text else "binary")
    return joined.mapInArrow(cut, schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long"))
