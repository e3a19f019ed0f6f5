"""SentencePiece BPE encoding and decoding by suffix-array matching.

The texts of a batch are laid end to end and their suffixes sorted. Binary
search then finds, for every piece of the vocabulary at once, the range of
suffixes that begin with it. These occurrences are edges over the text, sorted
by position. Starting from single characters, the edges are relaxed: in each
round every stretch of text applies its best-ranked edge that spans exactly two
neighbouring symbols, until none is left. That is the order in which BPE merges
symbols, so the ids are those of the SentencePiece library.

No piece holds a space after another character, so texts are cut before each
run of spaces and every distinct stretch is encoded once per worker.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairwise.llm.forms import FormMemory
from pairwise.llm.spans import ranges
from pairwise.llm.textbatch import Texts, eight_bytes, hash_spans, slices

_MARK = "▁"
#: New text that is indexed at once.
_INDEX_BYTES = 1 << 20
#: Stretches longer than this are merged one by one with a heap.
_LONG = 2048
_NONE = np.int64(1 << 31)


@dataclass
class PieceTable:
    """Vocabulary: each piece's bytes with plain spaces, its rank, and the ids of single bytes."""

    pieces: list[bytes]
    rank: np.ndarray
    usable: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceTable:
        """Read a SentencePiece BPE model with byte fallback."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.vocab_size()
        pieces, usable, byte_ids = [], np.ones(n, bool), np.zeros(256, np.int64)
        for i in range(n):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                pieces.append(bytes([int(piece[3:5], 16)]))
            else:
                pieces.append(b"" if model.is_control(i) or model.is_unknown(i) else piece.replace(_MARK, " ").encode())
            usable[i] = not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        scores = np.array([model.get_score(i) for i in range(n)])
        return cls(pieces, np.unique(-scores, return_inverse=True)[1].astype(np.int64), usable, byte_ids)


class PieceCodec:
    """Encodes and decodes batches of texts with one vocabulary."""

    def __init__(self, table: PieceTable):
        self.table = table
        self.memory = FormMemory()
        self.lengths = np.array([len(p) for p in table.pieces], np.int64)
        self.bytes = np.frombuffer(b"".join(table.pieces), np.uint8)
        self.at = np.cumsum(self.lengths) - self.lengths
        self.matched = np.flatnonzero(table.usable)
        self.keys = -(-int(self.lengths[self.matched].max()) // 8)
        packed = np.zeros((len(self.matched), 2, self.keys * 8), np.uint8)
        packed[:, 1] = 255
        for row, i in enumerate(self.matched):
            packed[row, :, : self.lengths[i]] = np.frombuffer(table.pieces[i], np.uint8)
        #: Lowest and highest key of the suffixes that begin with each piece.
        self.bounds = packed.view(">u8").astype(np.uint64)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order and the number of ids of each text."""
        data, offsets = _spaced(texts)
        space = data == 32
        first = space.copy()
        first[1:] &= ~space[:-1]
        first[offsets[:-1][offsets[:-1] < len(data)]] = True
        start = np.flatnonzero(first)
        end = np.append(start[1:], len(data))
        ids, length = self.memory.ids(hash_spans(data, start, end), lambda new: self._encode_new(data, start[new], end[new]))
        upto = np.concatenate([[0], np.cumsum(length)])
        return ids, np.diff(upto[np.searchsorted(start, offsets)])

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> Texts:
        """The texts of runs of ids; the space put before each text is taken off."""
        size = self.lengths[ids]
        data = self.bytes[ranges(self.at[ids], size)]
        offsets = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(lengths)])]
        keep = np.ones(len(data), bool)
        keep[offsets[:-1][np.diff(offsets) > 0]] = False
        return Texts(data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets])

    def _encode_new(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], []
        size = end - start
        part = np.cumsum(size) // _INDEX_BYTES
        for a, b in zip(*(f(part, np.unique(part), side=s) for f, s in ((np.searchsorted, "left"), (np.searchsorted, "right")))):
            own = data[ranges(start[a:b], size[a:b])]
            found, count = self._encode_stretches(own, np.concatenate([[0], np.cumsum(size[a:b])]))
            ids.append(found)
            lengths.append(count)
        return np.concatenate(ids), np.concatenate(lengths)

    def _edges(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of pieces inside stretches, as sorted ``start * 64 + length``, with their ids."""
        eight = eight_bytes(np.concatenate([data, np.zeros(self.keys * 8, np.uint8)]), ">")
        keys = [eight[8 * k : 8 * k + len(data)] for k in range(self.keys)]
        order = np.lexsort(keys[::-1])
        keys = [k[order].astype(np.uint64) for k in keys]
        ends = []
        for side in (0, 1):  # bisect for all pieces together
            goal = self.bounds[:, side]
            low, high = np.zeros(len(goal), np.int64), np.full(len(goal), len(data))
            while (open_ := low < high).any():
                middle = np.minimum((low + high) >> 1, len(data) - 1)
                less, same = np.zeros(len(goal), bool), np.ones(len(goal), bool)
                for k, key in enumerate(keys):
                    own = key[middle]
                    less |= same & (own < goal[:, k])
                    same &= own == goal[:, k]
                less |= same & (side == 1)
                low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
            ends.append(low)
        count = ends[1] - ends[0]
        start = order[ranges(ends[0], count)]
        piece = np.repeat(self.matched, count)
        length = self.lengths[piece]
        inside = start + length <= np.repeat(offsets[1:], np.diff(offsets))[start]
        edge = (start << 6 | length)[inside]
        by_place = np.argsort(edge)
        return edge[by_place], piece[inside][by_place]

    def _encode_stretches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        edges, pieces = self._edges(data, offsets)

        def piece_at(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            """The piece from ``start`` to ``end``, or -1."""
            goal = start << 6 | np.minimum(end - start, 63)
            at = np.minimum(np.searchsorted(edges, goal), max(0, len(edges) - 1))
            return np.where(edges[at] == goal, pieces[at], -1) if len(edges) else np.full(len(goal), -1)

        n = len(data)
        symbol = (data & 0xC0) != 0x80
        start = np.flatnonzero(symbol)
        stretch = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        after = np.full(n + 1, n)  # end of the symbol that starts here
        after[start] = np.append(start[1:], n)
        last = offsets[1:][stretch]
        before = np.full(n + 1, -1)  # start of the symbol that ends here
        before[after[start]] = start
        rank = self.table.rank

        def merge_rank(s: np.ndarray) -> np.ndarray:
            """Rank of the edge over the symbol at ``s`` and the next one."""
            middle = after[s]
            inside = middle < last[s]
            piece = np.full(len(s), -1)
            piece[inside] = piece_at(s[inside], after[middle[inside]])
            return np.where(piece >= 0, rank[piece], _NONE)

        best = np.full(n, _NONE)
        best[start] = merge_rank(start)
        long = np.flatnonzero(np.diff(offsets) > _LONG)
        for k in long.tolist():
            self._merge_long(int(offsets[k]), int(offsets[k + 1]), best, after, before, symbol, merge_rank)
        live = np.ones(len(offsets) - 1, bool)
        live[long] = False
        place = start[live[stretch[start]]]
        while len(place):
            own = stretch[place]
            heads = np.flatnonzero(np.diff(own, prepend=-1))
            value = best[place] << 31 | place
            lowest = np.minimum.reduceat(value, heads)
            going = lowest >> 31 < _NONE
            at = lowest[going] & ((1 << 31) - 1)
            gone = after[at]
            symbol[gone] = False
            best[gone] = _NONE
            after[at] = after[gone]
            before[after[at]] = at
            left = before[at]
            left = left[(left >= 0) & (at > offsets[stretch[at]])]
            changed = np.concatenate([at, left])
            best[changed] = merge_rank(changed)
            place = place[np.repeat(going, np.diff(np.append(heads, len(place)))) & symbol[place]]

        start = np.flatnonzero(symbol)
        piece = piece_at(start, after[start])
        size = np.where(piece >= 0, 1, after[start] - start)
        ids = np.repeat(piece, size)
        unknown = piece < 0
        ids[ids < 0] = self.table.byte_ids[data[ranges(start[unknown], size[unknown])]]
        upto = np.concatenate([[0], np.cumsum(size)])
        return ids, np.diff(upto[np.searchsorted(start, offsets)])

    @staticmethod
    def _merge_long(low: int, high: int, best, after, before, symbol, merge_rank) -> None:
        """Merge the symbols of one long stretch in order of rank and place."""
        heap = [(int(best[s]), s, int(after[after[s]])) for s in range(low, high) if symbol[s] and best[s] < _NONE]
        heapq.heapify(heap)
        while heap:
            rank, s, end = heapq.heappop(heap)
            if not symbol[s] or best[s] != rank or after[after[s]] != end:
                continue
            gone = after[s]
            symbol[gone] = False
            best[gone] = _NONE
            after[s] = end
            before[end] = s
            for t in [s] + ([int(before[s])] if s > low else []):
                best[t] = merge_rank(np.array([t]))[0]
                if best[t] < _NONE:
                    heapq.heappush(heap, (int(best[t]), t, int(after[after[t]])))


def _spaced(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Texts with a space before each that is not empty; U+2581 stands for a space too."""
    data, offsets = texts.data, texts.offsets
    if (raw := data.tobytes()).find(_MARK.encode()) >= 0:
        parts = [raw[a:b].replace(_MARK.encode(), b" ") for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        data = np.frombuffer(b"".join(parts), np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    filled = np.diff(offsets) > 0
    return np.insert(data, offsets[:-1][filled], 32), offsets + np.concatenate([[0], np.cumsum(filled)])


#: Encoding takes about a hundred bytes of memory for each byte of text.
_SLICE_BYTES = 1 << 19
_codecs: dict[int, PieceCodec] = {}


def _codec(shared) -> PieceCodec:
    """This worker's codec for a broadcast table."""
    key = id(shared.value)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = PieceCodec(shared.value)
    return _codecs[key]


def encode_pieces(docs: DataFrame, model: str, text_column: str = "text") -> DataFrame:
    """``row`` (a struct of the columns but the text), ``ids`` and ``round_trip``.

    ``ids`` holds little-endian uint32 values, none for a null or empty text.
    ``round_trip`` tells whether decoding them gives the text back; that fails
    only for a text with U+2581, which SentencePiece reads as a space.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceTable.load(model))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    given = docs.select(F.struct(*others).alias("row"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in batches:
            for rows, texts in slices(batch, "text", _SLICE_BYTES):
                ids, lengths = codec.encode(texts)
                back = codec.decode(ids, lengths)
                ends = np.cumsum(lengths)
                own = [ids[a:b].tobytes() for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                same = [texts.text(i) == back.text(i) for i in range(len(texts))]
                yield pa.record_batch([rows.column("row"), pa.array(own, pa.binary()), pa.array(same)], ["row", "ids", "round_trip"])

    schema = T.StructType().add("row", given.schema["row"].dataType).add("ids", "binary").add("round_trip", "boolean")
    return given.mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, model: str, ids_column: str = "ids") -> DataFrame:
    """Add ``text``, decoded from ids, to the other columns of ``encoded`` in ``row``."""
    shared = encoded.sparkSession.sparkContext.broadcast(PieceTable.load(model))
    others = [F.col(f"`{c}`") for c in encoded.columns if c != ids_column]
    given = encoded.select(F.struct(*others).alias("row"), F.col(ids_column).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in batches:
            for rows, ids in slices(batch, "ids", _SLICE_BYTES):
                texts = codec.decode(ids.data.view("<u4").astype(np.int64), np.diff(ids.offsets) // 4)
                out = pa.array([texts.text(i) for i in range(len(texts))], pa.binary())
                yield pa.record_batch([rows.column("row"), out.cast(pa.string())], ["row", "text"])

    return given.mapInArrow(run, T.StructType().add("row", given.schema["row"].dataType).add("text", "string"))
