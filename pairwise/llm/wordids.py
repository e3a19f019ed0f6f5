"""Token ids of whole texts from a ``tokenizers`` file, encoding each word form once.

The tokenizer must drop white space and treat what it separates by itself, as
BPE with word ends does. Then a text's ids are those of its words in turn, and
a worker needs to encode each distinct form only once; numpy puts the ids of
the texts together.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from pairwise.llm.forms import FormMemory
from pairwise.llm.textbatch import Texts, Words, hash_spans, lower_ascii, split_words

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
#: ASCII characters that end a run of letters wherever they stand; not the apostrophe.
_MARK = np.zeros(256, bool)
_MARK[[c for c in range(33, 127) if not chr(c).isalnum() and c != 39]] = True


class WordEncoder:
    """Encodes batches of texts, remembering up to ``max_forms`` word forms."""

    def __init__(self, definition: str, max_forms: int = 2_000_000):
        self.tokenizer = Tokenizer.from_str(definition)
        size = self.tokenizer.get_vocab_size()
        self.final = np.zeros(size, bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.final[i] = token.endswith("</w>")
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.memory = FormMemory(max_forms)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        data = lower_ascii(texts.data)
        raw = data.tobytes()
        if any(s in raw for s in self.special):
            # Spelled-out special tokens depend on case and on their punctuation.
            texts_here, forms = texts, split_words(texts)
        else:
            texts_here = Texts(data, texts.offsets)
            forms = _split_marks(texts_here, split_words(texts_here))
        hashes = hash_spans(texts_here.data, forms.start, forms.end)
        if texts_here is texts:
            hashes = ~hashes  # forms in their own case are remembered apart

        def encode_new(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            data = texts_here.data.tobytes()
            spans = zip(forms.start[new].tolist(), forms.end[new].tolist())
            return self._encode_forms([data[a:b].decode() for a, b in spans])

        ids, length = self.memory.ids(hashes, encode_new)
        return ids, np.diff(np.concatenate([[0], np.cumsum(length)])[forms.first])

    def _encode_forms(self, forms: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each form. Forms of letters only go through in one call: each ends in its one word-final id."""
        letters = np.array([f.isalpha() for f in forms], bool)
        ids: list = [None] * len(forms)
        whole = np.flatnonzero(letters)
        joined = " ".join(forms[i] for i in whole)
        if len(whole) and len(normal := unicodedata.normalize("NFC", joined).lower().split(" ")) == len(whole) and all(map(str.isalpha, normal)):
            got = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.final[got]) + 1
            if len(ends) == len(whole):
                for i, part in zip(whole.tolist(), np.split(got, ends[:-1])):
                    ids[i] = part
        rest = [i for i, x in enumerate(ids) if x is None]
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([forms[i] for i in rest], add_special_tokens=False)):
            ids[i] = np.array(e.ids, np.uint32)
        return np.concatenate(ids) if ids else np.zeros(0, np.uint32), np.array([len(x) for x in ids], np.int64)


def _split_marks(texts: Texts, words: Words) -> Words:
    """Cut words between an ASCII letter and an ASCII punctuation mark."""
    data = texts.data
    if len(data) < 2:
        return words
    letter, mark = _LETTER[data], _MARK[data]
    cut = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1
    inside = np.searchsorted(words.start, cut, side="right") - 1
    cut = cut[(words.start[inside] < cut) & (cut < words.end[inside])] if len(words) else cut[:0]
    start = np.sort(np.concatenate([words.start, cut]))
    end = np.sort(np.concatenate([words.end, cut]))
    return Words(start, end, np.searchsorted(start, texts.offsets))


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> WordEncoder:
    """This worker's encoder for a tokenizer, so that its tasks share the known forms."""
    return WordEncoder(definition)
