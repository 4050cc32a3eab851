"""Token ids of many texts at once, with the ``tokenizers`` library."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa

#: Bytes of distinct words whose ids a task keeps; beyond it, only those of the texts at hand stay.
KNOWN_BYTES = 2 << 20

# Where texts may be cut, by byte values. White space may follow 0xC2 and
# 0xE1-0xE3, the first bytes of its non-ASCII characters. "|" is no cut, as
# special tokens have it after a letter.
_SPACE = np.zeros(256, bool)
_SPACE[[*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_SIGN = np.zeros(256, bool)
_SIGN[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{}~")] = True
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True


def word_cuts(data: np.ndarray) -> np.ndarray:
    """Whether a word may begin at each byte: at a single space before a visible
    character, at a sign after a letter, and before and after a lone line break."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        before, here, after = data[:-2], data[1:-1], data[2:]
        cut[1:-2] = (here == 0x20) & ~_SPACE[after] | _SIGN[here] & _LETTER[before]
        lone = np.flatnonzero((here == 0x0A) & _VISIBLE[before] & ~_SPACE[after]) + 1
        cut[lone] = cut[lone + 1] = True
    return cut


def _taken(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids of several words, one after the other."""
    return ids[np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)]


_OPEN: dict[str, "WordTokenizer"] = {}


@contextmanager
def word_tokenizer(path: str) -> Iterator["WordTokenizer"]:
    """The process's tokenizer for a file; it forgets its words when the task is done."""
    if path not in _OPEN:
        _OPEN[path] = WordTokenizer(path)
    try:
        yield _OPEN[path]
    finally:
        _OPEN[path].forget()


class WordCoder(ABC):
    """Encodes texts word by word, each distinct word once.

    A subclass says where words may begin, so that their ids are those of
    encoding the whole text, and encodes lists of words.
    """

    def __init__(self) -> None:
        self.forget()

    @abstractmethod
    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Whether a word may begin at each byte of ``data``, and at its end."""

    @abstractmethod
    def encode_words(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each has."""

    def forget(self) -> None:
        self._known: dict[str, int] = {}
        self._size = 0
        self._ids = np.zeros(0, np.uint32)
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with ``end_id`` after it if given, and where each text begins."""
        texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
        n = len(texts)
        at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
        at = at - at[0]
        cut = self.cuts(data)
        # The last byte of a text has nothing after it.
        cut[at[1:][at[1:] > 0] - 1] = False
        cut[at] = True
        cuts = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
        coded = pieces.dictionary_encode()
        which = self._look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[np.asarray(coded.indices)]

        lengths = self._lengths[which]
        begins = np.concatenate([[0], np.cumsum(lengths)])
        first = begins[np.searchsorted(cuts, at)]  # of each text, without end ids
        source = np.arange(begins[-1]) + np.repeat(self._starts[which] - begins[:-1], lengths)
        if end_id is None:
            return self._ids[source], first
        ids = np.full(begins[-1] + n, end_id, np.uint32)
        owner_shift = np.repeat(np.arange(n), np.diff(first))
        ids[np.arange(begins[-1]) + owner_shift] = self._ids[source]
        return ids, first + np.arange(n + 1)

    def _keep(self, words: list[str]) -> None:
        """Forget all words but these distinct ones."""
        which = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        lengths = self._lengths[which]
        self._ids = _taken(self._ids, self._starts[which], lengths)
        self._starts, self._lengths = np.cumsum(lengths) - lengths, lengths
        self._known = dict(zip(words, range(len(words))))
        self._size = sum(map(len, words))

    def _look_up(self, words: list[str]) -> np.ndarray:
        if self._size > KNOWN_BYTES:
            self._keep([w for w in words if w in self._known])
        new = [w for w in words if w not in self._known]
        if new:
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
            self._size += sum(map(len, new))
            ids, lengths = self.encode_words(new)
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
            self._lengths = np.concatenate([self._lengths, lengths])
            self._ids = np.concatenate([self._ids, ids])
        return np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))


class WordTokenizer(WordCoder):
    """Words for a file of the ``tokenizers`` library.

    It must never join a space to the word before it, as byte-level BPE and BPE
    with word ends do.
    """

    def __init__(self, path: str):
        import os

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        special = {t.content: i for i, t in self._tokenizer.get_added_tokens_decoder().items() if t.special}
        self._mark, self._mark_id = next(iter(special.items()))
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self._edge[[i for w, i in vocabulary.items() if (w.endswith(self._suffix) if self._suffix else w.startswith("Ġ"))]] = True

    def cuts(self, data: np.ndarray) -> np.ndarray:
        return word_cuts(data)

    def encode_words(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = np.fromiter((w[0] == " " and w.isascii() and w[1:].isalpha() for w in new), bool, len(new))
        found = self._encode_plain([w for w, p in zip(new, plain) if p]) if plain.any() else None
        if found is None:
            return self._encode_marked(new)
        if plain.all():
            return found
        others = self._encode_marked([w for w, p in zip(new, plain) if not p])
        ids, sizes = map(np.concatenate, zip(found, others))
        place = np.argsort(np.argsort(~plain, kind="stable"))
        return _taken(ids, (np.cumsum(sizes) - sizes)[place], sizes[place]), sizes[place]

    def _encode_plain(self, new: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Encode words of a space and letters as one text, which takes half the time.

        Their first or last ids tell them apart. Returns None if these do not.
        """
        (found,) = self._tokenizer.encode_batch_fast(["".join(new)], add_special_tokens=False)
        ids = np.array(found.ids, np.uint32)
        edges = np.flatnonzero(self._edge[ids])
        if len(edges) != len(new) or edges[-1 if self._suffix else 0] != (len(ids) - 1 if self._suffix else 0):
            return None
        return ids, np.diff(edges, prepend=-1) if self._suffix else np.diff(edges, append=len(ids))

    def _encode_marked(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode in one call, with a special token between words to tell them apart."""
        marked = [self._mark in w for w in new]
        if any(marked):
            found = [e.ids for e in self._tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter((i for e in found for i in e), np.uint32, int(lengths.sum())), lengths
        (found,) = self._tokenizer.encode_batch_fast([self._mark.join([*new, ""])], add_special_tokens=False)
        ids = np.array(found.ids, np.uint32)
        ends = np.flatnonzero(ids == self._mark_id)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
