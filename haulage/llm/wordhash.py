"""Word and shingle hashes of many texts at once.

The functions work on an Arrow string column as one byte array, so no Python
code runs per word. Words are told apart by a table over the 256 byte values;
UTF-8 keeps every byte of a non-ASCII character at 128 or above, so a class
that treats all non-ASCII characters alike can be decided byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in runs of about this many bytes, which bounds the memory
#: of a task whatever the size of its Arrow batches.
RUN_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _class(*ranges: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, bool)
    for low, high in ranges:
        out[low : high + 1] = True
    return out


#: Letters, digits and every non-ASCII character.
ALPHANUMERIC = _class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Everything but ASCII white space.
NOT_SPACE = ~_class((0x09, 0x0D), (0x20, 0x20))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    values[0x41:0x5B] = values[0x61:0x7B]  # A-Z count as a-z
    return values


_VALUES = _byte_values()
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    if "up" not in _POWERS or len(_POWERS["up"]) < n:
        size = max(n, RUN_BYTES + (1 << 18))
        inverse = np.array([pow(int(_STEP), -1, 1 << 64)], np.uint64)[0]
        for name, base in (("up", _STEP), ("down", inverse)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _POWERS[name] = np.cumprod(factors, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


class Words:
    """Hashes of the words of several texts.

    ``hashes`` has one value per word, ``offsets[i]:offsets[i + 1]`` are the
    words of text ``i``, and ``starts``/``ends`` their byte positions in
    ``data``, where text ``i`` begins at ``text_offsets[i]``.
    """

    def __init__(self, data: np.ndarray, text_offsets: np.ndarray, word_bytes: np.ndarray):
        self.data, self.text_offsets = data, text_offsets
        first, n = text_offsets[:-1], len(data)
        full = text_offsets[1:] > first
        inside = word_bytes[data]
        before = np.zeros(n + 1, bool)
        before[1:] = inside
        before[first[full]] = False
        self.starts = np.flatnonzero(inside & ~before[:n])
        after = np.zeros(n + 1, bool)
        after[:n] = inside
        after[text_offsets[1:][full]] = False
        self.ends = np.flatnonzero(inside & ~after[1:]) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)
        up, down = _powers(n)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[data] * up[:n], out=total[1:])
        self.hashes = mix((total[self.ends] - total[self.starts]) * down[self.starts])

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``width`` consecutive words, and where each text's begin.

        A text with fewer words, but not none, has one shingle of them all.
        """
        counts = np.diff(self.offsets)
        sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
        offsets = np.zeros(len(sizes) + 1, np.int64)
        np.cumsum(sizes, out=offsets[1:])
        at = np.arange(offsets[-1]) + np.repeat(self.offsets[:-1] - offsets[:-1], sizes)
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        left = np.repeat(counts, sizes)
        short = left < width
        out = np.zeros(len(at), np.uint64)
        for j, factor in enumerate(mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)):
            part = padded[at + j]
            if short.any():
                part = np.where(short & (j >= left), np.uint64(j), part)
            out += part * factor
        return mix(out), offsets

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Each text's distinct shingles, sorted."""
        hashes, offsets = self.shingles(width)
        return [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]


def runs(batch: pa.RecordBatch, *texts: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``RUN_BYTES`` of text."""
    if not batch.num_rows:
        return
    size = np.zeros(batch.num_rows, np.int64)
    for name in texts:
        size += np.asarray(pc.binary_length(batch.column(name)).fill_null(0))
    block = np.cumsum(size) // RUN_BYTES
    cuts = np.flatnonzero(np.diff(block)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        yield batch.slice(a, b - a)


def words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Hash the words of an Arrow string column; null counts as empty."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_binary())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    return Words(data[offsets[0] : offsets[-1]], offsets - offsets[0], word_bytes)
