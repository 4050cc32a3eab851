"""Alignment of the tokens that two tokenizers cut the same texts into.

A token ends at some byte of its document. Where tokens of both tokenizers
end, a group ends: its tokens on either side spell the same bytes.

A :class:`Fragment` is what a stretch of a document says about its groups. The
first group may have begun before the stretch and the last may go on after it,
so their tokens stay open; those between are closed and kept as sums. Joining
neighbouring fragments is associative, so the parts of a very long document
can be read in separate tasks and joined in a tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.llm.tables import saved
from haulage.llm.tokens import WordCoder, word_cuts
from haulage.llm.wordhash import runs

#: Texts above this many bytes are read in parts of about this size.
PART_BYTES = 64 << 10
#: Fragments joined by one task in each round.
FAN_IN = 16
#: The most id pairs whose counts are sent to every executor.
COMMON_PAIRS = 1 << 18


#: How byte-level BPE splits texts before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelCoder:
    """Plain ids of a byte-level BPE file of the ``tokenizers`` library.

    The file's vocabulary is handed to ``tiktoken``, which is faster on texts
    with many distinct words. Entries are numbered in the order of their merges.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        # The 188 printable Latin-1 characters stand for their own bytes, and those from 256 on for the others in order.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        rest = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
        file = Tokenizer.from_file(path)
        special = {t.content for t in file.get_added_tokens_decoder().values()}
        entries = {i: entry for entry, i in file.get_vocab(with_added_tokens=True).items()}
        self.spelling = [
            e.encode() if e in special else bytes(byte_of[c] for c in e) for e in (entries.get(i, "") for i in range(max(entries) + 1))
        ]
        ranks = {self.spelling[i]: i for i, e in entries.items() if e not in special}
        self._coder = Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def cuts(self, data: np.ndarray) -> np.ndarray:
        return word_cuts(data)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = _joined([self._coder.encode_ordinary(t) for t in texts.to_pylist()])
        return ids, np.concatenate([[0], np.cumsum(lengths)])

    def forget(self) -> None:
        """Nothing is kept between texts."""


class PieceCoder(WordCoder):
    """Ids of a ``sentencepiece`` model that puts a space before the text.

    Texts come with that space. No piece of the model may have a space after
    another character, so a word may begin at any space that follows one.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self._model = SentencePieceProcessor(model_file=path)
        self.spelling = []
        for i in range(self._model.get_piece_size()):
            piece = self._model.id_to_piece(i)
            if "▁" in piece.lstrip("▁"):
                raise ValueError(f"{path} has a piece with a space inside: {piece!r}")
            self.spelling.append(bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode())

    def cuts(self, data: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        return cut

    def encode_words(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _joined(self._model.encode([w[1:] for w in new], num_threads=1))


def _joined(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths


@dataclass
class Tokens:
    """Ids of both tokenizers with the byte of the document at which each ends."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate(p) for p in zip(self.parts(), other.parts())))

    def parts(self) -> tuple[np.ndarray, ...]:
        return self.a, self.a_ends, self.b, self.b_ends

    def between(self, after: int, last: int) -> Tokens:
        """Tokens that end after byte ``after`` and at byte ``last`` at the latest."""
        a, b = (slice(*np.searchsorted(ends, [after, last], side="right")) for ends in (self.a_ends, self.b_ends))
        return Tokens(self.a[a], self.a_ends[a], self.b[b], self.b_ends[b])

    def common_ends(self) -> np.ndarray:
        return np.intersect1d(self.a_ends, self.b_ends, assume_unique=True)


class Vocabularies:
    """The two tokenizers with tables over their ids."""

    def __init__(self, path_a: str, path_b: str):
        self.coders = ByteLevelCoder(path_a), PieceCoder(path_b)
        self.spellings = [pa.array(c.spelling, pa.large_binary()) for c in self.coders]
        self.sizes = [len(c.spelling) for c in self.coders]
        # How an id is written in a list of groups, with the sign after it: A ids, last A ids, B ids, last B ids of a group.
        signs = [(0, ","), (0, "|"), (1, ","), (1, ";")]
        self.written = pa.array([f"{i}{sign}" for side, sign in signs for i in range(self.sizes[side])], pa.large_string())
        self.written_from = np.cumsum([0, *(self.sizes[side] for side, _ in signs)])

    @cached_property
    def lengths(self) -> list[np.ndarray]:
        return [np.asarray(pc.binary_length(s)) for s in self.spellings]

    def closed(self, tokens: Tokens, ends: np.ndarray, documents: np.ndarray) -> list[Closed]:
        """Sums over groups, for each of several documents in one stream of tokens.

        ``ends`` are the groups' ends and ``documents`` those of the documents,
        which are group ends as well.
        """
        group = [np.searchsorted(ends, e) for e in (tokens.a_ends, tokens.b_ends)]
        ids = [tokens.a, tokens.b]
        counts = [np.bincount(g, minlength=len(ends)) for g in group]
        # Place every id after those of earlier groups, and A before B within one.
        before = [np.concatenate([[0], np.cumsum(c)]) for c in counts]
        order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        for side in (0, 1):
            last = np.zeros(len(ids[side]), np.int64)
            last[before[side][1:] - 1] = 1
            place = np.arange(len(ids[side])) + before[1 - side][group[side] + side]
            order[place] = self.written_from[2 * side + last] + ids[side]
        text = self.written.take(pa.array(order))
        offsets = np.frombuffer(text.buffers()[1], np.int64)[: len(order) + 1]
        data = memoryview(text.buffers()[2])

        # Distinct ids of a group with their number, then all pairs of them.
        distinct = []
        for side in (0, 1):
            found, times = np.unique(group[side] * self.sizes[side] + ids[side], return_counts=True)
            distinct.append((found // self.sizes[side], found % self.sizes[side], times))
        (group_a, id_a, times_a), (group_b, id_b, times_b) = distinct
        kinds = np.bincount(group_b, minlength=len(ends))
        first = np.cumsum(kinds) - kinds
        each = kinds[group_a]
        other = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each - first[group_a], each)
        pair = np.repeat(id_a, each) * self.sizes[1] + id_b[other]
        links = np.repeat(times_a, each) * times_b[other]

        groups_to = np.concatenate([[0], np.searchsorted(ends, documents, side="right")])
        owner = np.searchsorted(groups_to, np.repeat(group_a, each), side="right") - 1
        n_pairs = self.sizes[0] * self.sizes[1]
        found, which = np.unique(owner * n_pairs + pair, return_inverse=True)
        links = np.bincount(which, links, minlength=len(found)).astype(np.int64)
        pairs_to = np.searchsorted(found, np.arange(len(documents) + 1) * n_pairs)
        tokens_to = before[0][groups_to] + before[1][groups_to]
        out = []
        for i in range(len(documents)):
            g, p, t = (slice(x[i], x[i + 1]) for x in (groups_to, pairs_to, offsets[tokens_to]))
            out.append(Closed(
                int(before[0][g.stop] - before[0][g.start]), int(before[1][g.stop] - before[1][g.start]), g.stop - g.start,
                data[t], found[p] - i * n_pairs, links[p],
            ))
        return out


@dataclass
class Closed:
    """Sums over closed groups: tokens, groups, their ids in writing, and linked id pairs with their number of links."""

    n_a: int
    n_b: int
    n_groups: int
    text: bytes | memoryview
    pairs: np.ndarray
    links: np.ndarray

    def __add__(self, other: Closed) -> Closed:
        pairs, which = np.unique(np.concatenate([self.pairs, other.pairs]), return_inverse=True)
        links = np.bincount(which, np.concatenate([self.links, other.links]), minlength=len(pairs)).astype(np.int64)
        return Closed(
            self.n_a + other.n_a, self.n_b + other.n_b, self.n_groups + other.n_groups, b"".join([self.text, other.text]), pairs, links
        )


_NO_GROUPS = Closed(0, 0, 0, b"", np.zeros(0, np.int64), np.zeros(0, np.int64))
_NO_TOKENS = Tokens(np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.int64))


@dataclass
class Fragment:
    """Tokens up to the first common end, sums over the groups after it, and tokens after the last common end.

    Without a common end (``split`` is false) all tokens are in ``head``.
    """

    split: bool
    head: Tokens
    closed: Closed = None
    tail: Tokens = None

    @classmethod
    def of(cls, tokens: Tokens, known: Vocabularies) -> Fragment:
        ends = tokens.common_ends()
        if not len(ends):
            return cls(False, tokens, _NO_GROUPS, _NO_TOKENS)
        middle = tokens.between(ends[0], ends[-1])
        closed = known.closed(middle, ends[1:], ends[-1:])[0] if len(ends) > 1 else _NO_GROUPS
        return cls(True, tokens.between(-1, ends[0]), closed, tokens.between(ends[-1], 1 << 62))

    def join(self, after: Fragment, known: Vocabularies) -> Fragment:
        """The fragment of this stretch and the one right after it."""
        if not self.split:
            middle = Fragment.of(self.head + after.head, known)
            if not after.split:
                return middle
            return Fragment(True, middle.head, middle.closed + after.closed, after.tail)
        middle = Fragment.of(self.tail + after.head, known)
        if not middle.split:
            return Fragment(True, self.head, self.closed, middle.head)
        whole = known.closed(middle.head, middle.head.common_ends(), middle.head.common_ends())[0]
        return Fragment(True, self.head, self.closed + whole + middle.closed + after.closed, after.tail if after.split else middle.tail)

    def whole(self, known: Vocabularies) -> Closed:
        """Sums over a whole document, which begins and ends with a group."""
        ends = self.head.common_ends()
        return known.closed(self.head, ends, ends)[0] + self.closed

    def stored(self) -> dict:
        tokens = {f"{name}_{i}": p.tobytes() for name, t in (("head", self.head), ("tail", self.tail)) for i, p in enumerate(t.parts())}
        c = self.closed
        return tokens | {
            "split": self.split, "n_a": c.n_a, "n_b": c.n_b, "n_groups": c.n_groups, "text": bytes(c.text),
            "pairs": c.pairs.tobytes(), "links": c.links.tobytes(),
        }

    @classmethod
    def read(cls, row: dict) -> Fragment:
        kinds = (np.uint32, np.int64, np.uint32, np.int64)
        head, tail = (Tokens(*(np.frombuffer(row[f"{name}_{i}"], k) for i, k in enumerate(kinds))) for name in ("head", "tail"))
        pairs, links = (np.frombuffer(row[name], np.int64) for name in ("pairs", "links"))
        return cls(row["split"], head, Closed(row["n_a"], row["n_b"], row["n_groups"], row["text"], pairs, links), tail)


_FRAGMENT = pa.schema([
    ("row", pa.int64()), ("part", pa.int64()), ("valid", pa.bool_()), ("split", pa.bool_()),
    *((f"{name}_{i}", pa.binary()) for name in ("head", "tail") for i in range(4)),
    ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("text", pa.binary()), ("pairs", pa.binary()), ("links", pa.binary()),
])
_FRAGMENT_SQL = ", ".join(
    f"{f.name} {'boolean' if f.type == pa.bool_() else 'long' if f.type == pa.int64() else 'binary'}" for f in _FRAGMENT
)

_PAIRS = pa.list_(pa.struct([("pair", pa.int64()), ("links", pa.int64())]))
_ALIGNED = pa.schema([
    ("row", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
    ("groups_sha256", pa.string()), ("pairs", _PAIRS),
])
_ALIGNED_SQL = (
    "row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<struct<pair: long, links: long>>"
)


def _aligned(rows: list[int], closed: list[Closed | None]) -> pa.RecordBatch:
    """One row per document; None stands for one without tokens."""
    found = [c or _NO_GROUPS for c in closed]
    offsets = np.cumsum([0, *(len(c.pairs) for c in found)]).astype(np.int32)
    pairs = pa.StructArray.from_arrays(
        [pa.array(np.concatenate([_NO_GROUPS.pairs, *(getattr(c, name) for c in found)])) for name in ("pairs", "links")],
        names=["pair", "links"],
    )
    # The sign after the last group is left out.
    digests = [hashlib.sha256(memoryview(c.text)[:-1]).hexdigest() if len(c.text) else "" for c in found]
    columns = [[c.n_a for c in found], [c.n_b for c in found], [c.n_groups for c in found], [int(c.links.sum()) for c in found]]
    return pa.RecordBatch.from_arrays(
        [pa.array(rows, pa.int64()), *(pa.array(c, pa.int64()) for c in columns), pa.array(digests, pa.string()),
         pa.ListArray.from_arrays(pa.array(offsets), pairs)], schema=_ALIGNED,
    )


_OPEN: dict[tuple[str, str], Vocabularies] = {}


@contextmanager
def _vocabularies(*paths: str) -> Iterator[Vocabularies]:
    """The process's tokenizers for two files; they forget their words when the task is done."""
    if paths not in _OPEN:
        _OPEN[paths] = Vocabularies(*paths)
    try:
        yield _OPEN[paths]
    finally:
        for coder in _OPEN[paths].coders:
            coder.forget()


def _encoded(texts: list[pa.Array], starts: list[np.ndarray], known: Vocabularies) -> tuple[Tokens, np.ndarray, list[np.ndarray]]:
    """Tokens of all texts in one stream, which texts both tokenizers spell, and where each text's tokens begin.

    ``starts`` are the bytes at which the texts begin, for each tokenizer.
    """
    parts, firsts = [], []
    valid = np.ones(len(texts[0]), bool)
    for text, start, coder, spelling, length in zip(texts, starts, known.coders, known.spellings, known.lengths):
        ids, first = coder.encode(text)
        spelt = spelling.take(pa.array(ids))
        ends = np.concatenate([[0], np.cumsum(length[ids])])
        data, at = memoryview(spelt.buffers()[2] or b""), ends[first]
        whole = text.cast(pa.large_binary())
        raw = memoryview(whole.buffers()[2] or b"")
        offsets = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset : whole.offset + len(whole) + 1]
        valid &= [data[a:b] == raw[c:d] for a, b, c, d in zip(at[:-1], at[1:], offsets[:-1], offsets[1:])]
        parts += [ids, ends[1:] + np.repeat(start - at[:-1], np.diff(first))]
        firsts.append(first)
    return Tokens(*parts), valid, firsts


def _short_texts(known: Vocabularies, run: pa.RecordBatch) -> pa.RecordBatch:
    """Align whole texts: all documents of a run are one stream, in which every document's end ends a group."""
    text = run.column("text").fill_null("").cast(pa.large_string())
    size = np.asarray(pc.binary_length(text)).astype(np.int64)
    ends = np.cumsum(size)
    tokens, valid, firsts = _encoded([text, text], [ends - size] * 2, known)
    used = valid & (size > 0)
    keep = [np.repeat(used, np.diff(first)) for first in firsts]
    tokens = Tokens(tokens.a[keep[0]], tokens.a_ends[keep[0]], tokens.b[keep[1]], tokens.b_ends[keep[1]])
    closed = iter(known.closed(tokens, tokens.common_ends(), ends[used]) if used.any() else ())
    return _aligned(run.column("row").to_pylist(), [next(closed) if u else None for u in used])


def _cut(texts: DataFrame, known: tuple[str, str], part_bytes: int) -> DataFrame:
    """Cut long texts into parts by byte ranges: for each tokenizer, a part begins at its first safe place in the range."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _vocabularies(*known) as both:
            for row, text in ((r, t) for batch in batches for r, t in zip(batch.column("row").to_pylist(), batch.column("text"))):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                ranges = np.arange(0, len(data), part_bytes)
                edges = []
                for coder in both.coders:
                    safe = np.concatenate([[0], np.flatnonzero(coder.cuts(data)[:-2]), [len(data)]])
                    edges.append(np.append(safe[np.searchsorted(safe, ranges)], len(data)))
                for i in range(len(ranges)):
                    a, b = (data[e[i] : e[i + 1]].tobytes().decode() for e in edges)
                    yield pa.RecordBatch.from_pydict({
                        "row": [row], "part": [i], "a": [a], "a_start": [int(edges[0][i])], "b": [b], "b_start": [int(edges[1][i])],
                    })

    return texts.mapInArrow(cut, "row long, part long, a string, a_start long, b string, b_start long")


def _long_texts(texts: DataFrame, paths: tuple[str, str], part_bytes: int) -> DataFrame:
    """Align texts in parts and join their fragments in a tree."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _vocabularies(*paths) as known:
            for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                pair = [pa.array([row[side]], pa.large_string()) for side in ("a", "b")]
                tokens, valid, _ = _encoded(pair, [np.array([row["a_start"]]), np.array([row["b_start"]])], known)
                found = Fragment.of(tokens if valid[0] else _NO_TOKENS, known)
                yield pa.RecordBatch.from_pylist([{"row": row["row"], "part": row["part"], "valid": bool(valid[0])} | found.stored()], _FRAGMENT)

    def join(table: pa.Table) -> pa.Table:
        with _vocabularies(*paths) as known:
            rows = table.sort_by("part").to_pylist()
            valid = all(r["valid"] for r in rows)
            found = reduce(lambda x, y: x.join(y, known), map(Fragment.read, rows)) if valid else Fragment.of(_NO_TOKENS, known)
            return pa.Table.from_pylist([{"row": rows[0]["row"], "part": rows[0]["part"] // FAN_IN, "valid": valid} | found.stored()], _FRAGMENT)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _vocabularies(*paths) as known:
            for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                yield _aligned([row["row"]], [Fragment.read(row).whole(known) if row["valid"] else None])

    parts = _cut(texts, paths, part_bytes).repartition("row", "part")
    fragments = saved(parts.mapInArrow(read, _FRAGMENT_SQL), "align-fragments")
    most = fragments.agg(F.max("part")).first()[0] or 0
    while most:
        above = F.floor(F.col("part") / FAN_IN)
        fragments = fragments.groupBy("row", above).applyInArrow(join, _FRAGMENT_SQL)
        most //= FAN_IN
    return fragments.mapInArrow(finish, _ALIGNED_SQL)


def align_tokens(
    docs: DataFrame, tokenizer_a: str, tokenizer_b: str, part_bytes: int = PART_BYTES, common_pairs: int = COMMON_PAIRS,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Align the tokens of two tokenizers over all texts.

    ``tokenizer_a`` is a byte-level BPE file of the ``tokenizers`` library and
    ``tokenizer_b`` a ``sentencepiece`` model; both see a space before the text,
    and special tokens' names count as plain text. Tokens in one group (see the
    module) are linked, each of A with each of B. The count of a pair of ids is
    the number of documents in which it is linked.

    Returns per row of ``docs``: ``doc_id``, ``n_a``, ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair has the highest
    count of all pairs with its A id), ``count_sum`` (counts over all links),
    ``groups_sha256`` (of all groups in writing, such as ``1,2|3;4|5``) and
    ``pairs``, the linked pairs, each as A id times B's vocabulary size plus B id.

    A text that is null, empty or not spelt by both tokenizers byte for byte
    has no tokens: zeros and an empty digest. Rows without an id or with a
    repeated one are documents of their own. Other columns are not looked at.

    Pairs are counted by a grouped sum. The most frequent ones, at most
    ``common_pairs`` by construction, are broadcast to meet the documents; only
    the rest are shuffled, so that no frequent pair gathers in one task.
    """
    paths = (tokenizer_a, tokenizer_b)
    size = F.octet_length(text_col)
    numbered = saved(
        docs.select(
            F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
            F.when(size > 0, F.concat(F.lit(" "), text_col)).alias("text"),
        ),
        "align-texts",
    )
    long = F.coalesce(F.octet_length("text") > part_bytes, F.lit(False))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _vocabularies(*paths) as known:
            for run in (r for batch in batches for r in runs(batch, "text")):
                yield _short_texts(known, run)

    short = numbered.where(~long).select("row", "text").mapInArrow(read, _ALIGNED_SQL)
    aligned = saved(short.unionAll(_long_texts(numbered.where(long).select("row", "text"), paths, part_bytes)), "aligned")

    with _vocabularies(*paths) as known:
        size_b = known.sizes[1]
    linked = aligned.select("row", F.inline("pairs"))
    counts = linked.groupBy("pair").agg(F.count("*").alias("count")).withColumn("a", F.floor(F.col("pair") / size_b))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = saved(counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "align-counts")
    # At most ``common_pairs`` pairs can each have that share of all.
    total = counts.agg(F.sum("count")).first()[0] or 0
    often = F.col("count") * common_pairs >= total
    common = F.broadcast(counts.where(often))
    found = linked.join(common, "pair").unionByName(
        linked.join(common, "pair", "left_anti").join(counts.where(~often), "pair")
    ).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("count")).alias("count_sum")
    )
    none = F.lit(0).cast("long")
    return numbered.select("row", "doc_id").join(aligned, "row").join(found, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256", "pairs",
    )
