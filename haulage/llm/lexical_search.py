"""Ranked full-text search over a grid of terms and documents."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulage.llm.tables import saved, text_bytes
from haulage.llm.wordhash import ALPHANUMERIC, runs, words

#: Text bytes whose terms and documents make one grid.
GRID_BYTES = 8 << 20
#: Text bytes of queries that are searched together.
QUERY_BYTES = 4 << 20
#: Document ranges that a search opens at a time.
RANGES = 256

# An impact is at most 10**6; inner cells store theirs in steps of this, rounded up.
_STEP = 3937
_ONES = np.array([bin(i).count("1") for i in range(16)], np.uint8)

_GRID = (
    "terms binary, n_docs binary, doc_ids binary, masks binary, highest binary, impacts binary"
)


def impact(tf: np.ndarray, length: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What a term adds to a document's score, before its weight.

    It grows with the term's occurrences ``tf`` and falls with the document's
    ``length`` in terms, relative to the mean over the corpus. Whole numbers only.
    """
    m = 10 + (90 * length * n_docs) // n_terms
    return (1_000_000_000 * tf) // (1000 * tf + 8 * m)


def term_weight(n_docs: int, df: int) -> int:
    """Weight of a term that ``df`` of ``n_docs`` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero bit before each of the low 32 bits."""
    x = x.astype(np.uint64)
    for shift, keep in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(keep)
    return x


def build_grid(terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, doc_ids: np.ndarray) -> dict[str, bytes]:
    """A K2-treap over the points (term, document) with their impacts.

    Rows are terms, the most frequent first; columns are documents. The square
    grid is cut in four again and again. Only cells with points are kept, level
    by level: a mask of four bits for each, telling which of its quarters have
    points, and the highest impact in it.
    """
    known, row, df = np.unique(terms, return_inverse=True, return_counts=True)
    often = np.argsort(-df, kind="stable")
    place = np.empty(len(often), np.int64)
    place[often] = np.arange(len(often))
    cells = (_spread(place[row]) << np.uint64(1)) | _spread(docs)
    order = np.argsort(cells)
    cells, highest = cells[order], impacts[order]
    leaves, masks, levels = highest.astype(np.uint32), [], []
    for _ in range(_height(len(known), len(doc_ids))):
        quarter = np.left_shift(1, (cells & np.uint64(3)).astype(np.uint8), dtype=np.uint8)
        cells = cells >> np.uint64(2)
        first = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
        cells, highest = cells[first], np.maximum.reduceat(highest, first)
        masks.append(np.bitwise_or.reduceat(quarter, first))
        levels.append((-(-highest // _STEP)).astype(np.uint8))
    return {
        "terms": known[often].tobytes(), "n_docs": df[often].astype(np.uint32).tobytes(), "doc_ids": doc_ids.tobytes(),
        "masks": np.concatenate(masks[::-1]).tobytes(), "highest": np.concatenate(levels[::-1]).tobytes(), "impacts": leaves.tobytes(),
    }


def _height(n_terms: int, n_docs: int) -> int:
    return max(1, (max(n_terms, n_docs) - 1).bit_length())


class Grid:
    """A grid read back for searching. Cells are numbered level by level."""

    def __init__(self, stored: dict[str, bytes]):
        self.terms = np.frombuffer(stored["terms"], np.uint64)
        self.sorted = np.argsort(self.terms)
        self.doc_ids = np.frombuffer(stored["doc_ids"], np.int64)
        self.height = _height(len(self.terms), len(self.doc_ids))
        # One more cell, empty, stands for all that have no points.
        masks = np.frombuffer(stored["masks"], np.uint8)
        leaves = np.frombuffer(stored["impacts"], np.uint32)
        self.masks = np.concatenate([masks, np.zeros(len(leaves) + 1, np.uint8)])
        self.quarters = 1 + np.cumsum(_ONES[self.masks], dtype=np.int64) - _ONES[self.masks]
        inner = np.frombuffer(stored["highest"], np.uint8).astype(np.float64) * _STEP
        self.highest = np.concatenate([inner, leaves, [0.0]])

    def rows(self, terms: np.ndarray) -> np.ndarray:
        """Rows of terms, -1 for those that no document has."""
        at = np.minimum(np.searchsorted(self.terms, terms, sorter=self.sorted), len(self.terms) - 1)
        return np.where(self.terms[self.sorted[at]] == terms, self.sorted[at], -1)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of documents that can be among the ``k`` best, none below ``least``.

        The paths of all terms descend together. A range of documents is as
        good as the highest impacts of its cells allow; the most promising
        ranges are halved first, and those that cannot reach the ``k`` best
        documents seen so far are dropped unopened.
        """
        rows = self.rows(terms)
        rows, weights = rows[rows >= 0], weights[rows >= 0].astype(np.float64)
        scores, found = np.zeros(0), np.zeros(0, np.int64)
        if not len(rows):
            return scores, found
        empty = len(self.masks) - 1
        left, column, cells = np.array([self.height]), np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int64)
        bounds = np.full(1, np.inf)
        while len(bounds):
            if len(bounds) > RANGES:
                order = np.argpartition(-bounds, RANGES)
                left, column, cells, bounds = left[order], column[order], cells[order], bounds[order]
            now = slice(0, RANGES)
            mask = self.masks[cells[now]]
            upper = ((rows >> (left[now, None] - 1)) & 1) << 1
            halves = []
            for half in (0, 1):
                quarter = upper | half
                before = self.quarters[cells[now]] + _ONES[mask & ((1 << quarter) - 1)]
                halves.append(np.where((mask >> quarter) & 1, before, empty))
            new = np.concatenate(halves)
            new_left = np.tile(left[now] - 1, 2)
            new_column = np.concatenate([2 * column[now], 2 * column[now] + 1])
            new_bounds = self.highest[new] @ weights
            done = (new_left == 0) & (new_bounds > 0) & (new_bounds >= least)
            if done.any():
                scores = np.concatenate([scores, new_bounds[done]])
                found = np.concatenate([found, self.doc_ids[new_column[done]]])
                top = np.lexsort((found, -scores))[:k]
                scores, found = scores[top], found[top]
                if len(top) == k:
                    least = max(least, scores[-1])
            parts = [(left[RANGES:], new_left), (column[RANGES:], new_column), (cells[RANGES:], new), (bounds[RANGES:], new_bounds)]
            left, column, cells, bounds = (np.concatenate(p) for p in parts)
            keep = (left > 0) & (bounds > 0) & (bounds >= least)
            left, column, cells, bounds = left[keep], column[keep], cells[keep], bounds[keep]
        return scores, found


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, int]:
    """Index whole texts; returns the written grids and the number of documents with terms.

    Terms are runs of ASCII letters, digits and all non-ASCII characters, with
    A-Z lower-cased. Texts that are null or have no term are in no grid. Rows
    without an id are left out; rows that repeat an id are documents of their own.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (r for batch in batches for r in runs(batch, "text")):
            lengths = np.diff(words(run.column("text"), ALPHANUMERIC).offsets)
            yield pa.RecordBatch.from_pydict({"docs": [int((lengths > 0).sum())], "terms": [int(lengths.sum())]})

    totals = docs.select("text").mapInArrow(count, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    n_docs, n_terms = totals[0] or 0, totals[1] or 0

    def grids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size = 0
        for run in (r for batch in batches for r in runs(batch, "text")):
            found = words(run.column("text"), ALPHANUMERIC)
            lengths = np.diff(found.offsets)
            known, which = np.unique(found.hashes, return_inverse=True)
            points, tf = np.unique(np.repeat(np.arange(len(lengths)), lengths) * len(known) + which, return_counts=True)
            owner = points // max(1, len(known))
            held.append((known[points - owner * len(known)], owner, tf, lengths, np.asarray(run.column("id"))))
            size += len(found.data)
            if size >= GRID_BYTES:
                yield from grid(held)
                held, size = [], 0
        yield from grid(held)

    def grid(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        if not sum(len(h[0]) for h in held):
            return
        shift = np.cumsum([0, *(len(h[3]) for h in held)])
        terms, tf, lengths, ids = (np.concatenate([h[i] for h in held]) for i in (0, 2, 3, 4))
        owner = np.concatenate([h[1] + s for h, s in zip(held, shift)])
        # Documents of like length stand side by side, as their impacts are alike.
        order = np.argsort(lengths, kind="stable")
        column = np.empty(len(order), np.int64)
        column[order] = np.arange(len(order))
        stored = build_grid(terms, column[owner], impact(tf, lengths[owner], n_docs, n_terms), ids[order])
        yield pa.RecordBatch.from_pylist([stored])

    return saved(docs.mapInArrow(grids, _GRID), "search-grids"), n_docs


def search(index: DataFrame, n_docs: int, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of an index for each of ``items`` (``item_id``, ``text``).

    Scores sum :func:`term_weight` times :func:`impact` over an item's distinct
    terms. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``,
    equal scores by ascending id; documents without any of the terms are not
    listed. Items without terms find nothing. Equal rows of ``items`` count
    once; other rows that repeat an id are ranked by themselves.

    Every task searches its grids one after the other and keeps only ``k``
    documents per item, so that what is sorted at the end is small. Items are
    taken in blocks of bounded text size, each against the whole index.
    """
    items = saved(items.select("item_id", "text").distinct(), "search-items")
    blocks = max(1, math.ceil(text_bytes(items) / QUERY_BYTES))
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search_block(index, n_docs, items.where(block_of == b), k) for b in range(blocks)]
    out = found[0]
    for other in found[1:]:
        out = out.unionAll(other)
    return out


def _search_block(index: DataFrame, n_docs: int, items: DataFrame, k: int) -> DataFrame:
    rows = items.toArrow()
    hashed = words(rows.column("text").combine_chunks(), ALPHANUMERIC)
    queries = [np.unique(hashed.hashes[a:b]) for a, b in zip(hashed.offsets[:-1], hashed.offsets[1:])]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *queries]))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for row in (r for batch in batches for r in batch.to_pylist()):
            known = np.frombuffer(row["terms"], np.uint64)
            _, here, there = np.intersect1d(terms, known, assume_unique=True, return_indices=True)
            total[here] += np.frombuffer(row["n_docs"], np.uint32)[there]
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": held, "n": total[held]})

    counts = index.select("terms", "n_docs").mapInArrow(frequencies, "term long, n long").groupBy("term").agg(F.sum("n"))
    weights = np.zeros(len(terms), np.int64)
    for term, df in counts.collect():
        weights[term] = term_weight(n_docs, df)
    weighted = [(q, weights[np.searchsorted(terms, q)]) for q in queries]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(weighted)
        for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            grid = Grid(row)
            for i, (query, weight) in enumerate(weighted):
                least = best[i][0][-1] if len(best[i][0]) == k else 0.0
                scores, ids = (np.concatenate(p) for p in zip(best[i], grid.best(query, weight, k, least)))
                top = np.lexsort((ids, -scores))[:k]
                best[i] = scores[top], ids[top]
        yield pa.RecordBatch.from_pydict({
            "item": np.repeat(np.arange(len(best)), [len(b[0]) for b in best]),
            "doc_id": np.concatenate([np.zeros(0, np.int64), *(b[1] for b in best)]),
            "score": np.concatenate([np.zeros(0), *(b[0] for b in best)]).astype(np.int64),
        })

    numbered = items.sparkSession.createDataFrame(
        pa.table({"item": pa.array(np.arange(len(rows))), "item_id": rows.column("item_id")})
    )
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (
        index.mapInArrow(look_up, "item long, doc_id long, score long")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .join(F.broadcast(numbered), "item")
        .select("item_id", "rank", "doc_id", "score")
    )
