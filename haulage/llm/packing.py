"""Packing of documents into training sequences of a fixed length."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.llm.tables import saved
from haulage.llm.tokens import word_tokenizer
from haulage.llm.wordhash import runs

#: Pieces that one task packs, and the sequences it keeps open meanwhile.
TASK_PIECES = 1_000_000
OPEN_SEQUENCES = 20_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 1) -> DataFrame:
    """Encode whole texts and cut those longer than ``capacity`` ids into pieces.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty. Returns
    ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids``
    (little-endian unsigned 32-bit), each document ending with ``end_id``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with word_tokenizer(tokenizer) as coder:
            for batch in batches:
                for run in runs(batch, "text"):
                    ids, offsets = coder.encode(run.column("text"), end_id)
                    sizes = np.diff(offsets)
                    pieces = -(-sizes // capacity)
                    owner = np.repeat(np.arange(len(sizes)), pieces)
                    piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                    start = piece * capacity
                    length = np.minimum(capacity, sizes[owner] - start)
                    begin = offsets[:-1][owner] + start
                    cuts = np.append(begin, len(ids)) * 4
                    yield pa.RecordBatch.from_arrays([
                        run.column("doc_id").take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(start),
                        pa.array(length),
                        pa.LargeBinaryArray.from_buffers(
                            pa.large_binary(), len(owner), [None, pa.py_buffer(cuts), pa.py_buffer(ids)]
                        ).cast(pa.binary()),
                    ], names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids binary"
    )


class OpenSequences:
    """Bounded-space best fit: a fixed number of open sequences, by free space.

    Bit ``f`` of a number tells whether an open sequence has ``f`` places free,
    so the tightest fit is the lowest bit from a piece's length on. When too
    many are open, the fullest is closed.
    """

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.bits = self.open = self.made = 0

    def _take(self, space: int) -> int:
        found = self.free[space].pop()
        if not self.free[space]:
            self.bits ^= 1 << space
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset for a piece."""
        fits = self.bits >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open == self.most_open:
                self._take((self.bits & -self.bits).bit_length() - 1)
            sequence, space = self.made, self.capacity
            self.made += 1
        left = space - length
        if left:
            self.free[left].append(sequence)
            self.bits |= 1 << left
            self.open += 1
        return sequence, self.capacity - space


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` up to ``capacity``.

    Pieces are dealt to tasks by a hash of ``doc_id`` and ``piece``, and each
    task packs its own in a mixed order, as best fit needs small pieces at all
    times to fill what large ones leave.
    """
    schema = pieces.schema

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        sequences = OpenSequences(capacity, OPEN_SEQUENCES)
        for batch in batches:
            placed = [sequences.place(n) for n in batch.column("length").to_pylist()]
            found = np.array(placed, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(first + found[:, 0]), pa.array(found[:, 1])],
                names=[*schema.names, "sequence_id", "offset"],
            )

    tasks = max(1, math.ceil(pieces.count() / TASK_PIECES))
    order = F.xxhash64(F.lit(7), "doc_id", "piece", "length")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return (
        pieces.repartition(tasks, "doc_id", "piece").sortWithinPartitions(order)
        .mapInArrow(place, f"{columns}, sequence_id long, offset long")
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` ids.

    Only documents longer than that are cut. Returns one row per piece:
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset``, the piece's place in its sequence. :func:`token_pieces`
    gives the ids themselves. An empty or null text is a piece of one id; rows
    without an id are packed as well.
    """
    pieces = token_pieces(docs, tokenizer, capacity, end_id)
    short = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(saved(short, "pieces"), capacity)
