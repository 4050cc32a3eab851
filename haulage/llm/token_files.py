"""Compressed token-id files.

A file is a folder of Parquet rows, one per segment. A segment holds the ids
of consecutive documents, in ascending id order, as range asymmetric numeral
codes: one frequency table, shared by its blocks, and per block the states to
start from, the code words and a checksum. Blocks decode independently.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.llm.tables import text_bytes
from haulage.llm.tokens import word_tokenizer
from haulage.llm.wordhash import runs

SEGMENT_IDS = 2 << 20
BLOCK_IDS = 1 << 20
LANES = 4096
PART_BYTES = 32 << 20

_LOW = np.uint64(0xFFFFFFFF)
_WORD = np.uint64(32)

_BLOCK = pa.struct([("n", pa.int64()), ("states", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())])
_SEGMENT = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("bits", pa.int32()), ("frequencies", pa.binary()), ("blocks", pa.list_(_BLOCK)),
])


def frequency_table(ids: np.ndarray) -> tuple[int, np.ndarray]:
    """Frequencies that sum to ``2**bits``, at least 1 for every id that occurs."""
    counts = np.bincount(ids, minlength=2)
    counts[:2] = np.maximum(counts[:2], 1)  # two symbols at least, so that none fills the range
    seen = counts > 0
    bits = max(16, int(np.count_nonzero(seen)).bit_length() + 4)
    spare = (1 << bits) - np.count_nonzero(seen)
    table = np.where(seen, 1 + (counts * (spare / counts.sum())).astype(np.int64), 0)
    table[np.argmax(table)] += (1 << bits) - table.sum()
    return bits, table.astype(np.uint64)


def encode_block(ids: np.ndarray, bits: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lane states and 32-bit code words of one block.

    Lane ``j`` codes the ids at ``j``, ``j + LANES`` and so on, last one first,
    so that the decoder meets them in order.
    """
    starts = np.cumsum(table) - table
    steps = np.full(-(-len(ids) // LANES) * LANES, np.argmax(table), np.int64)
    steps[: len(ids)] = ids
    state, words = np.full(LANES, 1 << 32, np.uint64), []
    wide, limit = np.uint64(bits), np.uint64(64 - bits)
    for row in steps.reshape(-1, LANES)[::-1]:
        often = table[row]
        full = state >= often << limit
        words.append((state[full] & _LOW).astype(np.uint32))
        state = np.where(full, state >> _WORD, state)
        count = state // often
        state = (count << wide) + (state - count * often) + starts[row]
    return state, np.concatenate([*words[::-1], np.zeros(0, np.uint32)])


def decode_block(n: int, state: np.ndarray, words: np.ndarray, bits: int, table: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block, from its states and code words."""
    starts = np.cumsum(table) - table
    symbols = np.repeat(np.arange(len(table), dtype=np.uint32), table.astype(np.int64))
    out = np.zeros((-(-n // LANES), LANES), np.uint32)
    wide, low = np.uint64(bits), np.uint64((1 << bits) - 1)
    words, at = words.astype(np.uint64), 0
    for row in out:
        slot = state & low
        row[:] = symbols[slot]
        state = table[row] * (state >> wide) + slot - starts[row]
        empty = state < np.uint64(1 << 32)
        n_words = np.count_nonzero(empty)
        state[empty] = (state[empty] << _WORD) | words[at : at + n_words]
        at += n_words
    return out.reshape(-1)[:n]


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode whole texts and write their ids, each document ending with ``end_id``.

    ``docs`` has ``doc_id`` and ``text`` and may have more columns, which are
    not stored. A null text counts as empty; rows without an id come first and
    rows that repeat an id stand side by side. ``tokenizer`` is a file of the
    ``tokenizers`` library that every executor can read.
    """

    def segment(part: int, number: int, held: list) -> pa.RecordBatch:
        ids = np.concatenate([h[2] for h in held])
        bits, table = frequency_table(ids)
        blocks = []
        for a in range(0, len(ids), BLOCK_IDS):
            own = ids[a : a + BLOCK_IDS]
            states, words = encode_block(own, bits, table)
            blocks.append({
                "n": len(own), "states": states.tobytes(), "words": words.tobytes(), "crc32": zlib.crc32(own)
            })
        return pa.RecordBatch.from_pylist([{
            "part": part, "segment": number, "n_ids": len(ids),
            "doc_ids": [i for h in held for i in h[0]], "lengths": np.concatenate([h[1] for h in held]),
            "bits": bits, "frequencies": zlib.compress(table.astype(np.uint32).tobytes(), 1), "blocks": blocks,
        }], _SEGMENT)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held, size, number = [], 0, 0
        with word_tokenizer(tokenizer) as coder:
            for run in (r for batch in batches for r in runs(batch, "text")):
                ids, offsets = coder.encode(run.column("text"), end_id)
                held.append((run.column("doc_id").to_pylist(), np.diff(offsets), ids))
                size += len(ids)
                if size >= SEGMENT_IDS:
                    yield segment(part, number, held)
                    held, size, number = [], 0, number + 1
        if held:
            yield segment(part, number, held)

    parts = max(1, math.ceil(text_bytes(docs) / PART_BYTES))
    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id", F.crc32(F.coalesce("text", F.lit(""))))
        .mapInArrow(encode, "part int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, bits int, "
                    "frequencies binary, blocks array<struct<n: long, states: binary, words: binary, crc32: long>>")
        .write.parquet(path)
    )


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers. A block whose checksum differs
    raises an error.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                table = np.frombuffer(zlib.decompress(row["frequencies"]), np.uint32).astype(np.uint64)
                ids = []
                for block in row["blocks"]:
                    own = decode_block(
                        block["n"], np.frombuffer(block["states"], np.uint64).copy(),
                        np.frombuffer(block["words"], np.uint32), row["bits"], table,
                    )
                    if zlib.crc32(own) != block["crc32"]:
                        raise ValueError(f"damaged block in part {row['part']}, segment {row['segment']}")
                    ids.append(own)
                data = np.concatenate(ids)
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                for a in range(0, len(ends), 2000):
                    some = slice(a, a + 2000)
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array(np.full(len(ends[some]), row["part"], np.int32)),
                        "segment": pa.array(np.full(len(ends[some]), row["segment"], np.int32)),
                        "doc_id": pa.array(row["doc_ids"][some], pa.int64()),
                        "before": pa.array(starts[some]),
                        "n_tokens": pa.array(ends[some] - starts[some]),
                        "ids": pa.array([data[x:y].tobytes() for x, y in zip(starts[some], ends[some])], pa.binary()),
                    })

    segments = spark.read.parquet(path)
    # Offsets come from two short steps: the parts' totals, then the segments within a part.
    totals = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("part", F.coalesce(F.sum("n").over(earlier.orderBy("part")), F.lit(0)).alias("part_start"))
    own = F.coalesce(F.sum("n_ids").over(earlier.partitionBy("part").orderBy("segment")), F.lit(0))
    offsets = segments.select("part", "segment", own.alias("own")).join(parts, "part")
    docs = segments.mapInArrow(
        decode, "part int, segment int, doc_id long, before long, n_tokens long, ids binary"
    )
    return docs.join(F.broadcast(offsets), ["part", "segment"]).select(
        "doc_id", (F.col("part_start") + F.col("own") + F.col("before")).alias("start"), "n_tokens", "ids"
    )
