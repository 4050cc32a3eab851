"""Documents linked by the Jaccard similarity of their word shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulage.llm.components import candidate_components
from haulage.llm.tables import saved, text_bytes
from haulage.llm.wordhash import NOT_SPACE, runs, words

#: Text bytes whose shingles one task counts together.
BUCKET_BYTES = 8 << 20


_SCATTERED = pa.schema([("bucket", pa.int64()), *((name, pa.binary()) for name in ("ids", "sizes", "counts", "hashes"))])


def similar_documents(
    docs: DataFrame, width: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    A document's set holds its distinct runs of ``width`` words (lower-cased
    A-Z, parted by ASCII white space); a shorter text is one run. Returns one
    row per document: ``id_col``, ``n_shingles`` and ``component_id``, the
    smallest id reachable by links, itself included.

    Grouped prefix join: shingles are ordered by the number of documents that
    hold them, rarest first. Two linked documents must share one of the first
    ``n - ceil(percent * n / 100) + 1`` shingles of each. Shingles of one
    document only cannot be shared, so most documents drop out here. Documents
    with the same size and prefix form a group, which stands for them while
    shared prefix shingles are sought; equal sets within it stay one member.
    Members are then expanded and compared by their exact sets.

    A null or empty text has no shingles and no links. Rows without an id are
    left out, because nothing can refer to them. Rows that repeat an id count
    as one document.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    )
    sets = saved(_prefixes(docs, width, percent), "prefixes")

    members = sets.where("size(prefix) > 0").groupBy("n_shingles", "prefix", "content").agg(
        F.min("id").alias("node"), F.max("n_common").alias("common")
    )
    groups = saved(
        members.groupBy("n_shingles", "prefix").agg(F.min("node").alias("group"), F.count("*").alias("members")),
        "groups",
    )
    keys = groups.select("group", "members", F.posexplode("prefix").alias("before", "key"))
    shared = keys.groupBy("key").agg(F.sum("members").alias("n")).where("n > 1").select("key")
    grouped = members.join(groups, ["n_shingles", "prefix"]).select(
        "group", "node", F.col("n_shingles").alias("size"), "common"
    )
    # Two sets overlap from their first common shingle on, so what comes before it does not count.
    postings = keys.join(shared, "key", "left_semi").join(grouped, "group").select(
        "key", "node", "size", (F.col("common") - F.col("before")).alias("common")
    )

    parts = candidate_components(postings, lambda pairs: verified_pairs(pairs, docs, width, percent), percent)
    copies = (
        sets.where("size(prefix) > 0")
        .join(members, ["n_shingles", "prefix", "content"])
        .join(parts, "node", "left")
        .select(
            "id",
            F.coalesce(
                "component",
                F.when(F.expr(f"{100 + percent} * n_common >= {2 * percent} * n_shingles"), F.col("node")),
                "id",
            ).alias("component"),
        )
    )
    return sets.select("id", "n_shingles").join(copies, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def _frequent(docs: DataFrame, width: int) -> np.ndarray:
    """Shingles that about a hundredth of all documents or more hold, sorted.

    There are at most 200 times as many as a document has on average. Each run
    of texts reports those that are as frequent within it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (r for batch in batches for r in runs(batch, "text")):
            found, held = np.unique(np.concatenate(words(run.column("text"), NOT_SPACE).shingle_sets(width)), return_counts=True)
            often = (held > 1) & (held * 100 >= run.num_rows)
            yield pa.RecordBatch.from_pydict({
                "shingle": np.append(found[often].view(np.int64), 0), "held": np.append(held[often], 0),
                "docs": np.append(np.zeros(np.count_nonzero(often), np.int64), run.num_rows),
            })

    counts = saved(docs.select("text").mapInArrow(count, "shingle long, held long, docs long").groupBy("shingle").agg(
        F.sum("held").alias("held"), F.sum("docs").alias("docs")
    ), "frequent-shingles")
    n_docs = counts.agg(F.sum("docs")).first()[0] or 0
    found = counts.where((F.col("held") > 1) & (F.col("held") * 200 >= n_docs)).select("shingle").toArrow()
    return np.sort(np.asarray(found.column("shingle").combine_chunks()).view(np.uint64))


def _prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document its set's size, the shared part of its prefix and a hash of its shared shingles.

    Shingles are dealt out by hash to tasks that count the documents of each.
    Those of :func:`_frequent` are known to be shared and rank last, so they
    stay with their documents and do not gather in one task.
    """
    buckets = max(1, math.ceil(text_bytes(docs) / BUCKET_BYTES))
    frequent = _frequent(docs, width)

    def packed(bucket: int, *columns: np.ndarray) -> dict:
        return {"bucket": bucket} | {name: c.tobytes() for name, c in zip(("ids", "sizes", "counts", "hashes"), columns)}

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Deal shingles out by hash range: 32 bits within a range tell them apart."""
        for run in (r for batch in batches for r in runs(batch, "text")):
            ids = np.asarray(run.column("id"))
            sets = words(run.column("text"), NOT_SPACE).shingle_sets(width)
            sizes = np.array([len(s) for s in sets], np.int32)
            hashes = np.concatenate(sets)
            owner = np.repeat(np.arange(len(sets)), sizes)
            often = np.isin(hashes, frequent)
            last = (np.int64(255) << 55) | (hashes[often] >> np.uint64(9)).astype(np.int64)
            rows = [packed(-1 - int(ids[0]) % buckets, ids, sizes, np.bincount(owner[often], minlength=len(ids)).astype(np.int32), last)]
            hashes, owner = hashes[~often], owner[~often]
            bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            order = np.argsort(bucket.astype(np.uint32), kind="stable")
            used, first = np.unique(bucket[order], return_index=True)
            for b, at in zip(used.tolist(), np.split(order, first[1:])):
                own, counts = np.unique(owner[at], return_counts=True)
                rows.append(packed(b, ids[own], sizes[own], counts.astype(np.int32), hashes[at].astype(np.uint32)))
            yield pa.RecordBatch.from_pylist(rows, _SCATTERED)

    def count(table: pa.Table) -> pa.Table:
        """One row for each document and shingle of this range that several documents hold."""
        bucket = table.column("bucket")[0].as_py()
        ids, sizes, counts, hashes = (
            np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
            for name, kind in (("ids", np.int64), ("sizes", np.int32), ("counts", np.int32), ("hashes", np.int64 if bucket < 0 else np.uint32))
        )
        owner = np.repeat(np.arange(len(ids)), counts)
        if bucket < 0:  # whole documents: one row each, and their frequent shingles
            ranks = pa.concat_arrays([pa.nulls(len(ids), pa.int64()), pa.array(hashes)])
            owner = np.concatenate([np.arange(len(ids)), owner])
        else:
            _, which, held = np.unique(hashes, return_inverse=True, return_counts=True)
            often = held[which]
            again = often > 1
            # Rarest first: the top bits grow with the number of documents.
            rarity = np.minimum(254, 8 * np.log2(often[again])).astype(np.int64)
            ranks = pa.array((rarity << 55) | (bucket << 32) | hashes[again].astype(np.int64))
            owner = owner[again]
        return pa.table({"id": ids[owner], "n": sizes[owner].astype(np.int64), "rank": ranks})

    shared = (
        docs.mapInArrow(scatter, "bucket long, ids binary, sizes binary, counts binary, hashes binary")
        .groupBy("bucket")
        .applyInArrow(count, "id long, n long, rank long")
        .groupBy("id")
        .agg(F.max("n").alias("n_shingles"), F.collect_list("rank").alias("ranks"))
    )
    # Shingles that no other document holds come first in the order.
    first = F.expr(
        f"n_shingles - cast(ceil({percent} * n_shingles / 100d) as long) + 1 - (n_shingles - size(ranks))"
    )
    ranked = shared.select("id", "n_shingles", F.array_sort("ranks").alias("ranks"), first.cast("int").alias("first"))
    usable = F.expr("first > 0 and size(ranks) > 0")
    return ranked.select(
        "id",
        "n_shingles",
        F.size("ranks").cast("long").alias("n_common"),
        F.when(usable, F.expr("slice(ranks, 1, first)")).otherwise(F.expr("array()")).cast("array<long>").alias("prefix"),
        F.struct(F.xxhash64("ranks").alias("x"), F.xxhash64(F.lit(1), "ranks").alias("y")).alias("content"),
    )


def verified_pairs(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Keep the pairs ``a``, ``b`` of ids whose shingle sets are similar enough.

    ``texts`` has ``id`` and ``text``. The sets are compared exactly.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, kept = None, None
        for batch in batches:
            for run in runs(batch, "text_a", "text_b"):
                ids = np.asarray(run.column("a"))
                fresh = np.flatnonzero(np.concatenate([[ids[0] != known], ids[1:] != ids[:-1]]))
                hubs = words(run.column("text_a").take(pa.array(fresh)), NOT_SPACE).shingle_sets(width)
                others = words(run.column("text_b"), NOT_SPACE).shingle_sets(width)
                which = np.searchsorted(fresh, np.arange(len(ids)), side="right") - 1
                linked = np.zeros(len(ids), bool)
                for i, other in enumerate(others):
                    hub = hubs[which[i]] if which[i] >= 0 else kept
                    low, high = sorted((len(hub), len(other)))
                    if low and 100 * low >= percent * high:
                        both = np.count_nonzero(hub[np.minimum(np.searchsorted(hub, other), len(hub) - 1)] == other)
                        linked[i] = 100 * both >= percent * (low + high - both)
                known, kept = ids[-1], hubs[which[-1]] if which[-1] >= 0 else kept
                yield run.select(["a", "b"]).filter(pa.array(linked))

    return (
        pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, "a long, b long")
    )
