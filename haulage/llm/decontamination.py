"""Benchmark passages in training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulage.llm.tables import saved, text_bytes

#: Benchmarks up to this size are broadcast; larger ones are joined by a shuffle.
BROADCAST_BYTES = 32 << 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: str) -> Column:
    """Words of a text: runs of a-z, 0-9 and non-ASCII characters, with A-Z lower-cased."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _windows(words: Column, widths: list[int]) -> Column:
    """Start, width and hash of every run of as many words as one of ``widths``."""

    def of_width(coded: Column, width: int) -> Column:
        last = F.size(coded) - width + 1
        starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(
            starts, lambda i: F.struct(i.alias("at"), F.lit(width).alias("width"), F.xxhash64(F.slice(coded, i, width)).alias("hash"))
        )

    # The one-element array makes Spark compute the words' hashes once.
    coded = F.array(F.transform(words, lambda w: F.xxhash64(w)))
    return F.flatten(F.transform(coded, lambda c: F.concat(*[of_width(c, w) for w in widths])))


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Mark the words of ``docs`` that stand in a passage of a benchmark item.

    A passage is a run of ``width`` words of an item's text; an item with
    fewer words, but not none, is one passage. ``docs`` has ``doc_id`` and
    ``text``, ``benchmark`` has ``item_id`` and ``text``. Returns ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any occurrence) and ``items``, the ids
    of the items found, as sorted strings. Null texts have no words. Rows
    that repeat a ``doc_id`` are judged one by one, and all rows without one
    likewise. Hash matches are verified word by word.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), text_words("text").alias("words")).where(
        "size(words) > 0"
    )
    lengths = F.least(F.size("words"), F.lit(width))
    widths = sorted(r[0] for r in items.select(lengths).distinct().collect())
    if not widths:
        return docs.select(
            "doc_id", F.size(text_words("text")).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
            F.array().cast("array<string>").alias("items"),
        )
    starts = F.sequence(F.lit(1), F.size("words") - lengths + 1)
    passages = saved(
        items.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, lengths))).alias("passage"))
        .groupBy("passage")
        .agg(F.collect_set("item").alias("found"))
        .select(F.xxhash64(F.transform("passage", lambda w: F.xxhash64(w))).alias("hash"), "passage", "found"),
        "passages",
    )
    sought = passages.select("hash").distinct()
    small = text_bytes(benchmark) <= BROADCAST_BYTES
    seen = (
        docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode(_windows(text_words("text"), widths)).alias("w"))
        .select("id", "w.at", "w.hash")
        .join(F.broadcast(sought) if small else sought, "hash")
        .distinct()
        .join(F.broadcast(passages) if small else passages, "hash")
        .groupBy("id")
        .agg(F.collect_list(F.struct("at", "passage", "found")).alias("hits"))
    )
    # One element again, so that the words are computed once.
    judged = F.transform(
        F.array(text_words("text")),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.array_sort(
                F.filter(
                    F.coalesce("hits", F.array()),
                    lambda h: F.slice(words, h["at"], F.size(h["passage"])) == h["passage"],
                )
            ).alias("hits"),
        ),
    )[0]
    covered = F.aggregate(
        "j.hits",
        F.struct(F.lit(1).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, h: F.struct(
            F.greatest(a["end"], h["at"] + F.size(h["passage"])).alias("end"),
            (a["n"] + F.greatest(F.lit(0), h["at"] + F.size(h["passage"]) - F.greatest(a["end"], h["at"]))).alias("n"),
        ),
    )["n"]
    return (
        docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"))
        .join(seen, "id", "left")
        .select("doc_id", judged.alias("j"))
        .select(
            "doc_id", "j.n_words", covered.alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.col("j.hits")["found"]))).alias("items"),
        )
    )
