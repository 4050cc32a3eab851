"""Mixing of sources to target weights, in blocks of equal length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulage.llm.tables import saved

#: Documents of one source that are numbered together, and the fewest cells a source is dealt to.
CELL_DOCS = 50_000
LEAST_CELLS = 256

#: The longest block. Smaller sources get shorter ones, see :func:`mix_sources`.
BLOCK_WORDS = 1024


def word_count(text: str) -> Column:
    """Words of a text, parted by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most_passes: int = 3) -> DataFrame:
    """Add ``target``: the words that each source should give.

    ``sources`` has one row per source with ``source_size`` and ``weight``. The
    targets share the sum of all sizes by weight. None exceeds ``most_passes``
    times its source's size; what is over goes to the others by weight.

    Sources are met in the order in which they fill up as all targets grow, so
    that one pass of running sums finds those that are full.
    """
    most = F.col("source_size") * most_passes
    order = Window.orderBy(most / F.col("weight"), "source_key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = sources.withColumns({"_most": most, "_level": rest / weights})
    # The first source that does not fill up sets the level for all after it.
    found = F.min(F.when(F.col("_level") * F.col("weight") <= F.col("_most"), F.struct(most / F.col("weight"), "source_key", "_level")))
    return level.withColumn("_last", found.over(everything)).select(
        *sources.columns,
        F.least(F.col("_most").cast("double"), F.coalesce(F.col("_last._level") * F.col("weight"), F.col("_most"))).alias("target"),
    )


def apportion(shares: DataFrame) -> DataFrame:
    """Sainte-Laguë apportionment of seats, for each ``shard`` by itself.

    ``shares`` has one row per ``shard`` and ``source_key`` with ``target`` and
    ``seats`` (of the shard). Adds ``quota``: every seat goes to the source with
    the highest quotient target / (2 * its seats + 1), equal ones to the
    smaller key.

    Rounded shares are within the number of missing or surplus seats of the
    result, so only the quotients next to them are ranked.
    """
    total = Window.partitionBy("shard")
    share = F.col("target") * F.col("seats") / F.sum("target").over(total)
    near = (
        shares.where("target > 0")
        .withColumn("rounded", F.floor(share + 0.5).cast("long"))
        .withColumn("off", F.abs(F.col("seats") - F.sum("rounded").over(total)))
        .withColumn("sure", F.greatest(F.col("rounded") - F.col("off"), F.lit(0)))
        .withColumn("open", F.col("seats") - F.sum("sure").over(total))
    )
    seat = F.explode_outer(F.when(F.col("off") > 0, F.sequence(F.col("sure") + 1, F.col("rounded") + F.col("off"))))
    highest = total.orderBy((F.col("target") / (2 * F.col("seat") - 1)).desc_nulls_last(), "source_key")
    return (
        near.select("*", seat.alias("seat"))
        .withColumn("won", (F.row_number().over(highest) <= F.col("open")) & F.col("seat").isNotNull())
        .groupBy(*shares.columns, "sure")
        .agg(F.count_if("won").alias("won"))
        .select(*shares.columns, (F.col("sure") + F.col("won")).alias("quota"))
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, shards: int = 16, seed: int = 11, most_passes: int = 3,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """Choose what a mixture takes from every document so that sources meet their weights.

    ``weights`` has ``source`` (null stands for documents without one) and
    ``weight``, a positive number; sources that it leaves out give nothing. The
    mixture is as long as all documents together, and no source is passed over
    more than ``most_passes`` times (see :func:`source_targets`).

    The mixture is dealt to ``shards`` parts. Each part is cut into blocks of
    equal length, which :func:`apportion` allots to the sources. A source's
    documents stand in an order drawn by ``seed``, as one endless text that
    starts anew after the last of them, and each part takes the next blocks of
    its quota from it. Blocks are at most ``BLOCK_WORDS`` long, and short enough
    for the smallest target to have a thousand, as far as words allow.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size`` (its
    words), ``source_size``, ``target``, ``taken`` (words taken, repeats
    counted) and ``runs``, an array of ``shard``, ``first_word`` and ``n_words``
    for slicing the text. Null and empty texts have size 0 and give nothing.
    Rows without an id or with a repeated one are documents of their own.
    Other columns are not looked at.
    """
    # "1" sorts after all names, so documents without a source come last.
    key = F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1"))
    named = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), word_count(text_col).alias("size")
    )
    sized = saved(named.withColumns({"source_key": key, "drawn": F.xxhash64(F.lit(seed), "doc_id", "size")}), "mix-sizes")
    cells = max(LEAST_CELLS, sized.count() // CELL_DOCS)
    sized = sized.withColumn("cell", F.pmod("drawn", F.lit(cells)))

    # One row per source and cell, then one per source.
    in_cells = sized.groupBy("source_key", "cell").agg(F.sum("size").alias("cell_size"))
    earlier = Window.partitionBy("source_key").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = in_cells.withColumn("cell_start", F.coalesce(F.sum("cell_size").over(earlier), F.lit(0)))
    weighed = in_cells.groupBy("source_key").agg(F.sum("cell_size").alias("source_size")).join(
        weights.select(key.alias("source_key"), "weight"), "source_key"
    )
    sources = saved(source_targets(weighed, most_passes), "mix-sources")
    plan = sources.join(_block_ranges(sources, shards), "source_key", "left")

    own = Window.partitionBy("source_key", "cell").orderBy("drawn", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("_before", F.coalesce(F.sum("size").over(own), F.lit(0)))
        .join(starts.join(plan, "source_key", "left"), ["source_key", "cell"])
        .withColumn("_start", F.col("cell_start") + F.col("_before"))
    )
    # Where each pass over the source meets the document, and which parts take words there.
    runs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.lit(most_passes - 1)),
            lambda turn: F.transform(
                F.filter(
                    F.coalesce("ranges", F.array().cast("array<struct<shard:int,first:bigint,end:bigint>>")),
                    lambda r: (r["first"] < _at(turn) + F.col("size")) & (r["end"] > _at(turn)) & (r["end"] > r["first"]),
                ),
                lambda r: F.struct(
                    r["shard"].alias("shard"),
                    F.greatest(r["first"] - _at(turn), F.lit(0)).alias("first_word"),
                    (F.least(r["end"] - _at(turn), F.col("size")) - F.greatest(r["first"] - _at(turn), F.lit(0))).alias("n_words"),
                ),
            ),
        )
    )
    return placed.withColumn("runs", F.when(F.col("size") > 0, runs).otherwise(F.array().cast(_RUNS))).select(
        "doc_id", "source", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        F.aggregate("runs", F.lit(0).cast("long"), lambda total, r: total + r["n_words"]).alias("taken"), "runs",
    )


_RUNS = "array<struct<shard:int,first_word:bigint,n_words:bigint>>"


def _at(turn: Column) -> Column:
    """The document's place in its source's endless text, in this pass."""
    return F.col("_start") + turn * F.col("source_size")


def _block_ranges(sources: DataFrame, shards: int) -> DataFrame:
    """Per source the words that each part takes of its endless text.

    A part's quota is what the parts up to it get together less what those
    before it got. Sainte-Laguë never takes a seat back when seats are added.
    """
    everything = Window.partitionBy()
    length = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.min("target").over(everything) / 1000))).cast("long")
    blocks = F.round(F.sum("target").over(everything) / F.col("block"))
    shares = (
        sources.where("target > 0").select("source_key", "target").withColumn("block", length).withColumn("blocks", blocks)
        .select("source_key", "target", "block", "blocks", F.explode(F.sequence(F.lit(1), F.lit(shards))).alias("shard"))
        .withColumn("seats", F.round(F.col("blocks") * F.col("shard") / shards).cast("long"))
    )
    earlier = F.coalesce(F.lag("quota").over(Window.partitionBy("source_key").orderBy("shard")), F.lit(0))
    return (
        apportion(shares)
        .select("source_key", "shard", (earlier * F.col("block")).alias("first"), (F.col("quota") * F.col("block")).alias("end"))
        .groupBy("source_key")
        .agg(F.array_sort(F.collect_list(F.struct("shard", "first", "end"))).alias("ranges"))
    )
