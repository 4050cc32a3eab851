"""Global shuffle of a corpus into shards."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulage import config
from haulage.llm.tables import text_bytes

#: Text bytes that one task shuffles in memory.
BUCKET_BYTES = 16 << 20


def shard_of(key: str, shards: int, seed: int) -> Column:
    """The shard whose seeded hash with the key is highest.

    With one more shard, a key stays where it is or moves to the new shard.
    """
    scores = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.struct(F.xxhash64(F.lit(seed), s, F.col(key)).alias("score"), s.alias("shard")),
    )
    return F.array_max(scores)["shard"]


def write_shards(docs: DataFrame, shards: int, seed: int = 17, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shuffle ``docs`` into ``shards`` folders and read them back.

    Two passes: rows are scattered by seeded hashes into buckets that fit in
    memory, and each bucket is then put in a random order (Fisher-Yates) and
    written. Returns the columns of ``docs`` with ``shard`` and ``slot``, the
    row's place in its shard, without gaps from 0. ``key`` and the number of
    shards alone decide the shard. Rows without a key share one shard, and
    null texts count as empty.
    """
    names = ("shard", "slot", "_bucket", "_place", "_row", "_rows", "_start")
    if taken := {c for c in docs.columns if c.lower() in names}:
        raise ValueError(f"columns with reserved names: {sorted(taken)}")
    buckets = max(1, math.ceil(text_bytes(docs, text) / shards / BUCKET_BYTES))
    spread = F.pmod(F.xxhash64(F.lit(seed + 1), key, text, F.monotonically_increasing_id()), F.lit(buckets))
    path = config.new_run_dir(docs.sparkSession, "corpus-shards")
    shuffled = (
        docs.withColumn("_bucket", spread.cast("int"))
        .select(shard_of(key, shards, seed).alias("shard"), "_bucket", F.struct(*docs.columns).alias("_row"))
        .groupBy("shard", "_bucket")
        .agg(F.shuffle(F.collect_list("_row"), seed).alias("_rows"))
        .select("shard", "_bucket", F.posexplode("_rows").alias("_place", "_row"))
        .select("shard", "_bucket", "_place", "_row.*")
    )
    shuffled.write.partitionBy("shard").parquet(path)
    written = docs.sparkSession.read.schema(shuffled.schema).parquet(path)
    sizes = written.groupBy("shard", "_bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    return written.join(starts, ["shard", "_bucket"]).select(
        *docs.columns, "shard", (F.col("_start") + F.col("_place")).alias("slot")
    )
