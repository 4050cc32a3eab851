"""Keep per-day trip counts and km current from the trip stream.

A row is on time when its departure is no more than ``lateness`` behind the
latest departure received strictly before it; late rows are not counted.
This is an exact per-row rule, so instead of Spark's watermark (which moves
only between micro-batches) each batch computes every row's bound from the
running maximum carried from earlier batches and the rows before it in the
batch (``snapshots.arrival_bounds``). Each trip id counts once, with its
first on-time version; the ids already counted are kept as an append-only
log partitioned by a hash bucket of the id, so a batch reads only the buckets
its own ids fall in, and the per-day totals as a small table, both published
per batch. A batch's ids are broadcast to the log, of which only the ids that
are counted again are shuffled. The late rows a batch leaves out are kept too, as a quarantine
table, so that nothing is dropped silently. Every ``compact_every`` batches
these become one compacted copy of the id log, and such copies are merged in turn
(see ``common.due_for_compaction``). The commit marker names the copies, so
lookups list few files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulage.operators import snapshots
from haulage.streaming import common

DAYS_SCHEMA = "day date, trips bigint, km bigint"
COUNTED_SCHEMA = "id bigint, departed_at timestamp_ntz, distance_km bigint, batch string, _ib int"
BUCKETS = 16


def stream_daily_activity(
    trips: DataFrame, root: str, checkpoint: str, lateness: str = "2 days",
    until_done: bool = True, buckets: int = BUCKETS, compact_every: int = 32,
):
    """Run the trip stream into the per-day counter under ``root``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = common.new_batch(batch, root, batch_id)
        if name is None:
            return
        prev = common.latest(spark, root)
        logged = common.log_folders(spark, root, prev)
        seen = prev.get("max_departed") if prev else None

        rows = batch.select("id", "received_at", "departed_at", "distance_km").dropDuplicates(["id", "received_at"]).persist()
        bounded = snapshots.arrival_bounds(rows, lateness)
        if seen:
            carried = F.lit(seen).cast(T.TimestampNTZType()) - F.expr(f"INTERVAL {lateness}")
            bounded = bounded.withColumn("bound", F.greatest("bound", carried))
        # Both the counted and the late rows come from these.
        bounded = bounded.persist()
        on_time = bounded.where(
            F.col("departed_at").isNotNull()
            & (F.col("bound").isNull() | (F.col("departed_at") >= F.col("bound")))
        )
        late = bounded.where(F.col("departed_at") < F.col("bound")).select(
            F.col("id").alias("trip_id"), "departed_at", "received_at", "bound"
        )
        first = on_time.groupBy("id").agg(
            F.min_by(F.struct("departed_at", "distance_km"), F.col("received_at")).alias("f")
        ).select("id", "f.departed_at", "f.distance_km")
        first = first.withColumn("_ib", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int"))
        first = first.persist()
        if logged:
            wanted = [r[0] for r in first.select("_ib").distinct().collect()]
            counted = common.read_log(spark, f"{root}/counted_ids", COUNTED_SCHEMA, logged).where(
                F.col("_ib").isin(wanted)
            )
            again = counted.select("id").join(F.broadcast(first.select("id")), "id", "left_semi")
            fresh = first.join(again, "id", "left_anti")
        else:
            fresh = first

        late.write.parquet(f"{root}/late_rows/batch={name}")
        fresh.write.partitionBy("_ib").parquet(f"{root}/counted_ids/batch={name}")
        new_rows = spark.read.schema(COUNTED_SCHEMA.replace(", batch string", "")).parquet(
            f"{root}/counted_ids/batch={name}"
        )
        increments = new_rows.groupBy(F.to_date("departed_at").alias("day")).agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum("distance_km"), F.lit(0)).alias("km"),
        )
        before = (spark.read.schema(DAYS_SCHEMA).parquet(prev["days"]) if prev
                  else spark.createDataFrame([], DAYS_SCHEMA))
        days = before.unionByName(increments).groupBy("day").agg(
            F.sum("trips").cast("long").alias("trips"), F.sum("km").cast("long").alias("km")
        )
        days_folder = f"{root}/days/{name}"
        days.write.parquet(days_folder)

        batch_max = rows.agg(F.max("departed_at").alias("m")).first()["m"]
        rows.unpersist()
        bounded.unpersist()
        first.unpersist()
        candidates = [v for v in (seen, batch_max.isoformat(sep=" ") if batch_max else None) if v]
        new_seen = max(candidates) if candidates else ""
        fields = {"days": days_folder, "max_departed": new_seen, "compacted": (prev or {}).get("compacted") or ""}
        folders = [*logged, name]
        due, level = common.due_for_compaction(folders, compact_every)
        if due:
            label = f"c{level}-{name}"
            common.read_log(spark, f"{root}/counted_ids", COUNTED_SCHEMA, due).drop("batch").repartition("_ib") \
                .write.partitionBy("_ib").parquet(f"{root}/counted_ids/batch={label}")
            fields["compacted"] = " ".join([*(f for f in folders if f not in due), label])
        common.write_marker(spark, root, name, fields)

    writer = trips.writeStream.foreachBatch(process)
    return common.run(writer, checkpoint, until_done)


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows the counter left out as late, from every committed batch."""
    markers = [n for n in common.committed_names(spark, root) if n.startswith("b-")]
    schema = "trip_id bigint, departed_at timestamp_ntz, received_at timestamp_ntz, bound timestamp_ntz"
    if not markers:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch string").parquet(f"{root}/late_rows").where(
        F.col("batch").isin(markers)
    ).drop("batch").orderBy("received_at", "trip_id")


def current_days(spark: SparkSession, root: str) -> DataFrame:
    """Per-day trips and km as of the last committed batch."""
    marker = common.latest(spark, root)
    if marker is None:
        return spark.createDataFrame([], DAYS_SCHEMA)
    return spark.read.schema(DAYS_SCHEMA).parquet(marker["days"]).orderBy("day")
