"""Keep the vehicle status documents current from the trip stream.

State, published per micro-batch under the sink folder:

* ``picks``: one row per vehicle with its latest-departing and highest-id
  trip (``snapshots.trip_picks``), the input of its status document;
* ``docs``: the status documents, one per vehicle (seeded with every vehicle
  before the first batch, so vehicles without trips have documents too);
* ``trip_log``: every trip row received, partitioned by a hash bucket of the
  trip id. It is append-only, one folder per batch.

Each batch merges its trips into the picks with ``max`` of the pick structs,
which is O(batch) however many trips a vehicle already has: a later version
of a trip replaces the earlier one, and a late trip with an older departure
never changes the location. Only a re-send that moves a picked trip to another
vehicle or departure time can invalidate a pick; for those rare trips the
vehicles that had picked them are rebuilt from the log. Then only the vehicles
with trips in the batch get new documents, and the documents are upserted by
vehicle id.

The ids and vehicles of one batch are broadcast, so the log, picks and
documents are scanned where they lie and only what matches is shuffled. Of
earlier versions, a batch reads only when they came and where they put the trip.

Every ``compact_every`` batches these are rewritten as one compacted copy of the
log (one folder per bucket), and such copies are merged in turn (see
``common.due_for_compaction``). The batch's commit marker names the copies; later
batches read them plus the batches after them, so a lookup lists few files.
Older folders are left in place, unread.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulage import schemas
from haulage.operators import feeds, snapshots
from haulage.sources.versions import glob
from haulage.streaming import common

BUCKETS = 16
_TRIP_LOG = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.TRIPS.fields)
TRIP_LOG_SCHEMA = f"{_TRIP_LOG}, batch string, _ib int"
PLACE = "struct<received_at:timestamp_ntz,vehicle_id:bigint,departed_at:timestamp_ntz>"


def _processing_time() -> F.Column:
    return F.localtimestamp().cast(T.TimestampNTZType())


def _bucket(col: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def seed(spark: SparkSession, root: str, vehicles: DataFrame, drivers: DataFrame,
         telemetry: DataFrame | None, as_of: _dt.datetime) -> None:
    """Write the first documents (no trips yet) unless the sink already has state."""
    if common.latest(spark, root) is not None:
        return
    no_trips = spark.createDataFrame([], schemas.TRIPS)
    picks = snapshots.trip_picks(no_trips)
    docs = snapshots.status_from_picks(vehicles, picks, drivers, as_of, telemetry).withColumn(
        "updated_at", _processing_time()
    )
    picks.write.parquet(f"{root}/picks/a-seed")
    docs.write.parquet(f"{root}/docs/a-seed")
    common.write_marker(spark, root, "a-seed",
                        {"docs": f"{root}/docs/a-seed", "picks": f"{root}/picks/a-seed"})


def _newest_readings(telemetry: DataFrame, root: str, as_of: _dt.datetime) -> DataFrame:
    """Each vehicle's newest reading, written once for all batches of a run."""
    folder = f"{root}/readings/{uuid.uuid4().hex}"
    snapshots.latest_telemetry(telemetry, as_of).withColumnRenamed("reading_id", "id").write.parquet(folder)
    return telemetry.sparkSession.read.parquet(folder)


def _read_log(spark: SparkSession, root: str, batches: list[str], buckets: list[int]) -> DataFrame:
    """Trip rows of committed batches in the given buckets only (partition pruning)."""
    return common.read_log(spark, f"{root}/trip_log", TRIP_LOG_SCHEMA, batches).where(F.col("_ib").isin(buckets))


def stream_vehicle_status(
    trips: DataFrame,
    vehicles: DataFrame,
    drivers: DataFrame,
    telemetry: DataFrame | None,
    as_of: _dt.datetime,
    root: str,
    checkpoint: str,
    until_done: bool = True,
    buckets: int = BUCKETS,
    compact_every: int = 32,
):
    """Run the stream of trip rows into the status document table under ``root``."""
    spark = trips.sparkSession
    if telemetry is not None:
        telemetry = _newest_readings(telemetry, root, as_of)
    seed(spark, root, vehicles, drivers, telemetry, as_of)
    trip_cols = [f.name for f in schemas.TRIPS.fields]

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = common.new_batch(batch, root, batch_id)
        if name is None:
            return
        prev = common.latest(spark, root)
        logged = common.log_folders(spark, root, prev)

        rows = batch.dropDuplicates(["id", "received_at"]).select(*trip_cols, _bucket("id", buckets).alias("_ib"))
        log_folder = f"{root}/trip_log/batch={name}"
        rows.write.partitionBy("_ib").parquet(log_folder)
        batches = logged + [name]

        # The new versions whole, and the place that earlier ones gave to the same trips.
        fresh = spark.read.schema(TRIP_LOG_SCHEMA.replace(", batch string", "")).parquet(log_folder)
        value = F.struct(*[c for c in trip_cols if c != "id"])
        versions = fresh.where("id is not null").select("id", value.alias("cur"), F.lit(None).cast(PLACE).alias("old"))
        if logged:
            id_buckets = [int(b.rsplit("=", 1)[1]) for b in glob(spark, f"{log_folder}/_ib=*")]
            earlier = _read_log(spark, root, logged, id_buckets).join(
                F.broadcast(fresh.select("id").distinct()), "id", "left_semi"
            )
            place = F.struct("received_at", "vehicle_id", "departed_at")
            versions = versions.unionByName(earlier.select("id", place.alias("old")), allowMissingColumns=True)
        per_id = versions.groupBy("id").agg(
            F.max_by("cur", "cur.received_at").alias("cur"), F.max_by("old", "old.received_at").alias("old")
        )
        changed = per_id.where(
            F.col("old").isNull() | (F.col("cur.received_at") > F.col("old.received_at"))
        ).persist()
        left = changed.where(
            F.col("old.vehicle_id").isNotNull() & ~(
                F.col("cur.vehicle_id").eqNullSafe(F.col("old.vehicle_id"))
                & F.col("cur.departed_at").eqNullSafe(F.col("old.departed_at"))
            )
        ).select("id", F.col("old.vehicle_id").alias("vehicle_id"))

        old_picks = spark.read.parquet(prev["picks"])
        # Other trips that moved were no vehicle's pick, so without them the picks stay.
        lost = old_picks.join(F.broadcast(left), "vehicle_id").where(
            (F.col("by_departure.id") == F.col("id")) | (F.col("by_id.id") == F.col("id"))
        )
        lost_ids = [r[0] for r in lost.select("vehicle_id").distinct().collect()]

        steady = snapshots.pick_candidates(changed.select("id", "cur.*"))
        touched = steady.select("vehicle_id").distinct()
        merged = snapshots.merge_picks(
            steady.unionByName(old_picks.join(F.broadcast(touched), "vehicle_id", "left_semi"))
        )
        if lost_ids:
            rebuilt = _rebuild(spark, root, batches, lost_ids, buckets).persist()
            merged = merged.join(
                F.broadcast(spark.createDataFrame([(v,) for v in lost_ids], "vehicle_id bigint")),
                "vehicle_id", "left_anti",
            ).unionByName(rebuilt)
            touched = touched.unionByName(
                spark.createDataFrame([(v,) for v in lost_ids], "vehicle_id bigint")
            ).distinct()
        touched = touched.persist()

        picks = old_picks.join(F.broadcast(touched), "vehicle_id", "left_anti").unionByName(merged)
        picks_folder = f"{root}/picks/{name}"
        picks.write.parquet(picks_folder)
        picks = spark.read.parquet(picks_folder)

        affected = vehicles.join(F.broadcast(touched.withColumnRenamed("vehicle_id", "id")), "id", "left_semi")
        readings = telemetry
        if telemetry is not None:
            readings = telemetry.join(F.broadcast(touched), "vehicle_id", "left_semi")
        updated = snapshots.status_from_picks(
            affected, picks.join(F.broadcast(touched), "vehicle_id", "left_semi"), drivers, as_of, readings
        ).withColumn("updated_at", _processing_time())
        before = spark.read.schema(schemas.VEHICLE_STATUS_DOC).parquet(prev["docs"])
        docs_folder = f"{root}/docs/{name}"
        before.join(F.broadcast(affected.select(F.col("id").alias("vehicle_id"))), "vehicle_id", "left_anti") \
            .unionByName(updated).write.parquet(docs_folder)
        for kept in [changed, touched] + ([rebuilt] if lost_ids else []):
            kept.unpersist()
        fields = {"docs": docs_folder, "picks": picks_folder, "compacted": prev.get("compacted") or ""}
        due, level = common.due_for_compaction(batches, compact_every)
        if due:
            copies = [b for b in batches if b not in due]
            fields["compacted"] = " ".join([*copies, _compact(spark, root, due, f"c{level}-{name}")])
        common.write_marker(spark, root, name, fields)

    writer = trips.writeStream.foreachBatch(process)
    return common.run(writer, checkpoint, until_done)


def _compact(spark: SparkSession, root: str, batches: list[str], label: str) -> str:
    """Rewrite the log of ``batches`` as one copy, one folder per bucket."""
    rows = common.read_log(spark, f"{root}/trip_log", TRIP_LOG_SCHEMA, batches).drop("batch")
    rows.repartition("_ib").write.partitionBy("_ib").parquet(f"{root}/trip_log/batch={label}")
    return label


def _rebuild(spark: SparkSession, root: str, batches: list[str], vehicle_ids: list[int], buckets: int) -> DataFrame:
    """Picks of the given vehicles recomputed from every version of their trips.

    The list of vehicles is bounded by the re-sent trips of one micro-batch.
    """
    wanted = F.broadcast(spark.createDataFrame([(v,) for v in vehicle_ids], "vehicle_id bigint"))
    log = common.read_log(spark, f"{root}/trip_log", TRIP_LOG_SCHEMA, batches)
    ids = log.join(wanted, "vehicle_id", "left_semi").select("id").distinct()
    id_buckets = [r[0] for r in ids.select(_bucket("id", buckets)).distinct().collect()]
    versions = _read_log(spark, root, batches, id_buckets).join(F.broadcast(ids), "id", "left_semi")
    current = feeds.current_trips(versions.drop("batch", "_ib")).join(wanted, "vehicle_id", "left_semi")
    return snapshots.trip_picks(current)


def current_documents(spark: SparkSession, root: str) -> DataFrame:
    """The status documents as of the last committed batch."""
    marker = common.latest(spark, root)
    if marker is None:
        return spark.createDataFrame([], schemas.VEHICLE_STATUS_DOC)
    return spark.read.schema(schemas.VEHICLE_STATUS_DOC).parquet(marker["docs"])
