"""Keep speeding episodes current from the telemetry stream, however late readings arrive.

Two native streaming aggregations follow each other. The first keeps the
earliest received version of every reading and where any version of it was
measured; it writes each change for the days concerned. The second gathers the
readings of every vehicle and day, and hands over the days that changed. Their
runs are worked out anew and written; the sink keeps the newest runs of every
day, and episodes across midnight are joined when it is read. So a batch reads
and writes the days that it touches and nothing else.

Both states grow with the readings, as a reading may arrive at any time. They are
kept in RocksDB, so on disk, and a batch writes only what it changes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage.operators import speeding
from haulage.streaming import common

CHANGES = (
    "vehicle_id bigint, day date, id bigint, received_at timestamp_ntz, measured_at timestamp_ntz, speed_kmh int"
)


def placed_readings(readings: DataFrame) -> DataFrame:
    """Streaming aggregate: each reading's valid version, and every vehicle and day that a version named."""
    return readings.groupBy("id").agg(
        F.min(F.struct("received_at", "vehicle_id", "measured_at", "speed_kmh")).alias("r"),
        F.collect_set(F.struct("vehicle_id", F.to_date("measured_at").alias("day"))).alias("places"),
    )


def _changes(placed: DataFrame) -> DataFrame:
    """One row per reading and place; its speed is null where another version is valid."""
    here = (F.col("p.vehicle_id") == F.col("r.vehicle_id")) & (F.col("p.day") == F.to_date("r.measured_at"))
    return placed.select("id", "r", F.explode("places").alias("p")).select(
        "p.vehicle_id", "p.day", "id", "r.received_at", "r.measured_at", F.when(here, F.col("r.speed_kmh")).alias("speed_kmh")
    )


def _lowest_limit(spark: SparkSession, root: str, limit_kmh: int) -> int:
    """The lowest limit that any runs in the sink were found with, this batch's included.

    A sink that does not name it may hold runs at any speed.
    """
    marker = common.latest(spark, root)
    return limit_kmh if marker is None else min(limit_kmh, int(marker.get("limit_kmh", -(2**31))))


def stream_speeding_episodes(
    telemetry: DataFrame, root: str, checkpoint: str, limit_kmh: int = speeding.LIMIT_KMH,
    max_gap: _dt.timedelta = speeding.MAX_GAP, until_done: bool = True,
):
    """Keep the runs of every changed vehicle and day current under ``root``.

    Returns both streaming queries. A change that is handed on twice after a
    failure has no effect, as the version received first always wins.
    """
    spark = telemetry.sparkSession
    handed_on = f"{root}/changes"

    def hand_on(placed: DataFrame, batch_id: int) -> None:
        _changes(placed).write.mode("append").parquet(handed_on)

    def replace_days(days: DataFrame, batch_id: int) -> None:
        name = common.new_batch(days, root, batch_id)
        if name is None:
            return
        lowest = _lowest_limit(days.sparkSession, root, limit_kmh)
        # A day that never had a fast reading has no runs now and none to replace. The others are
        # used twice below; without the copy the state would be updated twice.
        days = days.where(F.exists("readings", lambda r: r.speed_kmh > lowest)).persist()
        try:
            fast = days.where(F.exists("readings", lambda r: r.speed_kmh > limit_kmh))
            valid = fast.select("vehicle_id", "day", F.explode("readings").alias("r")).groupBy("vehicle_id", "day", "r.id").agg(
                F.min(F.struct("r.received_at", "r.measured_at", "r.speed_kmh")).alias("v")
            ).select("vehicle_id", "id", "v.measured_at", "v.speed_kmh")
            # Each of these days has a row without a run too, which replaces the runs it had before.
            runs = speeding.day_runs(valid, limit_kmh, max_gap).unionByName(days.select("vehicle_id", "day"), allowMissingColumns=True)
            folder = f"{root}/runs/{name}"
            runs.withColumn("batch", F.lit(name)).write.parquet(folder)
        finally:
            days.unpersist()
        common.write_marker(days.sparkSession, root, name, {"runs": folder, "limit_kmh": str(lowest)})

    spark.createDataFrame([], CHANGES).write.mode("append").parquet(handed_on)
    first = common.run(
        placed_readings(telemetry).writeStream.outputMode("update").foreachBatch(hand_on), f"{checkpoint}/readings", until_done
    )
    gathered = (
        common.read_stream(spark, handed_on, spark.createDataFrame([], CHANGES).schema, files_per_batch=1000)
        .groupBy("vehicle_id", "day")
        .agg(F.collect_set(F.struct("id", "received_at", "measured_at", "speed_kmh")).alias("readings"))
    )
    second = common.run(gathered.writeStream.outputMode("update").foreachBatch(replace_days), f"{checkpoint}/days", until_done)
    return first, second


def current_episodes(spark: SparkSession, root: str, max_gap: _dt.timedelta = speeding.MAX_GAP) -> DataFrame:
    """The sink: all episodes as of the last committed batch."""
    folders = [f"{root}/runs/{name}" for name in common.committed_names(spark, root)]
    schema = f"{speeding.RUNS}, batch string"
    runs = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    newest_first = Window.partitionBy("vehicle_id", "day").orderBy(F.desc("batch"))
    newest = runs.withColumn("_age", F.rank().over(newest_first)).where("_age = 1")
    return speeding.join_runs(newest.where("first_reading_id is not null"), max_gap)
