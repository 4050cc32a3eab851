"""Keep each vehicle's newest telemetry reading current from the reading stream.

A native streaming aggregation: ``max`` of a struct led by the measurement
time and reading id, grouped by vehicle. Spark keeps one state row per
vehicle in its checkpointed state store and emits only the vehicles that
changed (update mode). The result does not depend on arrival order, copies
change nothing, and readings after ``as_of`` never enter.

The state store has as many partitions as ``spark.sql.shuffle.partitions``
when the query first starts (streams run without adaptive execution), and a
restart keeps that number; size it to the expected number of keys.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage.functions import as_of_literal
from haulage.streaming import common

FIELDS = ["latitude", "longitude", "fuel_level", "engine_temp", "speed_kmh"]
OUTPUT = (
    "vehicle_id bigint, reading_id bigint, measured_at timestamp_ntz, latitude decimal(9,6), "
    "longitude decimal(9,6), fuel_level int, engine_temp int, speed_kmh int"
)


def newest_readings(readings: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Streaming aggregate: the newest reading per vehicle at or before ``as_of``."""
    return (
        readings.where(F.col("measured_at") <= as_of_literal(as_of))
        .groupBy("vehicle_id")
        .agg(F.max(F.struct("measured_at", "id", *FIELDS)).alias("r"))
        .select(
            "vehicle_id",
            F.col("r.id").alias("reading_id"),
            F.col("r.measured_at").alias("measured_at"),
            *[F.col(f"r.{f}").alias(f) for f in FIELDS],
        )
    )


def stream_latest_telemetry(
    readings: DataFrame, as_of: _dt.datetime, root: str, checkpoint: str, until_done: bool = True
):
    """Upsert one row per changed vehicle into the sink table under ``root``."""

    def upsert(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        name = common.new_batch(changed, root, batch_id)
        if name is None:
            return
        # A query with a new checkpoint may bring readings older than the sink's.
        merged = current_readings(spark, root).unionByName(changed).groupBy("vehicle_id").agg(
            F.max(F.struct("measured_at", "reading_id", *FIELDS)).alias("r")
        ).select("vehicle_id", "r.*")
        folder = f"{root}/readings/{name}"
        merged.write.parquet(folder)
        common.write_marker(spark, root, name, {"readings": folder})

    writer = (
        newest_readings(readings, as_of)
        .writeStream.outputMode("update")
        .foreachBatch(upsert)
    )
    return common.run(writer, checkpoint, until_done)


def current_readings(spark: SparkSession, root: str) -> DataFrame:
    """The sink: each vehicle's newest reading as of the last committed batch."""
    marker = common.latest(spark, root)
    if marker is None:
        return spark.createDataFrame([], OUTPUT)
    return spark.read.schema(OUTPUT).parquet(marker["readings"])
