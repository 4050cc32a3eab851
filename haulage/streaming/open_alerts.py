"""Keep the open-alert documents current from the event stream.

Events are folded per id by a native streaming aggregation (update mode):
the latest-received version's fields and whether any version was resolved.
That fold lives in Spark's checkpointed state store, so a resolution closes
an alert for good, across restarts, even if an open copy arrives later. Each
micro-batch upserts the alerts that are open and deletes the ones that closed.
Alert age is computed when the documents are read.

The state store has as many partitions as ``spark.sql.shuffle.partitions``
when the query first starts (streams run without adaptive execution), and a
restart keeps that number; size it to the expected number of keys.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage import schemas
from haulage.operators import snapshots
from haulage.streaming import common

EVENT_COLUMNS = [f.name for f in schemas.VEHICLE_EVENTS.fields]
STATE_SCHEMA = ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in schemas.VEHICLE_EVENTS.fields
)


def folded_events(events: DataFrame) -> DataFrame:
    """Streaming fold per event id: latest version, resolved if any version was."""
    values = [c for c in EVENT_COLUMNS if c != "id"]
    return (
        events.groupBy("id")
        .agg(
            F.max_by(F.struct(*values), F.col("received_at")).alias("_latest"),
            F.bool_or(F.col("resolved")).alias("_any_resolved"),
        )
        .select(
            "id",
            *[
                (F.when(F.col("_any_resolved"), F.lit(True)).otherwise(F.col("_latest.resolved"))
                 if c == "resolved" else F.col(f"_latest.{c}")).alias(c)
                for c in values
            ],
        )
    )


def stream_open_alerts(events: DataFrame, root: str, checkpoint: str, until_done: bool = True):
    """Upsert open and delete closed alert documents by event id under ``root``."""

    def apply(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        name = common.new_batch(changed, root, batch_id)
        if name is None:
            return
        before = open_events(spark, root)
        kept = before.join(changed.select("id"), "id", "left_anti")
        now_open = changed.where(F.col("resolved") == F.lit(False)).select(*EVENT_COLUMNS)
        folder = f"{root}/open_events/{name}"
        kept.unionByName(now_open).write.parquet(folder)
        common.write_marker(spark, root, name, {"open_events": folder})

    writer = folded_events(events).writeStream.outputMode("update").foreachBatch(apply)
    return common.run(writer, checkpoint, until_done)


def open_events(spark: SparkSession, root: str) -> DataFrame:
    """Folded events that are open as of the last committed batch."""
    marker = common.latest(spark, root)
    if marker is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(marker["open_events"])


def current_alerts(
    spark: SparkSession, root: str, vehicles: DataFrame, as_of: _dt.datetime
) -> DataFrame:
    """The alert documents, with plate and age computed at ``as_of`` on read."""
    return snapshots.open_alerts(open_events(spark, root), vehicles, as_of)
