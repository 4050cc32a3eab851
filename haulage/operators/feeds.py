"""Reducing the received feeds to their current state.

Trips, events and telemetry arrive as versions: exact copies, corrected
re-sends with a later ``received_at`` and, for events, resolutions. Every
report starts from one of these reductions.

All of them are grouped aggregations, not windows: Spark combines partial
results on the map side before the shuffle, so a key holding a large share of
the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame, key: str = "id") -> DataFrame:
    """``df`` dealt by ``key`` over all of the session's shuffle partitions.

    Adaptive execution merges partitions until they have a certain size in
    compressed bytes. Ids compress so well that many millions of them would
    meet in the hash tables of one task; a stated number is left as it is.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def _latest(column: str, order: str = "received_at") -> Column:
    """``column`` of the row with the greatest ``order``.

    One aggregate per column, so that Spark drops those a report does not use
    and reads only the others.
    """
    return F.max_by(F.col(column), F.col(order)).alias(column)


def latest_rows(df: DataFrame, key: str = "id", order: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (copies are identical)."""
    return df.groupBy(key).agg(*[_latest(c, order) for c in df.columns if c != key]).select(*df.columns)


def current_trips(trips: DataFrame, with_versions: bool = False) -> DataFrame:
    """One row per trip id: the version with the latest ``received_at``.

    Rows equal in id and received_at are copies, so ties do not matter. With
    ``with_versions`` a ``versions`` column counts the rows received for the id.
    """
    aggs = [_latest(c) for c in trips.columns if c != "id"]
    if with_versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    return trips.groupBy("id").agg(*aggs)


def current_trips_where(trips: DataFrame, window: Column) -> DataFrame:
    """Current trips that meet ``window``, without reducing the whole feed.

    Only a trip with some version in the window can have its current one
    there, so the scan finds those ids first and the rest is never grouped.
    """
    ids = trips.where(window).select("id")
    return current_trips(trips.join(ids, "id", "left_semi")).where(window)


def current_events(events: DataFrame) -> DataFrame:
    """One row per event id with its final resolution.

    Fields come from the latest-received version, except ``resolved``: true if
    any version was resolved (a resolution closes an event for good), else the
    latest version's value. ``ever_reopened`` marks events where an open
    version arrived after a resolved one.
    """
    values = [c for c in events.columns if c != "id"]
    folded = events.groupBy("id").agg(
        *[_latest(c) for c in values],
        F.bool_or(F.col("resolved")).alias("_any_resolved"),
        F.min(F.when(F.col("resolved"), F.col("received_at"))).alias("_first_resolved"),
        F.max(F.when(~F.col("resolved"), F.col("received_at"))).alias("_last_open"),
    )
    resolved = F.when(F.col("_any_resolved"), F.lit(True)).otherwise(F.col("resolved"))
    reopened = F.coalesce(F.col("_last_open") > F.col("_first_resolved"), F.lit(False))
    return folded.select(
        "id",
        *[resolved.alias(c) if c == "resolved" else F.col(c) for c in values],
        reopened.alias("ever_reopened"),
    )


def telemetry_readings(telemetry: DataFrame) -> DataFrame:
    """One row per reading id with its first arrival and the number of copies."""
    columns = [c for c in telemetry.columns if c not in ("id", "received_at")]
    folded = telemetry.groupBy("id").agg(
        F.min_by(F.struct(*columns), F.col("received_at")).alias("_first"),
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    return folded.select(
        "id", *[F.col(f"_first.{c}").alias(c) for c in columns], "received_at", "copies"
    )
