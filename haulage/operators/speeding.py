"""Speeding episodes: neighbouring readings of a vehicle that are all too fast.

Readings are ordered within one vehicle and day, and what crosses midnight is
joined from the days' results. So a vehicle with very many readings is spread
over many tasks, and a late reading changes the runs of its own day only.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulage.functions import epoch_micros
from haulage.operators import feeds

LIMIT_KMH = 90
MAX_GAP = _dt.timedelta(minutes=30)

RUNS = (
    "vehicle_id bigint, day date, first_reading_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "readings bigint, top_speed_kmh int, opens boolean, closes boolean"
)


def _apart(start: Column, end: Column, max_gap: _dt.timedelta) -> Column:
    return epoch_micros(end) - epoch_micros(start) > F.lit(max_gap // _dt.timedelta(microseconds=1))


def day_runs(readings: DataFrame, limit_kmh: int = LIMIT_KMH, max_gap: _dt.timedelta = MAX_GAP) -> DataFrame:
    """Runs of too fast readings within each vehicle and day.

    ``readings`` has one row per reading: id, vehicle_id, measured_at and
    speed_kmh. Readings without a speed are left out. ``opens`` and ``closes``
    tell whether a run holds the day's first or last reading, so that it may go
    on in the day before or after.
    """
    in_day = Window.partitionBy("vehicle_id", "day").orderBy("measured_at", "id")
    fast = F.col("speed_kmh") > limit_kmh
    begins = fast & (
        F.coalesce(F.lag(~fast).over(in_day), F.lit(True))
        | _apart(F.lag("measured_at").over(in_day), F.col("measured_at"), max_gap)
    )
    return (
        readings.where("speed_kmh is not null")
        .select("vehicle_id", F.to_date("measured_at").alias("day"), "id", "measured_at", "speed_kmh")
        .withColumns({
            "_begins": begins,
            "_first": F.lag("id").over(in_day).isNull(),
            "_last": F.lead("id").over(in_day).isNull(),
        })
        .withColumn("_run", F.count_if("_begins").over(in_day))
        .where(fast)
        .groupBy("vehicle_id", "day", "_run")
        .agg(
            F.min_by("id", F.struct("measured_at", "id")).alias("first_reading_id"),
            F.min("measured_at").alias("started_at"),
            F.max("measured_at").alias("ended_at"),
            F.count(F.lit(1)).alias("readings"),
            F.max("speed_kmh").alias("top_speed_kmh"),
            F.bool_or("_first").alias("opens"),
            F.bool_or("_last").alias("closes"),
        )
        .drop("_run")
    )


def join_runs(runs: DataFrame, max_gap: _dt.timedelta = MAX_GAP) -> DataFrame:
    """Episodes from the runs of all days, joined where one goes on after midnight.

    ``max_gap`` is at most a day, as neighbours are then in the same or in
    adjacent days. Only runs at a day's ends, two per vehicle and day at most,
    are put in order; each of the others is an episode of its own.
    """
    if max_gap > _dt.timedelta(days=1):
        raise ValueError("max_gap may be one day at most")
    at_end = F.col("opens") | F.col("closes")
    by_time = Window.partitionBy("vehicle_id", "_alone").orderBy("started_at", "first_reading_id")
    goes_on = (
        F.col("opens")
        & (F.date_diff("day", F.lag("day").over(by_time)) == 1)
        & F.lag("closes").over(by_time)
        & ~_apart(F.lag("ended_at").over(by_time), F.col("started_at"), max_gap)
    )
    return (
        runs.withColumn("_alone", F.when(~at_end, F.col("first_reading_id")))
        .withColumn("_new", ~F.coalesce(goes_on, F.lit(False)))
        .withColumn("_episode", F.count_if("_new").over(by_time))
        .groupBy("vehicle_id", "_alone", "_episode")
        .agg(
            F.min_by("first_reading_id", F.struct("started_at", "first_reading_id")).alias("first_reading_id"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            F.max("top_speed_kmh").alias("top_speed_kmh"),
        )
        .select("first_reading_id", "vehicle_id", "started_at", "ended_at", "readings", "top_speed_kmh")
    )


def speeding_episodes(
    telemetry: DataFrame, limit_kmh: int = LIMIT_KMH, max_gap: _dt.timedelta = MAX_GAP
) -> DataFrame:
    """All speeding episodes of the telemetry feed, one row each.

    An episode is a longest run of a vehicle's neighbouring readings, by
    measurement time and id, that are all faster than ``limit_kmh`` and follow
    each other within ``max_gap``.
    """
    return join_runs(day_runs(feeds.telemetry_readings(telemetry), limit_kmh, max_gap), max_gap)
