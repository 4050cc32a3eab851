"""What lies between the successive trips of a driver or a vehicle.

Both reports order trips by departure, then id. They do so within one day, so
that a driver or vehicle with very many trips is spread over many tasks; what a
day needs from other days comes from a summary of one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulage.functions import folded_text, micros_between

MICROS_PER_HOUR = 3_600_000_000


def driver_rest_breaches(trips: DataFrame, min_rest_hours: float = 11) -> DataFrame:
    """Trips that a driver began less than ``min_rest_hours`` after being free of all earlier ones.

    ``trips`` has one row per trip. Trips without a driver, or that do not arrive
    after they depart, are left out. The rest is negative if the driver was still
    under way. ``previous_trip_id`` is the earlier trip that arrived last, the
    higher id if several did.
    """
    valid = trips.where("driver_id is not null and departed_at < arrives_at").select(
        "driver_id", F.to_date("departed_at").alias("day"), "departed_at", "id", F.struct("arrives_at", "id").alias("arrival")
    )
    earlier_days = Window.partitionBy("driver_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = valid.groupBy("driver_id", "day").agg(F.max("arrival").alias("latest")).select(
        "driver_id", "day", F.max("latest").over(earlier_days).alias("before")
    )
    earlier = Window.partitionBy("driver_id", "day").orderBy("departed_at", "id").rowsBetween(Window.unboundedPreceding, -1)
    # greatest() skips nulls.
    last = F.greatest(F.max("arrival").over(earlier), "before")
    rest = micros_between(F.col("last.arrives_at"), F.col("departed_at"))
    return (
        valid.join(carried, ["driver_id", "day"]).withColumn("last", last).where(rest < int(min_rest_hours * MICROS_PER_HOUR))
        .select(
            F.col("id").alias("trip_id"), "driver_id", "departed_at", F.col("last.id").alias("previous_trip_id"),
            F.col("last.arrives_at").alias("free_from"), (rest / MICROS_PER_HOUR).alias("rest_hours"),
        )
    )


def empty_runs(trips: DataFrame) -> DataFrame:
    """Runs between cities that vehicles made without freight, as their next trip began elsewhere.

    ``trips`` has one row per trip. A city's spellings are merged. Next to a trip
    with an unknown city no run is assumed. ``loaded_trips`` counts the trips with
    freight on the same way.
    """
    routes = trips.select(
        "vehicle_id", "departed_at", "id", folded_text(F.col("origin")).alias("origin"), folded_text(F.col("destination")).alias("destination")
    )
    # In a struct, an unknown city differs from there being no further trip.
    placed = routes.where("vehicle_id is not null and departed_at is not null").select(
        "vehicle_id", F.to_date("departed_at").alias("day"), F.struct("departed_at", "id").alias("order"), F.struct("origin").alias("from"), "destination"
    )
    first = placed.groupBy("vehicle_id", "day").agg(F.min_by("from", "order").alias("from"))
    next_day = first.select("vehicle_id", "day", F.lead("from").over(Window.partitionBy("vehicle_id").orderBy("day")).alias("later"))
    following = F.lead("from").over(Window.partitionBy("vehicle_id", "day").orderBy("order"))
    runs = (
        placed.join(next_day, ["vehicle_id", "day"])
        .select("vehicle_id", F.col("destination").alias("from_city"), F.coalesce(following, "later")["origin"].alias("to_city"))
        .where("from_city <> to_city")
        .groupBy("from_city", "to_city", "vehicle_id").agg(F.count("*").alias("runs"))
        .groupBy("from_city", "to_city").agg(F.sum("runs").alias("runs"), F.count("*").alias("vehicles"))
    )
    loaded = routes.groupBy(F.col("origin").alias("from_city"), F.col("destination").alias("to_city")).agg(F.count("*").alias("loaded_trips"))
    return runs.join(loaded, ["from_city", "to_city"], "left").fillna(0, "loaded_trips")
