"""What vehicles did on their trips, and how much of the time they were on any."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulage.functions import epoch_micros, month_key

MICROS_PER_HOUR = 3_600_000_000
FUEL_ERROR = 255
TEMPERATURE_ERROR = -40


def trip_telemetry(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Readings, top speed, top engine temperature and fuel levels of each trip.

    ``trips`` has one row per trip and ``readings`` one per reading. A reading
    can only belong to its vehicle's last trip that departed by then (the higher
    id if several did at once), and does so if that trip has not arrived before.

    Both feeds are merged in the order of time, within one vehicle and day, so
    that a busy vehicle is spread over many tasks. The trip that a day begins
    with comes from a summary of one row per vehicle and day.
    """
    departed = trips.where("vehicle_id is not null and departed_at is not null").select(
        "vehicle_id", F.to_date("departed_at").alias("day"), F.col("departed_at").alias("at"),
        F.struct("departed_at", "id", "arrives_at").alias("trip"),
    )
    measured = readings.select(
        "vehicle_id", F.to_date("measured_at").alias("day"), F.col("measured_at").alias("at"),
        F.struct("id", "speed_kmh", "engine_temp", "fuel_level").alias("reading"),
    )
    earlier = Window.partitionBy("vehicle_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        departed.groupBy("vehicle_id", "day").agg(F.max("trip").alias("trip"))
        .unionByName(measured.select("vehicle_id", "day").distinct(), allowMissingColumns=True)
        .groupBy("vehicle_id", "day").agg(F.max("trip").alias("trip"))
        .withColumn("trip", F.max("trip").over(earlier))
        .where("trip is not null")
        .select("vehicle_id", "day", F.col("day").cast("timestamp_ntz").alias("at"), "trip")
    )
    # At equal times trips come first, by departure and id, as nulls sort before readings.
    by_time = Window.partitionBy("vehicle_id", "day").orderBy("at", F.col("reading.id").asc_nulls_first(), "trip")
    merged = departed.unionByName(carried).unionByName(measured, allowMissingColumns=True)
    owned = (
        merged.withColumn("trip", F.last("trip", ignorenulls=True).over(by_time))
        .where("reading is not null and trip.arrives_at >= at")
        .select("vehicle_id", F.col("trip.id").alias("trip_id"), F.struct("at", "reading.id").alias("order"), "reading")
    )
    fuel = F.when(F.col("reading.fuel_level") != FUEL_ERROR, F.col("reading.fuel_level"))
    known = F.when(fuel.isNotNull(), F.col("order"))
    return owned.groupBy("trip_id", "vehicle_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("reading.speed_kmh").alias("top_speed_kmh"),
        F.max(F.when(F.col("reading.engine_temp") != TEMPERATURE_ERROR, F.col("reading.engine_temp"))).alias("top_engine_temp"),
        F.min_by(fuel, known).alias("start_fuel"),
        F.max_by(fuel, known).alias("end_fuel"),
    )


def _start_of(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def vehicle_utilization(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Per vehicle and month, the hours on any trip and the hours booked on several.

    A trip covers the time from departure to arrival; trips without one of the
    two, that arrive no later than they depart, or of unknown vehicles are left
    out. Trips are cut at midnight. Within a vehicle's day, departures and
    arrivals in the order of time give the number of trips under way, so that
    no pairs of trips are compared and a busy vehicle is spread over many tasks.
    """
    valid = trips.where("departed_at < arrives_at").join(vehicles.select(F.col("id").alias("vehicle_id")), "vehicle_id", "left_semi")
    # A trip that arrives at midnight does not reach into the new day.
    last_day = F.to_date(F.col("arrives_at") - F.expr("interval 1 microsecond"))
    first_day = F.to_date("departed_at")
    days = valid.select("vehicle_id", "departed_at", "arrives_at", F.explode(F.sequence(first_day, last_day)).alias("day"))
    in_day = days.select(
        "vehicle_id", "day",
        F.greatest("departed_at", _start_of(F.col("day"))).alias("start"),
        F.least("arrives_at", _start_of(F.date_add("day", 1))).alias("end"),
        # A trip counts once in every month that it touches.
        ((F.dayofmonth("day") == 1) | (F.col("day") == F.to_date("departed_at"))).cast("long").alias("enters"),
    )
    changes = in_day.select(
        "vehicle_id", "day", "enters",
        F.inline(F.array(
            F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
        )),
    ).groupBy("vehicle_id", "day", "at").agg(
        F.sum("change").alias("change"), F.sum(F.when(F.col("change") > 0, F.col("enters")).otherwise(0)).alias("trips")
    )
    by_time = Window.partitionBy("vehicle_id", "day").orderBy("at")
    depth = changes.withColumns({
        "under_way": F.sum("change").over(by_time),
        "micros": epoch_micros(F.lead("at").over(by_time)) - epoch_micros(F.col("at")),
    })

    def hours(least: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("under_way") >= least, F.col("micros"))), F.lit(0)) / MICROS_PER_HOUR

    month_hours = F.dayofmonth(F.last_day(F.first("day"))) * 24
    return (
        depth.groupBy("vehicle_id", month_key(F.col("day")).alias("month"))
        .agg(
            F.sum("trips").alias("trips"), hours(1).alias("busy_hours"), hours(2).alias("double_booked_hours"), month_hours.alias("_hours")
        )
        .select(
            "vehicle_id", "month", "trips", "busy_hours", "double_booked_hours",
            (100 * F.col("busy_hours") / F.col("_hours")).alias("busy_pct"),
        )
    )
