"""Operational queries: maintenance, trips under way, consumption, salaries, history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulage import config
from haulage.functions import as_of_literal, micros_between, round_2dp

MICROS_PER_HOUR = 3_600_000_000


def _last_service_readings(events: DataFrame) -> DataFrame:
    """Highest service odometer reading per vehicle (preventive service or overhaul)."""
    return (
        events.where(
            F.col("event_kind").isin(*config.SERVICE_EVENT_KINDS)
            & F.col("odometer_km").isNotNull()
            & F.col("vehicle_id").isNotNull()
        )
        .groupBy(F.col("vehicle_id").alias("_vid"))
        .agg(F.max("odometer_km").alias("_last_service_km"))
    )


def maintenance_due(
    vehicles: DataFrame,
    events: DataFrame,
    threshold_km: int = 5000,
    include_unserviced: bool = False,
) -> DataFrame:
    """Vehicles that ran more than ``threshold_km`` since their last service reading.

    ``km_since_service`` = odometer - last reading, falling back to exactly one
    service interval when there is no reading, so such a vehicle never passes a
    strict threshold of that size. With ``include_unserviced`` every vehicle
    without a reading is also listed (``never_serviced`` true, NULL distance).
    """
    readings = _last_service_readings(events)
    joined = vehicles.select("id", "plate", "model", "odometer_km").join(
        readings, F.col("id") == F.col("_vid"), "left"
    )
    km_since = F.col("odometer_km") - F.coalesce(
        F.col("_last_service_km"), F.col("odometer_km") - F.lit(config.SERVICE_INTERVAL_KM)
    )
    out = joined.select(
        F.col("id").alias("vehicle_id"),
        "plate",
        "model",
        "odometer_km",
        km_since.cast(T.LongType()).alias("_km_since"),
        F.col("_last_service_km").isNull().alias("never_serviced"),
    )
    due = F.col("_km_since") > threshold_km
    if include_unserviced:
        return (
            out.where(F.col("never_serviced") | (~F.col("never_serviced") & due))
            .select(
                "vehicle_id",
                "plate",
                "model",
                "odometer_km",
                F.when(F.col("never_serviced"), F.lit(None).cast(T.LongType()))
                .otherwise(F.col("_km_since"))
                .alias("km_since_service"),
                "never_serviced",
            )
            .orderBy(F.col("km_since_service").desc_nulls_last(), "vehicle_id")
        )
    return (
        out.where(due)
        .select("vehicle_id", "plate", "model", "odometer_km",
                F.col("_km_since").alias("km_since_service"))
        .orderBy(F.col("km_since_service").desc(), "vehicle_id")
    )


def arrives_after(as_of: _dt.datetime) -> Column:
    """Whether a trip is still under way at ``as_of``."""
    return F.col("arrives_at") > as_of_literal(as_of)


def departed_since(as_of: _dt.datetime, days: int) -> Column:
    """Whether a trip departed since midnight ``days`` before ``as_of``."""
    since = F.date_sub(F.to_date(as_of_literal(as_of)), days).cast(T.TimestampNTZType())
    return F.col("departed_at") >= since


def trips_in_progress(vehicles: DataFrame, trips: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Trips arriving after ``as_of`` whose vehicle is on a trip, with elapsed hours.

    ``elapsed_hours`` is the whole elapsed time truncated toward zero;
    ``hours_travelling`` is its hour field (remainder of 24, same sign), as the
    source's ``EXTRACT(HOUR FROM interval)`` reads it: 30.5 hours gives 6.
    """
    now = as_of_literal(as_of)
    on_trip = vehicles.where(F.col("status") == config.STATUS_ON_TRIP).select(
        F.col("id").alias("_vid"), "plate", "model"
    )
    running = trips.where(arrives_after(as_of))
    joined = running.join(on_trip, F.col("vehicle_id") == F.col("_vid"), "inner")
    micros = micros_between(F.col("departed_at"), now)
    hours = ((micros - micros % MICROS_PER_HOUR) / MICROS_PER_HOUR).cast(T.LongType())
    return joined.select(
        F.col("id").alias("trip_id"),
        "vehicle_id",
        "plate",
        "model",
        "origin",
        "destination",
        "departed_at",
        (hours % 24).cast(T.IntegerType()).alias("hours_travelling"),
        hours.alias("elapsed_hours"),
    ).orderBy(F.col("departed_at").desc_nulls_last(), "trip_id")


def consumption_by_type(
    vehicles: DataFrame, trips: DataFrame, as_of: _dt.datetime, days: int = 30
) -> DataFrame:
    """Fuel use (l/100 km) and cost per km by vehicle type since midnight ``days`` ago.

    Both are means of per-trip ratios, computed in decimal and rounded to 2
    places; a trip with an undefined ratio is left out of that mean only.
    """
    recent = trips.where(departed_since(as_of, days))
    joined = recent.join(
        vehicles.select(F.col("id").alias("_vid"), "vehicle_type"),
        F.col("vehicle_id") == F.col("_vid"),
        "inner",
    )
    return (
        joined.groupBy("vehicle_type")
        .agg(
            F.count_distinct("_vid").alias("vehicle_count"),
            F.count(F.lit(1)).alias("trip_count"),
            round_2dp(
                F.round(F.avg(F.try_divide(F.col("fuel_liters") * F.lit(100), F.col("distance_km"))), 12)
            ).alias("avg_l_per_100km"),
            round_2dp(F.round(F.avg(F.try_divide(F.col("fuel_cost"), F.col("distance_km"))), 12)).alias(
                "avg_cost_per_km"
            ),
        )
        .orderBy(F.col("avg_l_per_100km").asc_nulls_first(), F.col("vehicle_type").asc_nulls_first())
    )


def top_salaries(drivers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-paid drivers; NULL salaries first, as the operational tier sorts."""
    order = [F.col("salary").desc_nulls_first(), F.col("id").asc()]
    top = drivers.orderBy(*order).limit(k)
    # At most k rows remain, so one ordered window over them is cheap.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        F.col("id").alias("driver_id"),
        "name",
        "salary",
    ).orderBy("position")


def vehicle_trip_history(
    vehicles: DataFrame, trips: DataFrame, drivers: DataFrame, plate
) -> DataFrame:
    """Every trip of the vehicles carrying ``plate``, newest departure first.

    ``plate`` is a string compared exactly, or a one-column DataFrame of
    plates (used to pick a plate lazily without a driver round trip).
    """
    if isinstance(plate, DataFrame):
        chosen = vehicles.join(plate.select("plate"), "plate", "left_semi")
    else:
        chosen = vehicles.where(F.col("plate") == F.lit(plate))
    ids = chosen.select(F.col("id").alias("_vid"))
    mine = trips.join(ids, F.col("vehicle_id") == F.col("_vid"), "left_semi")
    named = mine.join(
        drivers.select(F.col("id").alias("_did"), F.col("name").alias("driver_name")),
        F.col("driver_id") == F.col("_did"),
        "left",
    )
    return named.select(
        F.col("id").alias("trip_id"),
        "vehicle_id",
        "departed_at",
        "arrives_at",
        "origin",
        "destination",
        "distance_km",
        "fuel_cost",
        "driver_name",
    ).orderBy(F.col("departed_at").desc_nulls_last(), F.col("trip_id").desc())


def busiest_plate(vehicles: DataFrame, trips: DataFrame) -> DataFrame:
    """One-row DataFrame with the plate whose vehicles have the most trips."""
    counts = trips.groupBy(F.col("vehicle_id").alias("_vid")).agg(F.count(F.lit(1)).alias("_n"))
    per_plate = (
        vehicles.where(F.col("plate").isNotNull())
        .join(counts, F.col("id") == F.col("_vid"), "inner")
        .groupBy("plate")
        .agg(F.sum("_n").alias("_n"))
    )
    return per_plate.orderBy(F.col("_n").desc(), "plate").limit(1).select("plate")


def consumption_vs_rated(vehicles: DataFrame, trips: DataFrame) -> DataFrame:
    """Actual fuel use per vehicle against its rated consumption.

    ``actual_l_per_100km`` is total litres over total km of the vehicle's
    trips with a positive distance and known litres (a ratio of sums, so long
    trips weigh more), rounded to 2 places. ``excess_pct`` is how far it lies
    above (or below, negative) the rated value, to 1 place; NULL without a
    rating or without usable trips. Most excessive first, then vehicle id.
    """
    usable = trips.where(
        (F.col("distance_km") > 0) & F.col("fuel_liters").isNotNull() & F.col("vehicle_id").isNotNull()
    )
    totals = usable.groupBy(F.col("vehicle_id").alias("_vid")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("distance_km").alias("_km"),
        F.sum("fuel_liters").alias("_liters"),
    )
    joined = vehicles.select("id", "plate", "model", "rated_consumption").join(
        totals, F.col("id") == F.col("_vid"), "inner"
    )
    actual = F.try_divide(F.col("_liters") * F.lit(100), F.col("_km"))
    excess = F.try_divide((actual - F.col("rated_consumption")) * F.lit(100),
                          F.col("rated_consumption"))
    return joined.select(
        F.col("id").alias("vehicle_id"),
        "plate",
        "model",
        "rated_consumption",
        "trip_count",
        round_2dp(actual).alias("actual_l_per_100km"),
        F.round(excess, 1).cast(T.DoubleType()).alias("excess_pct"),
    ).orderBy(F.col("excess_pct").desc_nulls_last(), "vehicle_id")


def driver_trip_history(trips: DataFrame, vehicles: DataFrame, driver) -> DataFrame:
    """Every trip of one driver id, newest departure first, with the vehicle's plate.

    ``driver`` is a driver id, or a one-column DataFrame of ids (used to pick
    a driver lazily without a driver-side round trip).
    """
    if isinstance(driver, DataFrame):
        mine = trips.join(driver.select(F.col(driver.columns[0]).alias("driver_id")),
                          "driver_id", "left_semi")
    else:
        mine = trips.where(F.col("driver_id") == F.lit(driver))
    plated = mine.join(
        vehicles.select(F.col("id").alias("_vid"), "plate"),
        F.col("vehicle_id") == F.col("_vid"),
        "left",
    )
    return plated.select(
        F.col("id").alias("trip_id"),
        "driver_id",
        "vehicle_id",
        "plate",
        "departed_at",
        "origin",
        "destination",
        "distance_km",
        "fuel_cost",
    ).orderBy(F.col("departed_at").desc_nulls_last(), F.col("trip_id").desc())


def busiest_driver(trips: DataFrame) -> DataFrame:
    """One-row DataFrame with the driver id that has the most trips (lowest id on ties)."""
    return (
        trips.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), "driver_id")
        .limit(1)
        .select("driver_id")
    )
