"""Snapshot builders: status documents, alerts, the dashboard and daily activity.

"Latest row per key" is always a grouped ``max`` over a struct whose leading
fields are the ordering (``max`` compares structs field by field). It is a
partial-then-final aggregate, so a very busy vehicle is reduced on the map
side before its rows meet in one task.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulage import config, schemas
from haulage.functions import (
    as_of_literal,
    duration_text,
    exclusive_prefix,
    floor_div,
    micros_between,
    struct_lookup,
)

_TRIP_FIELDS = ["origin", "destination", "arrives_at", "cargo_kg", "driver_id"]


def pick_candidates(trips: DataFrame) -> DataFrame:
    """Each trip as a candidate for its vehicle's two picks (see ``trip_picks``).

    ``by_departure`` leads with the departure (a NULL departure loses), then
    the trip id; ``by_id`` leads with the trip id. Both carry ``received_at``
    next when present, so a later version of the same trip wins, and then the
    trip fields present in ``trips``.
    """
    fields = [f for f in _TRIP_FIELDS if f in trips.columns]
    version = ["received_at"] if "received_at" in trips.columns else []
    return trips.where(F.col("vehicle_id").isNotNull()).select(
        "vehicle_id",
        F.struct(
            F.col("departed_at").isNotNull().alias("_has_departure"),
            F.col("departed_at"),
            F.col("id"),
            *version,
            *fields,
        ).alias("by_departure"),
        F.struct(F.col("id"), *version, *fields).alias("by_id"),
    )


def merge_picks(candidates: DataFrame) -> DataFrame:
    """Per vehicle, the greatest candidate of each pick (``max`` of the structs)."""
    return candidates.groupBy("vehicle_id").agg(
        F.max("by_departure").alias("by_departure"), F.max("by_id").alias("by_id")
    )


def trip_picks(trips: DataFrame) -> DataFrame:
    """Per vehicle: the latest-departing trip and the highest-id trip.

    Latest departure breaks ties by the higher trip id and lets a NULL
    departure lose to any value. Both picks come from one aggregation.
    """
    return merge_picks(pick_candidates(trips))


def last_location(vehicles: DataFrame, trips: DataFrame) -> DataFrame:
    """Each vehicle's location: destination of its latest-departing trip, or ``Base``.

    The trip need not have arrived. ``Base`` only when the vehicle has no trip.
    """
    picks = pick_candidates(trips).groupBy("vehicle_id").agg(
        F.max("by_departure").alias("by_departure")
    )
    joined = vehicles.select(F.col("id").alias("vehicle_id")).join(picks, "vehicle_id", "left")
    return joined.select(
        "vehicle_id",
        F.when(F.col("by_departure").isNull(), F.lit(config.DEFAULT_LOCATION))
        .otherwise(F.col("by_departure.destination"))
        .alias("location"),
        F.col("by_departure.id").alias("trip_id"),
    )


def _driver_names(drivers: DataFrame) -> DataFrame:
    return drivers.select(F.col("id").alias("_did"), F.col("name").alias("driver_name"))


def _cargo_text(col) -> T:
    return F.when(col.isNull(), F.lit(None).cast(T.StringType())).otherwise(
        F.concat(col.cast(T.StringType()), F.lit(" kg"))
    )


def current_trip(
    vehicles: DataFrame, trips: DataFrame, drivers: DataFrame, order_by: str = "id"
) -> DataFrame:
    """Trip details for every vehicle whose status is exactly on-trip.

    ``order_by='id'`` takes the highest trip id (file order); ``'departed_at'``
    takes the latest departure, the same trip ``last_location`` uses.
    """
    pick = "by_id" if order_by == "id" else "by_departure"
    if order_by not in ("id", "departed_at"):
        raise ValueError("order_by must be 'id' or 'departed_at'")
    picks = pick_candidates(trips).groupBy("vehicle_id").agg(F.max(pick).alias(pick))
    on_trip = vehicles.where(F.col("status") == config.STATUS_ON_TRIP).select(
        F.col("id").alias("vehicle_id")
    )
    joined = on_trip.join(picks, "vehicle_id", "left").select(
        "vehicle_id", F.col(pick).alias("t")
    )
    named = joined.join(_driver_names(drivers), F.col("t.driver_id") == F.col("_did"), "left")
    return named.select(
        "vehicle_id",
        F.col("t.id").alias("trip_id"),
        F.col("t.origin").alias("origin"),
        F.col("t.destination").alias("destination"),
        F.col("t.arrives_at").alias("eta"),
        _cargo_text(F.col("t.cargo_kg")).alias("cargo"),
        F.col("t.driver_id").alias("driver_id"),
        "driver_name",
    )


def latest_telemetry(telemetry: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Each vehicle's newest reading measured at or before ``as_of``.

    Later readings (device clocks running ahead included) are ignored; ties on
    the measurement time go to the higher reading id. Copies of a reading carry
    the same values, so they need no separate reduction.
    """
    fields = ["latitude", "longitude", "fuel_level", "engine_temp", "speed_kmh"]
    latest = (
        telemetry.where(F.col("measured_at") <= as_of_literal(as_of))
        .groupBy("vehicle_id")
        .agg(F.max(F.struct("measured_at", "id", *fields)).alias("r"))
    )
    return latest.select(
        "vehicle_id",
        F.col("r.id").alias("reading_id"),
        F.col("r.measured_at").alias("measured_at"),
        *[F.col(f"r.{f}").alias(f) for f in fields],
    )


def vehicle_status(
    vehicles: DataFrame,
    trips: DataFrame,
    drivers: DataFrame,
    as_of: _dt.datetime,
    telemetry: DataFrame | None = None,
) -> DataFrame:
    """One status document per vehicle.

    Status colour and icon, location (``last_location``), the newest telemetry
    at ``as_of`` (NULL without readings), the next service odometer and, for
    vehicles exactly on a trip that have trips, the highest-id trip's details.
    """
    return status_from_picks(vehicles, trip_picks(trips), drivers, as_of, telemetry)


def status_from_picks(
    vehicles: DataFrame,
    picks: DataFrame,
    drivers: DataFrame,
    as_of: _dt.datetime,
    telemetry: DataFrame | None = None,
) -> DataFrame:
    """Status documents from per-vehicle picks (``trip_picks``); one per vehicle."""
    docs = vehicles.join(picks, vehicles["id"] == picks["vehicle_id"], "left").drop(
        picks["vehicle_id"]
    )
    docs = docs.join(_driver_names(drivers), F.col("by_id.driver_id") == F.col("_did"), "left")
    if telemetry is not None:
        tele = latest_telemetry(telemetry, as_of).select(
            F.col("vehicle_id").alias("_tvid"), "latitude", "longitude", "fuel_level", "engine_temp"
        )
        docs = docs.join(tele, F.col("id") == F.col("_tvid"), "left")
    else:
        docs = docs.select(
            "*",
            F.lit(None).cast(T.DecimalType(9, 6)).alias("latitude"),
            F.lit(None).cast(T.DecimalType(9, 6)).alias("longitude"),
            F.lit(None).cast(T.IntegerType()).alias("fuel_level"),
            F.lit(None).cast(T.IntegerType()).alias("engine_temp"),
        )
    trip = F.struct(
        F.col("by_id.origin").alias("origin"),
        F.col("by_id.destination").alias("destination"),
        F.col("by_id.arrives_at").alias("eta"),
        _cargo_text(F.col("by_id.cargo_kg")).alias("cargo"),
        F.col("by_id.driver_id").alias("driver_id"),
        F.col("driver_name"),
    )
    on_trip_with_trip = (F.col("status") == config.STATUS_ON_TRIP) & F.col("by_id").isNotNull()
    return docs.select(
        F.col("id").alias("vehicle_id"),
        "plate",
        "model",
        "status",
        struct_lookup(
            F.col("status"), config.STATUS_INFO, ("color", "icon"), schemas.STATUS_INFO_TYPE
        ).alias("status_info"),
        as_of_literal(as_of).alias("updated_at"),
        F.when(F.col("by_departure").isNull(), F.lit(config.DEFAULT_LOCATION))
        .otherwise(F.col("by_departure.destination"))
        .alias("location"),
        "latitude",
        "longitude",
        "odometer_km",
        (F.col("odometer_km") + F.lit(config.SERVICE_INTERVAL_KM)).alias("next_service_km"),
        "fuel_level",
        "engine_temp",
        F.when(on_trip_with_trip, trip)
        .otherwise(F.lit(None))
        .cast(schemas.CURRENT_TRIP_TYPE)
        .alias("current_trip"),
    )


def status_documents(status: DataFrame) -> DataFrame:
    """Status rows as a collection keyed by plate: NULL plates left out, and
    the highest vehicle id wins a plate carried by several vehicles."""
    cols = [c for c in status.columns if c != "plate"]
    keyed = (
        status.where(F.col("plate").isNotNull())
        .groupBy("plate")
        .agg(F.max_by(F.struct(*cols), F.col("vehicle_id")).alias("_doc"))
    )
    return keyed.select(*[F.col(f"_doc.{c}").alias(c) if c != "plate" else F.col("plate")
                          for c in status.columns])


def open_events(events: DataFrame) -> DataFrame:
    """Folded events that nobody has resolved; a NULL resolution is not open."""
    return events.where(F.col("resolved") == F.lit(False))


def open_alerts(events: DataFrame, vehicles: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """One alert per open event (folded ``resolved`` is false) with its age text.

    ``events`` are folded events (``feeds.current_events``): a resolution in
    any version closes the alert for good, and a NULL resolution raises none.
    ``open_seconds`` is floored whole seconds; ``open_for`` prints them as a
    Python duration does.
    """
    now = as_of_literal(as_of)
    plates = vehicles.select(F.col("id").alias("_vid"), "plate")
    joined = open_events(events).join(plates, F.col("vehicle_id") == F.col("_vid"), "left")
    seconds = floor_div(micros_between(F.col("occurred_at"), now), 1_000_000)
    return joined.select(
        F.col("id").alias("event_id"),
        "vehicle_id",
        "plate",
        "event_kind",
        "priority",
        "description",
        F.col("occurred_at").alias("created_at"),
        duration_text(seconds).alias("open_for"),
        seconds.alias("open_seconds"),
        "assignee",
        F.array().cast(T.ArrayType(T.StringType())).alias("notes"),
        struct_lookup(
            F.col("priority"), config.PRIORITY_INFO, ("color", "weight"), schemas.PRIORITY_INFO_TYPE
        ).alias("priority_info"),
    )


def departed_on(as_of: _dt.datetime) -> Column:
    """Whether a trip departed on the date of ``as_of``."""
    start = F.to_date(as_of_literal(as_of)).cast(T.TimestampNTZType())
    return (F.col("departed_at") >= start) & (F.col("departed_at") < start + F.expr("INTERVAL 1 DAY"))


def today_activity(trips: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Exactly one row: trips departing on the date of ``as_of`` and their km."""
    return trips.where(departed_on(as_of)).agg(
        F.count(F.lit(1)).alias("trips_today"),
        F.coalesce(F.sum("distance_km"), F.lit(0)).cast(T.LongType()).alias("km_today"),
    )


def _dashboard_parts(
    vehicles: DataFrame,
    drivers: DataFrame,
    trips: DataFrame,
    alerts: DataFrame,
    as_of: _dt.datetime,
) -> list[DataFrame]:
    return [
        vehicles.select(F.lit("v").alias("_src"), "status"),
        drivers.select(F.lit("d").alias("_src")),
        trips.where(departed_on(as_of)).select(F.lit("t").alias("_src"), "distance_km"),
        alerts.select(F.lit("a").alias("_src"), "priority"),
    ]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _count_if(cond):
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _dashboard_columns(as_of: _dt.datetime) -> list:
    src = F.col("_src")
    fleet = _count_if(src == "v")
    maintenance = _count_if((src == "v") & (F.col("status") == config.STATUS_MAINTENANCE))
    return [
        F.lit(config.DASHBOARD_KEY).alias("doc_id"),
        as_of_literal(as_of).alias("updated_at"),
        fleet.alias("fleet_total"),
        _count_if(src == "d").alias("drivers_total"),
        _count_if((src == "v") & (F.col("status") == config.STATUS_AVAILABLE)).alias("available"),
        _count_if((src == "v") & (F.col("status") == config.STATUS_ON_TRIP)).alias("on_trip"),
        maintenance.alias("in_maintenance"),
        _count_if(src == "t").alias("trips_today"),
        F.coalesce(F.sum(F.when(src == "t", F.col("distance_km"))), F.lit(0))
        .cast(T.LongType())
        .alias("km_today"),
        F.struct(
            _count_if(src == "a").alias("total"),
            _count_if((src == "a") & (F.col("priority") == config.PRIORITY_HIGH)).alias("high"),
            _count_if((src == "a") & (F.col("priority") == config.PRIORITY_MEDIUM)).alias("medium"),
            _count_if((src == "a") & (F.col("priority") == config.PRIORITY_LOW)).alias("low"),
        ).alias("active_alerts"),
        percent_1dp(fleet - maintenance, fleet).alias("fleet_efficiency"),
    ]


def status_counts(vehicles: DataFrame) -> DataFrame:
    """The dashboard's vehicle counts alone, from the vehicles alone."""
    status = F.col("status")
    return vehicles.agg(
        F.count(F.lit(1)).alias("fleet_total"),
        _count_if(status == config.STATUS_AVAILABLE).alias("available"),
        _count_if(status == config.STATUS_ON_TRIP).alias("on_trip"),
        _count_if(status == config.STATUS_MAINTENANCE).alias("in_maintenance"),
    )


def percent_1dp(part, whole):
    """100 * part / whole to 1 place, halves to even, exact in decimal; NULL for 0."""
    ratio = F.try_divide(
        part.cast(T.DecimalType(20, 0)) * F.lit(100), whole.cast(T.DecimalType(20, 0))
    )
    return F.bround(ratio, 1).cast(T.DoubleType())


def dashboard_metrics(
    vehicles: DataFrame,
    drivers: DataFrame,
    trips: DataFrame,
    alerts: DataFrame,
    as_of: _dt.datetime,
) -> DataFrame:
    """The one-row fleet dashboard document.

    All inputs are tagged and unioned, then reduced by a single global
    aggregate: one pass, map-side partial counts, no join of one-row results,
    and always exactly one row (zeros for empty inputs, NULL efficiency for an
    empty fleet).
    """
    return _union(_dashboard_parts(vehicles, drivers, trips, alerts, as_of)).agg(
        *_dashboard_columns(as_of)
    )


def fleet_overview(
    vehicles: DataFrame,
    drivers: DataFrame,
    trips: DataFrame,
    alerts: DataFrame,
    as_of: _dt.datetime,
) -> DataFrame:
    """One-row cross-tier report: dashboard counts plus this month's cost and km.

    The month's totals are NULL when the month containing ``as_of`` has no
    trips, as the monthly summary then has no row for it.
    """
    month_start = F.trunc(F.to_date(as_of_literal(as_of)), "month")
    in_month = (F.col("departed_at") >= month_start.cast(T.TimestampNTZType())) & (
        F.col("departed_at") < F.add_months(month_start, 1).cast(T.TimestampNTZType())
    )
    parts = _dashboard_parts(vehicles, drivers, trips, alerts, as_of)
    parts.append(
        trips.where(in_month).select(
            F.lit("m").alias("_src"),
            F.col("fuel_cost").alias("_m_cost"),
            F.col("distance_km").alias("_m_km"),
        )
    )
    src = F.col("_src")
    metrics = _union(parts).agg(
        *_dashboard_columns(as_of),
        F.sum(F.when(src == "m", F.col("_m_cost"))).cast(T.DecimalType(20, 2)).alias("month_cost"),
        F.sum(F.when(src == "m", F.col("_m_km"))).cast(T.LongType()).alias("month_km"),
    )
    return metrics.select(
        "fleet_total",
        "drivers_total",
        "available",
        "on_trip",
        "in_maintenance",
        "fleet_efficiency",
        F.col("active_alerts.total").alias("active_alerts_total"),
        "month_cost",
        "month_km",
    )


def daily_activity(trips: DataFrame) -> DataFrame:
    """Trips and km per departure date, each trip id counted once.

    A trip counts with its earliest-received version; a NULL departure there
    leaves it out. This is the batch form of the streaming day counter.
    """
    first = trips.groupBy("id").agg(
        F.min_by(F.struct("departed_at", "distance_km"), F.col("received_at")).alias("f")
    )
    return _per_day(first.select(F.col("f.departed_at").alias("departed_at"),
                                 F.col("f.distance_km").alias("distance_km")))


def _per_day(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col("departed_at").isNotNull())
        .groupBy(F.to_date("departed_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.coalesce(F.sum("distance_km"), F.lit(0)).cast(T.LongType()).alias("km"),
        )
        .orderBy("day")
    )


def _lateness_interval(lateness: str):
    return F.expr(f"INTERVAL {lateness}")


def arrival_bounds(trips: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Each distinct received row with ``bound`` = latest departure received
    strictly earlier, minus ``lateness``.

    Copies (equal id and received_at) are one row. The running maximum over
    arrival order is computed per distinct arrival time with
    ``exclusive_prefix``, which range-partitions instead of using one global
    window.
    """
    rows = trips.dropDuplicates(["id", "received_at"])
    per_arrival = rows.groupBy("received_at").agg(F.max("departed_at").alias("_max_dep"))
    prefix = exclusive_prefix(
        per_arrival, ["received_at"], "_max_dep", "max", "_seen_max"
    ).select(F.col("received_at").alias("_rcv"), "_seen_max")
    joined = rows.join(prefix, F.col("received_at") == F.col("_rcv"), "inner")
    return joined.drop("_rcv").withColumn(
        "bound", F.col("_seen_max") - _lateness_interval(lateness)
    ).drop("_seen_max")


def late_trip_rows(trips: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Trip rows that arrived beyond the allowed lateness behind the stream."""
    bounded = arrival_bounds(trips, lateness)
    return bounded.where(F.col("departed_at") < F.col("bound")).select(
        F.col("id").alias("trip_id"), "departed_at", "received_at", "bound"
    ).orderBy("received_at", "trip_id")


def on_time_daily_activity(trips: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Per-day trips and km counting only rows within ``lateness``.

    Each trip id counts once with its first on-time version. It equals
    ``daily_activity`` when no row is late, and it is what the streaming day
    counter converges to.
    """
    bounded = arrival_bounds(trips, lateness)
    on_time = bounded.where(
        F.col("departed_at").isNotNull()
        & (F.col("bound").isNull() | (F.col("departed_at") >= F.col("bound")))
    )
    first = on_time.groupBy("id").agg(
        F.min_by(F.struct("departed_at", "distance_km"), F.col("received_at")).alias("f")
    )
    return _per_day(first.select(F.col("f.departed_at").alias("departed_at"),
                                 F.col("f.distance_km").alias("distance_km")))
