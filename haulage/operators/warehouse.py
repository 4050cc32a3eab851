"""Warehouse views and the reports built on them.

Each function takes current trip versions (``feeds.current_trips``) and the
dimensions, and returns a lazy DataFrame. Trips are aggregated per vehicle or
driver *before* the join to the dimension, so the join sees one row per key
instead of one per trip; that is valid because dimension ids are unique.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulage.functions import (
    as_of_literal,
    folded_text,
    micros_between,
    month_key,
    rank_ascending,
    ratio_2dp,
    round_2dp,
)

MONEY = T.DecimalType(20, 2)


def _month(col: str = "departed_at"):
    return month_key(F.col(col))


def monthly_summary(trips: DataFrame, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """Trips, distinct vehicles and drivers, km and fuel cost per departure month.

    ``avg_cost_per_km`` is the mean of per-trip cost/km, skipping trips whose
    ratio is undefined (0 km or a NULL value); they still count elsewhere.
    With ``approximate`` the two distinct counts are HyperLogLog++ estimates
    (relative standard deviation ``rsd``; 0.02 keeps 95% of estimates within
    4%), which needs no shuffle per distinct value and suits very large feeds;
    every other column stays exact.
    """
    if approximate:
        vehicles = F.approx_count_distinct("vehicle_id", rsd)
        drivers = F.approx_count_distinct("driver_id", rsd)
    else:
        vehicles = F.count_distinct("vehicle_id")
        drivers = F.count_distinct("driver_id")
    return (
        trips.groupBy(_month().alias("month"))
        .agg(
            vehicles.alias("active_vehicles"),
            drivers.alias("active_drivers"),
            F.count(F.lit(1)).alias("trip_count"),
            F.sum("distance_km").cast(T.LongType()).alias("total_km"),
            F.sum("fuel_cost").cast(MONEY).alias("total_cost"),
            round_2dp(F.round(F.avg(F.try_divide(F.col("fuel_cost"), F.col("distance_km"))), 12)).alias(
                "avg_cost_per_km"
            ),
        )
        .orderBy(F.col("month").desc_nulls_last())
    )


def _trip_totals(trips: DataFrame, key: str) -> DataFrame:
    return (
        trips.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_key"))
        .agg(
            F.count(F.lit(1)).alias("_trips"),
            F.sum("distance_km").alias("_km"),
            F.sum("fuel_cost").alias("_cost"),
        )
    )


def _totals_columns(trips: str = "_trips", km: str = "_km", cost: str = "_cost"):
    return [
        F.coalesce(F.sum(trips), F.lit(0)).cast(T.LongType()).alias("trip_count"),
        F.sum(km).cast(T.LongType()).alias("total_km"),
        F.sum(cost).cast(MONEY).alias("total_cost"),
    ]


def _with_cost_per_km(df: DataFrame) -> DataFrame:
    return df.withColumn("cost_per_km", ratio_2dp(F.col("total_cost"), F.col("total_km")))


def vehicle_analysis(vehicles: DataFrame, trips: DataFrame) -> DataFrame:
    """Trip count, km, cost and cost per km per (plate, model, vehicle_type).

    Every vehicle is kept (count 0, NULL sums without trips). Vehicles that
    share all three attributes merge, as the warehouse view groups by them.
    """
    totals = _trip_totals(trips, "vehicle_id")
    joined = vehicles.select("id", "plate", "model", "vehicle_type").join(
        totals, F.col("id") == F.col("_key"), "left"
    )
    out = joined.groupBy("plate", "model", "vehicle_type").agg(*_totals_columns())
    return _with_cost_per_km(out).orderBy(
        F.col("total_km").desc_nulls_last(), "plate", "model", "vehicle_type"
    )


def driver_performance(drivers: DataFrame, trips: DataFrame, by: str = "name") -> DataFrame:
    """Trips, km, cost and cost per km per driver name (``by='name'``) or id.

    By name, namesakes merge exactly as the warehouse view groups them; by id
    they stay apart. Trips of unknown or NULL drivers are not counted.
    """
    totals = _trip_totals(trips, "driver_id")
    joined = drivers.select("id", "name").join(totals, F.col("id") == F.col("_key"), "left")
    if by == "name":
        out = joined.groupBy("name").agg(*_totals_columns())
        order = [F.col("total_km").desc_nulls_last(), F.col("name").asc_nulls_last()]
    elif by == "id":
        out = joined.select(
            F.col("id").alias("driver_id"),
            "name",
            F.coalesce(F.col("_trips"), F.lit(0)).cast(T.LongType()).alias("trip_count"),
            F.col("_km").cast(T.LongType()).alias("total_km"),
            F.col("_cost").cast(MONEY).alias("total_cost"),
        )
        order = [F.col("total_km").desc_nulls_last(), "driver_id"]
    else:
        raise ValueError("by must be 'name' or 'id'")
    return _with_cost_per_km(out).orderBy(*order)


def monthly_cost_trend(monthly: DataFrame, months: int = 6) -> DataFrame:
    """The latest ``months`` months that have trips, with cost per km and per trip."""
    return (
        monthly.where(F.col("month").isNotNull())
        .orderBy(F.col("month").desc())
        .limit(months)
        .select(
            "month",
            "active_vehicles",
            "trip_count",
            "total_km",
            "total_cost",
            ratio_2dp(F.col("total_cost"), F.col("total_km")).alias("cost_per_km"),
            ratio_2dp(F.col("total_cost"), F.col("trip_count")).alias("cost_per_trip"),
        )
        .orderBy(F.col("month").desc())
    )


def efficiency_ranking(analysis: DataFrame) -> DataFrame:
    """Rank vehicle groups with km by their rounded cost per km, cheapest first.

    Ties share a rank and leave gaps; a NULL cost ranks first. The whole fleet
    is ranked through ``rank_ascending``, which never funnels all rows through
    one task.
    """
    kept = analysis.where(F.col("total_km") > 0)
    ranked = rank_ascending(kept, "cost_per_km", "efficiency_rank")
    return ranked.orderBy(
        "efficiency_rank", F.col("total_km").desc_nulls_last(), "plate", "model", "vehicle_type"
    )


def annual_summary(monthly: DataFrame) -> DataFrame:
    """Roll the monthly summary up to years: km, cost, active months, cost per km."""
    out = (
        monthly.where(F.col("month").isNotNull())
        .groupBy(F.substring("month", 1, 4).cast(T.IntegerType()).alias("year"))
        .agg(
            F.sum("total_km").cast(T.LongType()).alias("total_km"),
            F.sum("total_cost").cast(MONEY).alias("total_cost"),
            F.count_distinct("month").alias("months_active"),
        )
    )
    return _with_cost_per_km(out).select(
        "year", "total_km", "total_cost", "months_active", "cost_per_km"
    ).orderBy(F.col("year").desc())


def top_drivers_by_km(performance: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` driver names with the most km (ties by name, NULL name last)."""
    top = (
        performance.where(F.col("total_km") > 0)
        .orderBy(F.col("total_km").desc(), F.col("name").asc_nulls_last())
        .limit(k)
    )
    # At most k rows remain, so one ordered window over them is cheap.
    w = Window.orderBy(F.col("total_km").desc(), F.col("name").asc_nulls_last())
    return top.select(
        F.row_number().over(w).alias("position"), "name", "trip_count", "total_km"
    ).orderBy("position")


def current_month_cost(monthly: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Fuel cost and km of the calendar month containing ``as_of``; no row if empty."""
    month = month_key(as_of_literal(as_of))
    return monthly.where(F.col("month") == month).select("month", "total_cost", "total_km")


def departed_in_month(as_of: _dt.datetime) -> Column:
    """Whether a trip departs in the calendar month containing ``as_of``; scans can filter by it."""
    first = as_of.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    after = (first + _dt.timedelta(days=31)).replace(day=1)
    return (F.col("departed_at") >= as_of_literal(first)) & (F.col("departed_at") < as_of_literal(after))


def monthly_restatement(trips: DataFrame) -> DataFrame:
    """Each month as it was reported at its close, beside what is known now.

    ``trips`` has all received versions. The report at a month's close uses the
    rows received before the next month began. A version counts there if it had
    arrived by then and its successor had not, and now if it has no successor,
    so one ordering of each trip's versions serves both.
    """
    successor = F.lead("received_at").over(Window.partitionBy("id").orderBy("received_at"))
    closes = F.add_months(F.trunc(F.to_date("departed_at"), "month"), 1).cast(T.TimestampNTZType())
    versions = trips.select("id", "departed_at", "distance_km", "fuel_cost", "received_at", successor.alias("_next"))
    now = F.col("_next").isNull()
    at_close = (F.col("received_at") < closes) & (now | (F.col("_next") >= closes))

    def total(column: str, counts: Column) -> Column:
        return F.coalesce(F.sum(F.when(counts, F.col(column))), F.lit(0))

    cost_now, cost_at_close = total("fuel_cost", now).cast(MONEY), total("fuel_cost", at_close).cast(MONEY)
    return versions.where(F.col("departed_at").isNotNull() & (now | at_close)).groupBy(_month().alias("month")).agg(
        F.count_if(at_close).alias("trips_at_close"),
        F.count_if(now).alias("trips_now"),
        total("distance_km", at_close).alias("km_at_close"),
        total("distance_km", now).alias("km_now"),
        cost_at_close.alias("cost_at_close"),
        cost_now.alias("cost_now"),
        (cost_now - cost_at_close).cast(MONEY).alias("cost_change"),
    )


def route_costs(trips: DataFrame) -> DataFrame:
    """Trips, km, fuel cost and median duration per route, with a city's spellings merged.

    Durations are counted per distinct value first. The middle ones are then
    found from running counts, so that no route's trips are held in memory.
    """
    micros = micros_between(F.col("departed_at"), F.col("arrives_at"))
    route = ["origin", "destination"]
    values = (
        trips.select(
            *[folded_text(F.col(c)).alias(c) for c in route], "distance_km", "fuel_cost", F.when(micros > 0, micros).alias("micros")
        )
        .groupBy(*route, "micros")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("distance_km").alias("km"), F.sum("fuel_cost").alias("cost"))
    )
    timed = F.when(F.col("micros").isNotNull(), F.col("n"))
    whole = Window.partitionBy(*route)
    placed = values.withColumns({
        "_upto": F.sum(timed).over(whole.orderBy(F.col("micros").asc_nulls_first())), "_all": F.sum(timed).over(whole),
    })
    # The middle one of an odd number, or both of an even one.
    low, high = (F.min(F.when(2 * F.col("_upto") >= F.col("_all") + more, F.col("micros"))) for more in (0, 1))
    return placed.groupBy(*route).agg(
        F.sum("n").alias("trip_count"),
        F.sum("km").cast(T.LongType()).alias("total_km"),
        F.sum("cost").cast(MONEY).alias("total_cost"),
        ratio_2dp(F.sum("cost"), F.sum("km")).alias("cost_per_km"),
        ((low + high) / 2 / 3_600_000_000).alias("median_hours"),
    )
