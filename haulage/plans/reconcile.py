"""Checking the stored tiers against the tables that they were built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage import config
from haulage.plans import tiers
from haulage.sources import documents, versions

VIEW_MEASURES = {
    "monthly_trips": "monthly_summary", "vehicle_trips": "vehicle_analysis", "driver_trips": "driver_performance",
}


def stored_measures(spark: SparkSession, root: str) -> dict[tuple[str, str], int]:
    """What the tiers under ``root`` hold, by store and measure, read in a session of its own.

    A table, view, collection or document that is not there has no entry.
    """
    session = spark.newSession()
    tables = tiers.open_warehouse_tier(session, root)
    found = {("warehouse", name): table.count() for name, table in tables.items()}
    for measure, view in VIEW_MEASURES.items():
        if session.catalog.tableExists(view):
            total = session.sql(f"SELECT coalesce(sum(trip_count), 0) FROM {view}").first()[0]
            found["warehouse", measure] = total
    for name in ("vehicle_status", "alerts"):
        if versions.current(session, f"{root}/{name}"):
            found["documents", name] = tiers.collection(session, root, name).count()
    dashboard = documents.find_document(
        session, f"{root}/dashboard", tiers.COLLECTION_SCHEMAS["dashboard"], "doc_id", config.DASHBOARD_KEY
    )
    if dashboard:
        found |= {("documents", field): dashboard[field] for field in ("fleet_total", "drivers_total", "trips_today")}
        found["documents", "active_alerts"] = dashboard.active_alerts.total
    return found


def expected_measures(
    vehicles: DataFrame, drivers: DataFrame, trips: DataFrame, alerts: DataFrame, metrics: DataFrame
) -> dict[tuple[str, str], int]:
    """What the tiers should hold: ``trips`` are current versions, ``alerts`` open events."""
    known_vehicle, known_driver = (
        trips.join(ids.select(F.col("id").alias(key)), key, "left_semi").count()
        for ids, key in ((vehicles, "vehicle_id"), (drivers, "driver_id"))
    )
    n_trips = trips.count()
    dashboard = metrics.first()
    return {
        ("warehouse", "vehicles"): vehicles.count(),
        ("warehouse", "drivers"): drivers.count(),
        ("warehouse", "trips"): n_trips,
        ("warehouse", "monthly_trips"): n_trips,
        ("warehouse", "vehicle_trips"): known_vehicle,
        ("warehouse", "driver_trips"): known_driver,
        ("documents", "vehicle_status"): vehicles.agg(F.count_distinct("plate")).first()[0],
        ("documents", "alerts"): alerts.count(),
        ("documents", "fleet_total"): dashboard.fleet_total,
        ("documents", "drivers_total"): dashboard.drivers_total,
        ("documents", "trips_today"): dashboard.trips_today,
        ("documents", "active_alerts"): dashboard.active_alerts.total,
    }


def reconcile(
    spark: SparkSession, expected: dict[tuple[str, str], int], stored: dict[tuple[str, str], int]
) -> DataFrame:
    """One row per expected measure; ``stored`` is null and ``matches`` false if it is missing."""
    rows = [(*key, n, stored.get(key), stored.get(key) == n) for key, n in expected.items()]
    return spark.createDataFrame(rows, "store string, measure string, expected bigint, stored bigint, matches boolean")
