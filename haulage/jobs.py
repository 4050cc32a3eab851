"""One entry point per report: ``job(spark, tables_dir, ...) -> DataFrame``.

Each job reads the fleet tables stored as Parquet under ``tables_dir``,
reduces the feeds to their current state and applies the operators. Jobs are
lazy, except that global numbering and ranking first write their ranges, and
jobs whose purpose is to write (loads, tier rebuilds, round trips and streams)
do so under the session's shared work folder (``spark.checkpoint.dir``) and
return a summary DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from haulage import config
from haulage.operators import categories, documents, feeds, operations, quality, snapshots, speeding, trip_order, trip_usage, warehouse
from haulage.sources.tables import FleetTables

AS_OF = config.DEFAULT_AS_OF


def _t(spark: SparkSession, tables_dir: str) -> FleetTables:
    return FleetTables(spark, tables_dir)


def _trips(t: FleetTables) -> DataFrame:
    return feeds.current_trips(t.trips)


def _events(t: FleetTables) -> DataFrame:
    return feeds.current_events(t.vehicle_events)


def _alerts(t: FleetTables, as_of: _dt.datetime) -> DataFrame:
    return snapshots.open_alerts(_events(t), t.vehicles, as_of)


def _status(t: FleetTables, as_of: _dt.datetime) -> DataFrame:
    return snapshots.vehicle_status(t.vehicles, _trips(t), t.drivers, as_of, t.telemetry)


def _docs(t: FleetTables, as_of: _dt.datetime) -> DataFrame:
    return snapshots.status_documents(_status(t, as_of))


def _metrics(t: FleetTables, as_of: _dt.datetime) -> DataFrame:
    trips = feeds.current_trips_where(t.trips, snapshots.departed_on(as_of))
    return snapshots.dashboard_metrics(
        t.vehicles, t.drivers, trips, snapshots.open_events(_events(t)), as_of
    )


def _monthly(t: FleetTables) -> DataFrame:
    return warehouse.monthly_summary(_trips(t))


# Feeds ---------------------------------------------------------------------

def _written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table under a new run folder and return it read back."""
    path = config.new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def current_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per trip id with its number of received versions, written
    as a table that later reports can read instead of the raw feed."""
    trips = feeds.current_trips(_t(spark, tables_dir).trips, with_versions=True)
    return _written(spark, trips, "current_trips")


def current_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id with its final resolution and reopen flag, written
    as a table."""
    events = feeds.current_events(_t(spark, tables_dir).vehicle_events)
    return _written(spark, events, "current_events")


def telemetry_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per telemetry reading id with its first arrival and copy count."""
    return feeds.telemetry_readings(_t(spark, tables_dir).telemetry)


# Warehouse -------------------------------------------------------------------

def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips, active vehicles and drivers, km and fuel cost."""
    return _monthly(_t(spark, tables_dir))


def monthly_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly summary with HyperLogLog distinct counts for very large feeds."""
    return warehouse.monthly_summary(_trips(_t(spark, tables_dir)), approximate=True)


def vehicle_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, km, cost and cost per km per vehicle group."""
    t = _t(spark, tables_dir)
    return warehouse.vehicle_analysis(t.vehicles, _trips(t))


def driver_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, km, cost and cost per km per driver name."""
    t = _t(spark, tables_dir)
    return warehouse.driver_performance(t.drivers, _trips(t), by="name")


def driver_performance_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver performance kept apart per driver id."""
    t = _t(spark, tables_dir)
    return warehouse.driver_performance(t.drivers, _trips(t), by="id")


def monthly_cost_trend(spark: SparkSession, tables_dir: str, months: int = 6) -> DataFrame:
    """The latest months with trips and their cost per km and per trip."""
    return warehouse.monthly_cost_trend(_monthly(_t(spark, tables_dir)), months)


def efficiency_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle groups ranked by cost per km, cheapest first."""
    t = _t(spark, tables_dir)
    return warehouse.efficiency_ranking(
        warehouse.vehicle_analysis(t.vehicles, _trips(t))
    )


def annual_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly roll-up of the monthly summary."""
    return warehouse.annual_summary(_monthly(_t(spark, tables_dir)))


def top_drivers_by_km(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k driver names with the most km."""
    t = _t(spark, tables_dir)
    return warehouse.top_drivers_by_km(
        warehouse.driver_performance(t.drivers, _trips(t)), k
    )


def current_month_cost(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Fuel cost and km of the month containing the reference time."""
    trips = feeds.current_trips_where(_t(spark, tables_dir).trips, warehouse.departed_in_month(as_of))
    return warehouse.current_month_cost(warehouse.monthly_summary(trips), as_of)


def monthly_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late and corrected trips changed each month's figures after its close."""
    return warehouse.monthly_restatement(_t(spark, tables_dir).trips)


def route_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, km, cost and typical duration of every route."""
    return warehouse.route_costs(_trips(_t(spark, tables_dir)))


# Operations -----------------------------------------------------------------

def maintenance_due(spark: SparkSession, tables_dir: str, threshold_km: int = 5000) -> DataFrame:
    """Vehicles past the service threshold since their last service reading."""
    t = _t(spark, tables_dir)
    events = _events(t)
    return operations.maintenance_due(t.vehicles, events, threshold_km)


def maintenance_due_with_unserviced(
    spark: SparkSession, tables_dir: str, threshold_km: int = 5000
) -> DataFrame:
    """Maintenance list that also names vehicles never serviced."""
    t = _t(spark, tables_dir)
    events = _events(t)
    return operations.maintenance_due(t.vehicles, events, threshold_km, include_unserviced=True)


def trips_in_progress(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Trips of on-trip vehicles still under way at the reference time."""
    t = _t(spark, tables_dir)
    trips = feeds.current_trips_where(t.trips, operations.arrives_after(as_of))
    return operations.trips_in_progress(t.vehicles, trips, as_of)


def consumption_by_type(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 30
) -> DataFrame:
    """Fuel consumption and cost per km by vehicle type over recent days."""
    t = _t(spark, tables_dir)
    trips = feeds.current_trips_where(t.trips, operations.departed_since(as_of, days))
    return operations.consumption_by_type(t.vehicles, trips, as_of, days)


def top_salaries(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k best-paid drivers."""
    return operations.top_salaries(_t(spark, tables_dir).drivers, k)


def vehicle_trip_history(spark: SparkSession, tables_dir: str, plate: str | None = None) -> DataFrame:
    """Full trip history of a plate; by default the plate with the most trips."""
    t = _t(spark, tables_dir)
    trips = _trips(t)
    chosen = plate if plate is not None else operations.busiest_plate(t.vehicles, trips)
    return operations.vehicle_trip_history(t.vehicles, trips, t.drivers, chosen)


# Snapshots ------------------------------------------------------------------

def last_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's current location."""
    t = _t(spark, tables_dir)
    return snapshots.last_location(t.vehicles, _trips(t))


def current_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current trip details from each on-trip vehicle's highest-id trip."""
    t = _t(spark, tables_dir)
    return snapshots.current_trip(t.vehicles, _trips(t), t.drivers, order_by="id")


def current_trip_by_departure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current trip details from each on-trip vehicle's latest departure."""
    t = _t(spark, tables_dir)
    return snapshots.current_trip(t.vehicles, _trips(t), t.drivers, order_by="departed_at")


def latest_telemetry(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Each vehicle's newest telemetry reading at the reference time."""
    return snapshots.latest_telemetry(_t(spark, tables_dir).telemetry, as_of)


def vehicle_status(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """One status document per vehicle."""
    return _status(_t(spark, tables_dir), as_of)


def open_alerts(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """One alert per open event."""
    return _alerts(_t(spark, tables_dir), as_of)


def today_activity(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Trips departing on the reference date and their km."""
    return snapshots.today_activity(
        feeds.current_trips_where(_t(spark, tables_dir).trips, snapshots.departed_on(as_of)), as_of
    )


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and km per departure day, each trip counted once."""
    return snapshots.daily_activity(_t(spark, tables_dir).trips)


def late_trip_rows(spark: SparkSession, tables_dir: str, lateness: str = "2 days") -> DataFrame:
    """Trip rows that arrived later than the allowed lateness."""
    return snapshots.late_trip_rows(_t(spark, tables_dir).trips, lateness)


def dashboard_metrics(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The one-row fleet dashboard."""
    return _metrics(_t(spark, tables_dir), as_of)


def fleet_overview(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """One-row cross-tier report with this month's cost."""
    t = _t(spark, tables_dir)
    trips = feeds.current_trips_where(t.trips, warehouse.departed_in_month(as_of))
    return snapshots.fleet_overview(t.vehicles, t.drivers, trips, snapshots.open_events(_events(t)), as_of)


# Documents and dashboard tables -----------------------------------------------

def vehicles_on_trip(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Status documents of vehicles on a trip."""
    return documents.vehicles_on_trip(_docs(_t(spark, tables_dir), as_of))


def on_trip_drivers(spark: SparkSession, tables_dir: str, as_of=AS_OF, k: int = 5) -> DataFrame:
    """The first k on-trip documents with driver and destination."""
    return documents.on_trip_drivers(_docs(_t(spark, tables_dir), as_of), k)


def unassigned_high_alerts(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Open high-priority alerts nobody is assigned to."""
    return documents.unassigned_high_alerts(_alerts(_t(spark, tables_dir), as_of))


def dashboard_lookup(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, key: str = config.DASHBOARD_KEY
) -> DataFrame:
    """The dashboard document by key."""
    return documents.dashboard_lookup(_metrics(_t(spark, tables_dir), as_of), key)


def status_share(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Vehicle count and percentage per status."""
    return documents.status_share(snapshots.status_counts(_t(spark, tables_dir).vehicles))


def alerts_by_priority(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Open alerts per priority."""
    return documents.alerts_by_priority(snapshots.open_events(_events(_t(spark, tables_dir))))


def location_table(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Numbered location table of all status documents."""
    return documents.location_table(_docs(_t(spark, tables_dir), as_of))


def map_points(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Fleet map points per status."""
    return documents.map_points(documents.location_table(_docs(_t(spark, tables_dir), as_of)))


def vehicle_360(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """One consolidated row per vehicle."""
    t = _t(spark, tables_dir)
    trips = _trips(t)
    return documents.vehicle_360(t.vehicles, trips, _alerts(t, as_of))


# Load checks -------------------------------------------------------------------

def _checked_tables(t: FleetTables) -> dict[str, DataFrame]:
    return {
        "vehicles": t.vehicles,
        "drivers": t.drivers,
        "trips": feeds.current_trips(feeds.spread(t.trips)).select("id", "received_at", "vehicle_id", "driver_id", "origin", "destination"),
        "vehicle_events": feeds.current_events(feeds.spread(t.vehicle_events)).select(
            "id", "received_at", "vehicle_id", "event_kind", "priority", "resolved", "ever_reopened"
        ),
    }


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation of keys, uniqueness, NOT NULL and lengths."""
    return quality.check_constraints(_checked_tables(_t(spark, tables_dir)))


def find_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose foreign key matches no parent."""
    return quality.find_orphans(_checked_tables(_t(spark, tables_dir)))


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct ids of each fleet table as received."""
    t = _t(spark, tables_dir)
    tables = {name: getattr(t, name) for name in
              ("vehicles", "drivers", "trips", "vehicle_events", "telemetry", "csv_drops")}
    return quality.table_counts(tables)


# Trips and telemetry together ------------------------------------------------

def standardize_categories(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """What each stored spelling of a category became.

    Writes the cleaned ``vehicles`` and ``vehicle_events`` under ``root`` (a new
    run folder if not given; it must not hold them yet), and beside them
    ``unknown_values``: the rows whose value means no category.
    """
    root = root or config.new_run_dir(spark, "standardize_categories")
    t = _t(spark, tables_dir)
    found, unknown = [], []
    for name, columns in categories.CATEGORIES.items():
        table = getattr(t, name)
        categories.standardized(table, columns).write.parquet(f"{root}/{name}")
        found.append(categories.spellings(table, name, columns))
        unknown.append(categories.unknown_values(table, name, columns))
    unknown[0].unionByName(unknown[1]).write.parquet(f"{root}/unknown_values")
    return found[0].unionByName(found[1])


def trip_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the vehicle's device recorded during each trip."""
    t = _t(spark, tables_dir)
    return trip_usage.trip_telemetry(_trips(t), feeds.telemetry_readings(t.telemetry))


def driver_rest_breaches(spark: SparkSession, tables_dir: str, min_rest_hours: float = 11) -> DataFrame:
    """Trips that a driver began without enough rest, or while still under way."""
    return trip_order.driver_rest_breaches(_trips(_t(spark, tables_dir)), min_rest_hours)


def empty_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs between cities that vehicles made without freight."""
    return trip_order.empty_runs(_trips(_t(spark, tables_dir)))


def vehicle_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each month every vehicle was under way, and double-booked."""
    t = _t(spark, tables_dir)
    return trip_usage.vehicle_utilization(_trips(t), t.vehicles)


def speeding_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speeding episodes of the whole telemetry feed: the batch form of the stream."""
    return speeding.speeding_episodes(_t(spark, tables_dir).telemetry)


# CSV deliveries ----------------------------------------------------------------

def _ingested_store(spark: SparkSession, t: FleetTables, root: str | None = None) -> str:
    from haulage.plans import ingest

    store = root or config.new_run_dir(spark, "csv_drops")
    ingest.ingest_batch(spark, t.csv_drops, store)
    return store


def merge_base_tables(t: FleetTables) -> dict[str, DataFrame]:
    return {
        "vehicles": t.vehicles,
        "drivers": t.drivers,
        "trips": _trips(t),
        "vehicle_events": feeds.latest_rows(t.vehicle_events),
    }


def ingest_csv_drops(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Parse every delivered CSV line; writes typed rows and the quarantine.

    With the ``root`` of earlier runs, only files that they did not finish are parsed.
    """
    from haulage.plans import ingest

    return ingest.committed_lines(spark, _ingested_store(spark, _t(spark, tables_dir), root))


def rejected_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered CSV lines that failed parsing, with the first failed check."""
    from haulage.plans import ingest

    return ingest.quarantine(spark, _ingested_store(spark, _t(spark, tables_dir)))


def apply_csv_drops(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge accepted CSV lines into the fleet tables as whole-row upserts.

    ``root`` is as for ``ingest_csv_drops``; the merged tables are kept there too.
    """
    from haulage.plans import ingest

    t = _t(spark, tables_dir)
    store = _ingested_store(spark, t, root)
    return ingest.apply_batches(spark, store, merge_base_tables(t))


def vehicle_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """All versions of every vehicle, from the stored rows and later deliveries.

    With a ``root`` that has a history, the deliveries are added to it.
    """
    from haulage.operators import csv_drops
    from haulage.plans import history
    from haulage.sources import versions

    t = _t(spark, tables_dir)
    root = root or config.new_run_dir(spark, "vehicle_history")
    if versions.current(spark, root) is None:
        history.start_history(spark, root, t.vehicles)
    history.add_deliveries(spark, root, csv_drops.typed_rows(csv_drops.parse_lines(t.csv_drops), "vehicles"))
    return history.history(spark, root)


# Loads, tiers and round trips ---------------------------------------------------

def _load_tables(t: FleetTables) -> dict[str, DataFrame]:
    return {
        "vehicles": t.vehicles,
        "drivers": t.drivers,
        "trips": _trips(t),
        "vehicle_events": feeds.latest_rows(t.vehicle_events),
    }


def load_fleet_snapshot(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Checked full-refresh load of the four tables, published together or not at all.

    If the load is rejected, the snapshot that ``root`` had before stays readable.
    """
    from haulage.plans import load

    root = root or config.new_run_dir(spark, "fleet_snapshot")
    return load.load_fleet_snapshot(spark, _load_tables(_t(spark, tables_dir)), root)


def build_warehouse_tier(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace the warehouse tables and publish the three views.

    They are kept under ``root``, from where a later session can open them.
    """
    from haulage.plans import tiers

    t = _t(spark, tables_dir)
    tables = {"vehicles": t.vehicles, "drivers": t.drivers, "trips": _trips(t)}
    return tiers.build_warehouse_tier(spark, tables, root or config.new_run_dir(spark, "warehouse"))


def build_document_tier(spark: SparkSession, tables_dir: str, as_of=AS_OF, root: str | None = None) -> DataFrame:
    """Rebuild the status, alert and dashboard collections under ``root``."""
    from haulage.plans import tiers

    t = _t(spark, tables_dir)
    return tiers.build_document_tier(
        spark, t.vehicles, t.drivers, _trips(t), _events(t),
        t.telemetry, root or config.new_run_dir(spark, "documents"), as_of,
    )


def reconcile_tiers(spark: SparkSession, tables_dir: str, as_of=AS_OF, root: str | None = None) -> DataFrame:
    """Read the warehouse and document tiers back in a new session and check them
    against the fleet tables. A tier that ``root`` does not have yet is built there first."""
    from haulage.plans import reconcile, tiers
    from haulage.sources import versions

    root = root or config.new_run_dir(spark, "tiers")
    if versions.current(spark, f"{root}/tables") is None:
        build_warehouse_tier(spark, tables_dir, root)
    if not any(versions.current(spark, f"{root}/{name}") for name in tiers.COLLECTION_SCHEMAS):
        build_document_tier(spark, tables_dir, as_of, root)
    t = _t(spark, tables_dir)
    alerts = snapshots.open_events(_events(t))
    expected = reconcile.expected_measures(t.vehicles, t.drivers, _trips(t), alerts, _metrics(t, as_of))
    return reconcile.reconcile(spark, expected, reconcile.stored_measures(spark, root))


def refresh_changed_documents(spark: SparkSession, tables_dir: str, as_of=AS_OF, root: str | None = None) -> DataFrame:
    """Bring the stored status documents up to date after CSV deliveries, and list the changes.

    With a ``root`` that holds the documents already, they are taken from there.
    """
    from haulage import schemas
    from haulage.plans import ingest, tiers
    from haulage.sources import documents as store
    from haulage.sources import versions

    t = _t(spark, tables_dir)
    root = root or config.new_run_dir(spark, "status_documents")
    if versions.current(spark, root) is None:
        store.replace_collection(_docs(t, as_of), root, "plate")
    delivered = _ingested_store(spark, t)
    ingest.apply_batches(spark, delivered, merge_base_tables(t))
    merged = ingest.latest_tables(spark, delivered)
    status = snapshots.vehicle_status(merged["vehicles"], merged["trips"], merged["drivers"], as_of, t.telemetry)
    return tiers.refresh_changed_documents(
        spark, snapshots.status_documents(status), root, "plate", schemas.VEHICLE_STATUS_DOC
    )


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four tables as source-format CSV and read them back."""
    from haulage.plans import round_trips

    return round_trips.csv_round_trip(
        spark, _load_tables(_t(spark, tables_dir)), config.new_run_dir(spark, "csv")
    )


def jdbc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create typed relational tables, insert parents first, read back in parallel."""
    from haulage.plans import round_trips

    return round_trips.jdbc_round_trip(spark, _load_tables(_t(spark, tables_dir)))


def document_round_trip(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Write the status documents as a keyed collection and scan them back."""
    from haulage.plans import round_trips

    return round_trips.document_round_trip(
        _docs(_t(spark, tables_dir), as_of), config.new_run_dir(spark, "status_documents")
    )


def fleet_dashboard_refresh(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Rebuild all data behind the dashboard."""
    from haulage.plans import refresh

    t = _t(spark, tables_dir)
    return refresh.fleet_dashboard_refresh(
        spark, t.vehicles, t.drivers, _trips(t), _events(t),
        t.telemetry, config.new_run_dir(spark, "dashboard"), as_of,
    )


def nightly_refresh(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Ingest, merge, validated load, warehouse and document rebuild for one night."""
    from haulage.plans import refresh

    t = _t(spark, tables_dir)
    return refresh.nightly_refresh(
        spark, t.csv_drops, t.vehicles, t.drivers, t.trips, t.vehicle_events, t.telemetry,
        config.new_run_dir(spark, "nightly"), as_of,
    )


# Further fleet reports ------------------------------------------------------------

def vehicle_360_for_plate(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, plate: str | None = None
) -> DataFrame:
    """The consolidated row(s) of one plate, ranked across the whole fleet first;
    by default the plate with the most trips."""
    t = _t(spark, tables_dir)
    trips = _trips(t)
    view = documents.vehicle_360(t.vehicles, trips, _alerts(t, as_of))
    chosen = plate if plate is not None else operations.busiest_plate(t.vehicles, trips)
    return documents.vehicle_360_for_plate(view, chosen)


def consumption_vs_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual litres per 100 km of each vehicle against its rated consumption."""
    t = _t(spark, tables_dir)
    trips = _trips(t)
    return operations.consumption_vs_rated(t.vehicles, trips)


def driver_trip_history(spark: SparkSession, tables_dir: str, driver_id: int | None = None) -> DataFrame:
    """Full trip history of one driver; by default the driver with the most trips."""
    t = _t(spark, tables_dir)
    trips = _trips(t)
    chosen = driver_id if driver_id is not None else operations.busiest_driver(trips)
    return operations.driver_trip_history(trips, t.vehicles, chosen)
