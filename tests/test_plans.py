"""Loads, tier rebuilds, round trips and refreshes."""

import os

import pytest
from pyspark.sql import functions as F

from haulage import config, jobs
from haulage.operators import feeds
from haulage.plans import load, tiers
from haulage.sources.tables import FleetTables
from tests.compare import norm_rows


@pytest.fixture(scope="module")
def tables(spark):
    return FleetTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def _load_input(t):
    return {
        "vehicles": t.vehicles,
        "drivers": t.drivers,
        "trips": feeds.current_trips(t.trips),
        "vehicle_events": feeds.latest_rows(t.vehicle_events),
    }


def test_clean_load_publishes_and_dirty_load_keeps_previous(spark, tables):
    root = config.new_run_dir(spark, "test-load")
    clean = _load_input(tables)
    clean["vehicles"] = clean["vehicles"].where(
        F.col("plate").isNotNull() & (F.length("plate") <= 10)
    ).dropDuplicates(["plate"])
    ids = clean["vehicles"].select("id")
    clean["trips"] = clean["trips"].where(F.col("vehicle_id").isNull()).unionByName(
        clean["trips"].join(ids.withColumnRenamed("id", "vehicle_id"), "vehicle_id", "left_semi")
    ).join(tables.drivers.select(F.col("id").alias("driver_id")), "driver_id", "left_semi")
    clean["vehicle_events"] = clean["vehicle_events"].join(
        ids.withColumnRenamed("id", "vehicle_id"), "vehicle_id", "left_semi")
    clean["drivers"] = clean["drivers"].where(F.col("name").isNotNull())
    first = {r.table_name: r for r in load.load_fleet_snapshot(spark, clean, root).collect()}
    assert all(r.published and r.violations == 0 for r in first.values())
    published = load.read_snapshot(spark, root)
    assert published["vehicles"].count() == first["vehicles"].rows_in

    dirty = {r.table_name: r for r in load.load_fleet_snapshot(
        spark, _load_input(tables), root).collect()}
    assert not any(r.published for r in dirty.values())
    assert sum(r.violations for r in dirty.values()) > 0
    still = load.read_snapshot(spark, root)
    assert still["vehicles"].count() == first["vehicles"].rows_in


def test_load_counts_violations_from_checks_and_orphans(spark, tables):
    report = {r.table_name: r for r in jobs.load_fleet_snapshot(spark, tables.tables_dir).collect()}
    checks = jobs.check_constraints(spark, tables.tables_dir).groupBy("table_name").count()
    orphans = jobs.find_orphans(spark, tables.tables_dir).groupBy("table_name").count()
    want = {}
    for r in checks.collect() + orphans.collect():
        want[r.table_name] = want.get(r.table_name, 0) + r["count"]
    assert {k: v.violations for k, v in report.items()} == {
        k: want.get(k, 0) for k in ("vehicles", "drivers", "trips", "vehicle_events")}


def test_warehouse_views_answer_like_the_reports(spark, tables):
    out = {r.table_name: r.rows for r in jobs.build_warehouse_tier(spark, tables.tables_dir).collect()}
    assert out == {"vehicles": tables.vehicles.count(), "drivers": tables.drivers.count(),
                   "trips": feeds.current_trips(tables.trips).count()}
    for name in ("monthly_summary", "vehicle_analysis", "driver_performance"):
        view = norm_rows(spark.sql(f"SELECT * FROM {name}").collect())
        report = norm_rows(getattr(jobs, name)(spark, tables.tables_dir).collect())
        assert view == report


def test_document_tier_replaces_collections(spark, tables):
    root = config.new_run_dir(spark, "test-docs")
    args = (spark, tables.vehicles, tables.drivers, feeds.current_trips(tables.trips),
            feeds.current_events(tables.vehicle_events), tables.telemetry, root,
            config.DEFAULT_AS_OF)
    first = {r.collection: r.documents for r in tiers.build_document_tier(*args).collect()}
    again = {r.collection: r.documents for r in tiers.build_document_tier(*args).collect()}
    assert first == again
    assert first["dashboard"] == 1
    assert first["vehicle_status"] == jobs.vehicles_on_trip(spark, tables.tables_dir).count() + \
        tiers.collection(spark, root, "vehicle_status").where(
            F.col("status").isNull() | (F.col("status") != "Em viagem")).count()
    assert first["alerts"] == jobs.open_alerts(spark, tables.tables_dir).count()


@pytest.mark.parametrize("job", ["csv_round_trip", "jdbc_round_trip"])
def test_round_trips_are_lossless(spark, tables, job):
    rows = getattr(jobs, job)(spark, tables.tables_dir).collect()
    assert len(rows) == 4
    for r in rows:
        assert r.mismatched_rows == 0 and r.rows_written == r.rows_read


def test_document_round_trip_keeps_every_field(spark, tables):
    rows = jobs.document_round_trip(spark, tables.tables_dir).collect()
    assert rows and all(r.equal for r in rows)


def test_dashboard_refresh_writes_all_four_datasets(spark, tables):
    rows = {r.dataset: r.rows for r in jobs.fleet_dashboard_refresh(spark, tables.tables_dir).collect()}
    assert rows["status_share"] == 3
    assert rows["location_table"] == rows["map_points"] == jobs.location_table(
        spark, tables.tables_dir).count()
    assert rows["alerts_by_priority"] == jobs.alerts_by_priority(spark, tables.tables_dir).count()


def test_nightly_refresh_runs_every_step(spark, tables):
    steps = {r.step for r in jobs.nightly_refresh(spark, tables.tables_dir).collect()}
    assert steps == {"ingest", "merge", "load", "warehouse", "documents"}


def test_csv_read_fails_on_a_malformed_row(spark):
    import pytest as _pytest

    from haulage.sources import csv_files

    folder = config.new_run_dir(spark, "test-bad-csv")
    # made-up file for the test: the second data row has a non-numeric id
    spark.createDataFrame([("id,nome,salario",), ("1,Ana,3000.00",), ("x,Bia,2000.00",)],
                          "value string").coalesce(1).write.text(folder)
    with _pytest.raises(Exception):
        csv_files.read_csv(spark, folder, "drivers").collect()


def test_nightly_refresh_keeps_a_resolved_event_closed(spark, tables):
    from datetime import datetime

    from haulage import schemas
    from haulage.plans import refresh
    from haulage.sources import documents

    # made-up events for the test: 1 is resolved and then sent again as open, 2 is open
    versions = [(1, 1, True), (1, 2, False), (2, 1, False)]
    rows = []
    for event, day, resolved in versions:
        row = dict.fromkeys(schemas.VEHICLE_EVENTS.fieldNames())
        row |= {"id": event, "resolved": resolved, "received_at": datetime(2024, 1, day),
                "occurred_at": datetime(2024, 1, 1)}
        rows.append(tuple(row.values()))
    events = spark.createDataFrame(rows, schemas.VEHICLE_EVENTS)
    root = config.new_run_dir(spark, "test-nightly")
    refresh.nightly_refresh(
        spark, tables.csv_drops.limit(0), tables.vehicles.limit(0), tables.drivers.limit(0),
        tables.trips.limit(0), events, tables.telemetry.limit(0), root, config.DEFAULT_AS_OF)
    alerts = documents.read_collection(spark, f"{root}/documents/alerts", "event_id long")
    assert [r.event_id for r in alerts.collect()] == [2]
