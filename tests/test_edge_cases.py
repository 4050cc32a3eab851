"""Hand-built rows for the rules the reports state, odd rows included.

Every row here (plates, names, trips, events) is made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from haulage import schemas
from haulage.functions import duration_text
from haulage.operators import feeds, operations, snapshots, warehouse

AS_OF = dt.datetime(2024, 1, 30, 12, 0, 0)


def ts(text):
    return dt.datetime.fromisoformat(text)


def vehicles_df(spark, rows):
    full = []
    for r in rows:
        d = dict(id=None, plate=None, model=None, vehicle_type=None, model_year=None,
                 odometer_km=None, capacity_kg=None, rated_consumption=None, status=None)
        d.update(r)
        full.append(tuple(d[f.name] for f in schemas.VEHICLES.fields))
    return spark.createDataFrame(full, schemas.VEHICLES)


def trips_df(spark, rows):
    full = []
    for r in rows:
        d = {f.name: None for f in schemas.TRIPS.fields}
        d["received_at"] = ts("2024-01-01 00:00:00")
        d.update(r)
        full.append(tuple(d[f.name] for f in schemas.TRIPS.fields))
    return spark.createDataFrame(full, schemas.TRIPS)


def events_df(spark, rows):
    full = []
    for r in rows:
        d = {f.name: None for f in schemas.VEHICLE_EVENTS.fields}
        d["received_at"] = ts("2024-01-01 00:00:00")
        d.update(r)
        full.append(tuple(d[f.name] for f in schemas.VEHICLE_EVENTS.fields))
    return spark.createDataFrame(full, schemas.VEHICLE_EVENTS)


def drivers_df(spark, rows):
    return spark.createDataFrame(rows, schemas.DRIVERS)


def test_service_fallback_never_passes_the_threshold(spark):
    vehicles = vehicles_df(spark, [
        dict(id=1, plate="AAA1A11", odometer_km=20000),
        dict(id=2, plate="BBB2B22", odometer_km=20000),
        dict(id=3, plate="CCC3C33", odometer_km=20000),
        dict(id=4, plate="DDD4D44", odometer_km=None),
    ])
    events = events_df(spark, [
        dict(id=10, vehicle_id=1, event_kind="Manutenção Preventiva", odometer_km=14999),
        dict(id=11, vehicle_id=2, event_kind="Revisão Completa", odometer_km=15000),
        # an oil change and a case variant do not count as services
        dict(id=12, vehicle_id=3, event_kind="Troca de Óleo", odometer_km=1000),
        dict(id=13, vehicle_id=3, event_kind="manutenção preventiva", odometer_km=1000),
        # an event of an unknown vehicle is ignored
        dict(id=14, vehicle_id=99, event_kind="Revisão Completa", odometer_km=1),
    ])
    due = operations.maintenance_due(vehicles, feeds.current_events(events)).collect()
    assert [(r.vehicle_id, r.km_since_service) for r in due] == [(1, 5001)]
    listed = operations.maintenance_due(
        vehicles, feeds.current_events(events), include_unserviced=True
    ).collect()
    assert {(r.vehicle_id, r.km_since_service, r.never_serviced) for r in listed} == {
        (1, 5001, False), (3, None, True), (4, None, True)
    }


def test_hours_travelling_is_the_hour_field(spark):
    vehicles = vehicles_df(spark, [dict(id=1, plate="A", status="Em viagem"),
                                   dict(id=2, plate="B", status="Disponível")])
    trips = trips_df(spark, [
        dict(id=1, vehicle_id=1, departed_at=ts("2024-01-29 05:30:00"),
             arrives_at=ts("2024-01-31 00:00:00")),
        dict(id=2, vehicle_id=1, departed_at=ts("2024-01-30 00:00:00"), arrives_at=AS_OF),
        dict(id=3, vehicle_id=2, departed_at=ts("2024-01-30 00:00:00"),
             arrives_at=ts("2024-02-01 00:00:00")),
        dict(id=4, vehicle_id=1, departed_at=ts("2024-01-30 14:30:00"),
             arrives_at=ts("2024-02-01 00:00:00")),
        dict(id=5, vehicle_id=1, departed_at=None, arrives_at=ts("2024-02-01 00:00:00")),
    ])
    rows = operations.trips_in_progress(vehicles, trips, AS_OF).collect()
    got = {r.trip_id: (r.hours_travelling, r.elapsed_hours) for r in rows}
    assert got == {1: (6, 30), 4: (-2, -2), 5: (None, None)}


def test_consumption_window_starts_at_midnight(spark):
    vehicles = vehicles_df(spark, [dict(id=1, plate="A", vehicle_type="Van")])
    trips = trips_df(spark, [
        dict(id=1, vehicle_id=1, departed_at=ts("2023-12-31 00:00:00"), distance_km=100,
             fuel_liters=Decimal("10.00"), fuel_cost=Decimal("50.00")),
        dict(id=2, vehicle_id=1, departed_at=ts("2023-12-30 23:59:59"), distance_km=100,
             fuel_liters=Decimal("99.00"), fuel_cost=Decimal("99.00")),
        dict(id=3, vehicle_id=1, departed_at=ts("2024-01-02 00:00:00"), distance_km=0,
             fuel_liters=Decimal("5.00"), fuel_cost=Decimal("5.00")),
    ])
    (row,) = operations.consumption_by_type(vehicles, trips, AS_OF).collect()
    assert (row.vehicle_count, row.trip_count, row.avg_l_per_100km, row.avg_cost_per_km) == (
        1, 2, 10.0, 0.5)


def test_mean_of_ratios_and_ratio_of_sums(spark):
    trips = trips_df(spark, [
        dict(id=1, vehicle_id=1, driver_id=1, departed_at=ts("2024-01-05 00:00:00"),
             distance_km=100, fuel_cost=Decimal("100.00")),
        dict(id=2, vehicle_id=1, driver_id=1, departed_at=ts("2024-01-06 00:00:00"),
             distance_km=400, fuel_cost=Decimal("100.00")),
        dict(id=3, vehicle_id=1, driver_id=1, departed_at=ts("2024-01-07 00:00:00"),
             distance_km=0, fuel_cost=Decimal("7.00")),
    ])
    (w1,) = warehouse.monthly_summary(trips).collect()
    assert w1.avg_cost_per_km == 0.63 and w1.trip_count == 3 and w1.total_km == 500
    (w4,) = warehouse.monthly_cost_trend(warehouse.monthly_summary(trips)).collect()
    assert w4.cost_per_km == 0.41 and w4.cost_per_trip == 69.0


def test_zero_km_vehicle_and_idle_vehicle(spark):
    vehicles = vehicles_df(spark, [dict(id=1, plate="A", model="M", vehicle_type="Van"),
                                   dict(id=2, plate="B", model="M", vehicle_type="Van")])
    trips = trips_df(spark, [dict(id=1, vehicle_id=1, distance_km=0, fuel_cost=Decimal("10.00"))])
    rows = warehouse.vehicle_analysis(vehicles, trips).collect()
    assert [(r.plate, r.trip_count, r.total_km, r.cost_per_km) for r in rows] == [
        ("A", 1, 0, None), ("B", 0, None, None)]
    assert warehouse.efficiency_ranking(warehouse.vehicle_analysis(vehicles, trips)).count() == 0


def test_namesakes_merge_by_name_and_not_by_id(spark):
    drivers = drivers_df(spark, [(1, "Ana", Decimal("3000.00")), (2, "Ana", None),
                                 (3, None, Decimal("4000.00"))])
    trips = trips_df(spark, [dict(id=1, driver_id=1, distance_km=10),
                             dict(id=2, driver_id=2, distance_km=20),
                             dict(id=3, driver_id=77, distance_km=5)])
    by_name = warehouse.driver_performance(drivers, trips).collect()
    assert {(r.name, r.trip_count, r.total_km) for r in by_name} == {("Ana", 2, 30), (None, 0, None)}
    by_id = warehouse.driver_performance(drivers, trips, by="id").collect()
    assert len(by_id) == 3
    top = operations.top_salaries(drivers, k=5).collect()
    assert [r.driver_id for r in top] == [2, 3, 1]


def test_location_and_current_trip_use_different_orders(spark):
    vehicles = vehicles_df(spark, [dict(id=1, plate="A", status="Em viagem"),
                                   dict(id=2, plate="B", status="Em viagem"),
                                   dict(id=3, plate="C", status="Disponível")])
    trips = trips_df(spark, [
        dict(id=1, vehicle_id=1, departed_at=ts("2024-01-20 00:00:00"), destination="X",
             cargo_kg=100, driver_id=5),
        dict(id=2, vehicle_id=1, departed_at=ts("2024-01-10 00:00:00"), destination="Y"),
        # tied departures go to the higher id; a NULL departure loses
        dict(id=7, vehicle_id=3, departed_at=ts("2024-01-01 00:00:00"), destination="P"),
        dict(id=8, vehicle_id=3, departed_at=ts("2024-01-01 00:00:00"), destination="Q"),
        dict(id=9, vehicle_id=3, departed_at=None, destination="R"),
    ])
    drivers = drivers_df(spark, [(5, "Bia", None)])
    loc = {r.vehicle_id: (r.location, r.trip_id)
           for r in snapshots.last_location(vehicles, trips).collect()}
    assert loc == {1: ("X", 1), 2: ("Base", None), 3: ("Q", 8)}
    cur = {r.vehicle_id: (r.trip_id, r.destination, r.cargo, r.driver_name)
           for r in snapshots.current_trip(vehicles, trips, drivers).collect()}
    assert cur == {1: (2, "Y", None, None), 2: (None, None, None, None)}
    by_dep = {r.vehicle_id: (r.trip_id, r.cargo, r.driver_name)
              for r in snapshots.current_trip(vehicles, trips, drivers, "departed_at").collect()}
    assert by_dep[1] == (1, "100 kg", "Bia")


@pytest.mark.parametrize("seconds,text", [
    (0, "0:00:00"), (86399, "23:59:59"), (86400, "1 day, 0:00:00"),
    (172800, "2 days, 0:00:00"), (-3600, "-1 day, 23:00:00"), (-172800, "-2 days, 0:00:00"),
    (3 * 86400 + 3 * 3600 + 4 * 60 + 5, "3 days, 3:04:05"), (None, None),
])
def test_duration_text_matches_python(spark, seconds, text):
    df = spark.createDataFrame([(seconds,)], "s bigint")
    assert df.select(duration_text(df.s).alias("t")).first().t == text
    if seconds is not None:
        assert str(dt.timedelta(seconds=seconds)) == text


def test_alert_resolution_is_final_and_null_raises_nothing(spark):
    vehicles = vehicles_df(spark, [dict(id=1, plate="A")])
    events = events_df(spark, [
        dict(id=1, vehicle_id=1, resolved=False, received_at=ts("2024-01-01 00:00:00"),
             occurred_at=ts("2024-01-30 13:00:00"), priority="Alta"),
        dict(id=2, vehicle_id=1, resolved=False, received_at=ts("2024-01-01 00:00:00")),
        dict(id=2, vehicle_id=1, resolved=True, received_at=ts("2024-01-02 00:00:00")),
        dict(id=2, vehicle_id=1, resolved=False, received_at=ts("2024-01-03 00:00:00")),
        dict(id=3, vehicle_id=1, resolved=None),
        # an event of an unknown vehicle keeps a NULL plate
        dict(id=4, vehicle_id=42, resolved=False, priority="Urgente",
             occurred_at=ts("2024-01-29 12:00:00")),
        # copies of one version are one version
        dict(id=5, vehicle_id=1, resolved=False, priority="Baixa"),
        dict(id=5, vehicle_id=1, resolved=False, priority="Baixa"),
    ])
    folded = {r.id: (r.resolved, r.ever_reopened) for r in feeds.current_events(events).collect()}
    assert folded[2] == (True, True) and folded[3] == (None, False)
    alerts = {r.event_id: r for r in
              snapshots.open_alerts(feeds.current_events(events), vehicles, AS_OF).collect()}
    assert set(alerts) == {1, 4, 5}
    assert alerts[1].open_for == "-1 day, 23:00:00" and alerts[1].open_seconds == -3600
    assert alerts[1].priority_info.weight == 3
    assert alerts[4].plate is None and alerts[4].priority_info is None
    assert alerts[4].open_for == "1 day, 0:00:00"
    assert alerts[5].open_for is None and alerts[5].notes == []


def test_efficiency_rounds_halves_to_even_and_null_status_works(spark):
    rows = [dict(id=i, plate=str(i), status="Manutenção") for i in range(15)]
    rows.append(dict(id=99, plate="x", status=None))
    vehicles = vehicles_df(spark, rows)
    empty_a = snapshots.open_alerts(feeds.current_events(events_df(spark, [])), vehicles, AS_OF)
    (m,) = snapshots.dashboard_metrics(vehicles, drivers_df(spark, []), trips_df(spark, []),
                                       empty_a, AS_OF).collect()
    assert m.fleet_efficiency == 6.2


def test_late_rows_follow_arrival_order(spark):
    trips = trips_df(spark, [
        dict(id=1, departed_at=ts("2024-01-10 00:00:00"), received_at=ts("2024-01-10 01:00:00")),
        dict(id=2, departed_at=ts("2024-01-07 23:59:59"), received_at=ts("2024-01-10 02:00:00")),
        dict(id=3, departed_at=ts("2024-01-08 00:00:00"), received_at=ts("2024-01-10 02:00:00")),
        # same arrival time as trip 4's departure maximum: not strictly earlier
        dict(id=4, departed_at=ts("2024-01-20 00:00:00"), received_at=ts("2024-01-10 03:00:00")),
        dict(id=5, departed_at=ts("2024-01-01 00:00:00"), received_at=ts("2024-01-10 03:00:00")),
        dict(id=6, departed_at=None, received_at=ts("2024-01-10 04:00:00")),
        dict(id=2, departed_at=ts("2024-01-30 00:00:00"), received_at=ts("2024-01-10 05:00:00")),
    ])
    late = {(r.trip_id, r.received_at) for r in snapshots.late_trip_rows(trips).collect()}
    assert late == {(2, ts("2024-01-10 02:00:00")), (5, ts("2024-01-10 03:00:00"))}
    days = {r.day: (r.trips, r.km) for r in snapshots.on_time_daily_activity(trips).collect()}
    assert days == {dt.date(2024, 1, 10): (1, 0), dt.date(2024, 1, 8): (1, 0),
                    dt.date(2024, 1, 20): (1, 0), dt.date(2024, 1, 30): (1, 0)}


def test_status_documents_keep_highest_vehicle_per_plate(spark):
    vehicles = vehicles_df(spark, [dict(id=1, plate="DUP"), dict(id=5, plate="DUP"),
                                   dict(id=3, plate=None)])
    docs = snapshots.status_documents(
        snapshots.vehicle_status(vehicles, trips_df(spark, []), drivers_df(spark, []), AS_OF))
    assert [(r.plate, r.vehicle_id) for r in docs.collect()] == [("DUP", 5)]


def test_load_checks_report_each_violation_and_allow_null_keys(spark):
    from haulage import config
    from haulage.operators import quality
    from haulage.plans import load

    vehicles = vehicles_df(spark, [dict(id=1, plate="AAA1A11"), dict(id=1, plate="BBB2B22"),
                                   dict(id=2, plate="AAA1A11"), dict(id=3, plate="CCC3C333333")])
    drivers = drivers_df(spark, [(1, None, None), (2, "Ana", None)])
    trips = trips_df(spark, [dict(id=1, vehicle_id=99, driver_id=None),
                             dict(id=2, vehicle_id=None, driver_id=2)])
    events = events_df(spark, [])
    tables = {"vehicles": vehicles, "drivers": drivers, "trips": trips, "vehicle_events": events}
    found = {(r.table_name, r.rule, r.column_name, r.record_key, r.occurrences)
             for r in quality.check_constraints(tables).collect()}
    assert found == {
        ("vehicles", "primary_key", "id", "1", 2),
        ("vehicles", "unique", "plate", "AAA1A11", 2),
        ("vehicles", "max_length", "plate", "3", 1),
        ("drivers", "not_null", "name", "1", 1),
    }
    orphans = [(r.table_name, r.column_name, r.record_id, r.missing_id)
               for r in quality.find_orphans(tables).collect()]
    assert orphans == [("trips", "vehicle_id", 1, 99)]
    report = load.load_fleet_snapshot(spark, tables, config.new_run_dir(spark, "test-k-load"))
    assert {r.table_name: (r.violations, r.published) for r in report.collect()} == {
        "vehicles": (3, False), "drivers": (1, False), "trips": (1, False),
        "vehicle_events": (0, False)}
