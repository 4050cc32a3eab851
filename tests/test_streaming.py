"""Streaming jobs over small made-up feeds, with a stop and restart between drops.

Every row here is made up for the tests.
"""

import datetime as dt
from pathlib import Path

from haulage import config, schemas
from haulage.operators import feeds, snapshots
from haulage.streaming import common, daily_activity, latest_telemetry, open_alerts, vehicle_status
from haulage.streaming.common import read_stream
from tests.compare import norm_rows

AS_OF = dt.datetime(2024, 1, 30, 12, 0, 0)


def ts(text):
    return dt.datetime.fromisoformat(text)


def _rows(schema, rows, defaults):
    out = []
    for r in rows:
        d = {f.name: None for f in schema.fields}
        d.update(defaults)
        d.update(r)
        out.append(tuple(d[f.name] for f in schema.fields))
    return out


def _drive(spark, schema, drops, start):
    """Land each drop as a file and run the stream after each (a restart each time)."""
    root = config.new_run_dir(spark, "test-stream")
    landing, checkpoint, sink = f"{root}/landing", f"{root}/checkpoint", f"{root}/sink"
    for rows in drops:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        start(read_stream(spark, landing, schema), sink, checkpoint)
    return sink


def test_resolution_closes_an_alert_for_good(spark):
    mk = lambda rows: _rows(schemas.VEHICLE_EVENTS, rows, {"vehicle_id": 1, "priority": "Alta"})
    drops = [
        mk([dict(id=1, resolved=False, received_at=ts("2024-01-01 00:00:00")),
            dict(id=2, resolved=False, received_at=ts("2024-01-01 00:00:00"))]),
        mk([dict(id=1, resolved=True, received_at=ts("2024-01-02 00:00:00")),
            dict(id=3, resolved=False, received_at=ts("2024-01-02 00:00:00")),
            dict(id=3, resolved=False, received_at=ts("2024-01-02 00:00:00"))]),
        mk([dict(id=1, resolved=False, received_at=ts("2024-01-03 00:00:00"))]),
    ]
    sink = _drive(spark, schemas.VEHICLE_EVENTS, drops,
                  lambda s, sink, cp: open_alerts.stream_open_alerts(s, sink, cp))
    vehicles = spark.createDataFrame(_rows(schemas.VEHICLES, [dict(id=1, plate="A")], {}),
                                     schemas.VEHICLES)
    got = open_alerts.current_alerts(spark, sink, vehicles, AS_OF)
    assert sorted(r.event_id for r in got.collect()) == [2, 3]
    everything = spark.createDataFrame([r for d in drops for r in d], schemas.VEHICLE_EVENTS)
    batch = snapshots.open_alerts(feeds.current_events(everything), vehicles, AS_OF)
    assert norm_rows(got.collect()) == norm_rows(batch.collect())


def test_newest_reading_ignores_arrival_order_and_future_clocks(spark):
    mk = lambda rows: _rows(schemas.TELEMETRY, rows, {"vehicle_id": 1,
                                                      "received_at": ts("2024-01-01 00:00:00")})
    drops = [
        mk([dict(id=1, measured_at=ts("2024-01-20 00:00:00"), fuel_level=10),
            dict(id=2, measured_at=ts("2024-02-20 00:00:00"), fuel_level=99)]),
        mk([dict(id=3, measured_at=ts("2024-01-10 00:00:00"), fuel_level=30),
            dict(id=1, measured_at=ts("2024-01-20 00:00:00"), fuel_level=10)]),
    ]
    sink = _drive(spark, schemas.TELEMETRY, drops,
                  lambda s, sink, cp: latest_telemetry.stream_latest_telemetry(s, AS_OF, sink, cp))
    (row,) = latest_telemetry.current_readings(spark, sink).collect()
    assert (row.reading_id, row.fuel_level) == (1, 10)


def test_daily_counter_drops_late_rows_and_counts_each_trip_once(spark):
    mk = lambda rows: _rows(schemas.TRIPS, rows, {"distance_km": 10})
    drops = [
        mk([dict(id=1, departed_at=ts("2024-01-10 00:00:00"), received_at=ts("2024-01-10 01:00:00"))]),
        mk([dict(id=2, departed_at=ts("2024-01-07 00:00:00"), received_at=ts("2024-01-10 02:00:00")),
            dict(id=1, departed_at=ts("2024-01-10 00:00:00"), received_at=ts("2024-01-10 03:00:00"))]),
        mk([dict(id=3, departed_at=ts("2024-01-09 00:00:00"), received_at=ts("2024-01-10 04:00:00"))]),
    ]
    sink = _drive(spark, schemas.TRIPS, drops,
                  lambda s, sink, cp: daily_activity.stream_daily_activity(
                      s, sink, cp, compact_every=2))
    got = {r.day: (r.trips, r.km) for r in daily_activity.current_days(spark, sink).collect()}
    assert got == {dt.date(2024, 1, 10): (1, 10), dt.date(2024, 1, 9): (1, 10)}
    everything = spark.createDataFrame([r for d in drops for r in d], schemas.TRIPS)
    batch = {r.day: (r.trips, r.km) for r in snapshots.on_time_daily_activity(everything).collect()}
    assert got == batch


def test_compaction_copies_each_counted_id_once(spark):
    day = lambda n: _rows(schemas.TRIPS, [dict(id=n, departed_at=ts(f"2024-01-0{n} 00:00:00"),
                                               received_at=ts(f"2024-01-0{n} 01:00:00"))], {"distance_km": 10})
    sink = _drive(spark, schemas.TRIPS, [day(n) for n in range(1, 5)],
                  lambda s, sink, cp: daily_activity.stream_daily_activity(s, sink, cp, compact_every=2))
    copied = spark.read.parquet(f"{sink}/counted_ids").where("batch like 'c%'")
    assert sorted(r.id for r in copied.collect()) == [1, 2, 3, 4]
    assert sum(r.trips for r in daily_activity.current_days(spark, sink).collect()) == 4


def test_full_levels_of_copies_are_merged_and_a_row_is_rewritten_once_per_level():
    folders, rewritten = [], {}
    for n in range(1000):
        folders.append(f"b-{n:04d}")
        rewritten[folders[-1]] = [folders[-1]]
        due, level = common.due_for_compaction(folders, 3)
        if due:
            copy = f"c{level}-b-{n:04d}"
            rewritten[copy] = [b for f in due for b in rewritten[f]]
            folders = [f for f in folders if f not in due] + [copy]
        assert sum(len(rewritten[f]) for f in folders) == n + 1
        assert len(folders) <= 2 + 3 * common.COPIES
    copies = [b for f, held in rewritten.items() if f.startswith("c") for b in held]
    assert max(copies.count(b) for b in set(copies)) == 3


def test_status_documents_keep_picks_when_another_trip_moves_away(spark):
    vehicles = spark.createDataFrame(_rows(schemas.VEHICLES, [
        dict(id=v, plate=str(v), status="Em viagem") for v in (1, 2)], {}), schemas.VEHICLES)
    drivers = spark.createDataFrame([], schemas.DRIVERS)
    telemetry = spark.createDataFrame(_rows(schemas.TELEMETRY, [
        dict(id=n, vehicle_id=1, measured_at=ts(f"2024-01-0{n} 00:00:00"), fuel_level=n) for n in (1, 2)], {}), schemas.TELEMETRY)
    trip = lambda id, vehicle, day, to, got: dict(
        id=id, vehicle_id=vehicle, departed_at=ts(f"2024-01-{day:02d} 00:00:00"), destination=to, received_at=ts(f"2024-01-{got} 00:00:00"))
    drops = [_rows(schemas.TRIPS, rows, {}) for rows in (
        [trip(1, 1, 10, "X", 20), trip(2, 1, 12, "Y", 20), trip(3, 1, 11, "Z", 20)],
        [trip(1, 2, 10, "X", 21)],
        [trip(2, 1, 9, "Y", 22), trip(3, None, 11, "Z", 22)],
    )]
    sink = _drive(spark, schemas.TRIPS, drops, lambda s, sink, cp: vehicle_status.stream_vehicle_status(
        s, vehicles, drivers, telemetry, AS_OF, sink, cp, compact_every=2))
    got = vehicle_status.current_documents(spark, sink).drop("updated_at")
    everything = spark.createDataFrame([r for d in drops for r in d], schemas.TRIPS)
    batch = snapshots.vehicle_status(vehicles, feeds.current_trips(everything), drivers, AS_OF, telemetry)
    assert norm_rows(got.collect()) == norm_rows(batch.drop("updated_at").collect())


def test_status_documents_follow_corrections_and_keep_idle_vehicles(spark):
    vehicles = spark.createDataFrame(_rows(schemas.VEHICLES, [
        dict(id=1, plate="A", status="Em viagem"), dict(id=2, plate="B", status="Em viagem"),
        dict(id=3, plate="C", status="Disponível")], {}), schemas.VEHICLES)
    drivers = spark.createDataFrame([], schemas.DRIVERS)
    mk = lambda rows: _rows(schemas.TRIPS, rows, {})
    drops = [
        mk([dict(id=1, vehicle_id=1, departed_at=ts("2024-01-20 00:00:00"), destination="X",
                 received_at=ts("2024-01-20 01:00:00"))]),
        # an older departure arriving late does not move the vehicle
        mk([dict(id=2, vehicle_id=1, departed_at=ts("2024-01-05 00:00:00"), destination="Y",
                 received_at=ts("2024-01-21 00:00:00"))]),
        # a re-send moves trip 1 to vehicle 2
        mk([dict(id=1, vehicle_id=2, departed_at=ts("2024-01-20 00:00:00"), destination="X",
                 received_at=ts("2024-01-22 00:00:00"))]),
    ]
    sink = _drive(spark, schemas.TRIPS, drops,
                  lambda s, sink, cp: vehicle_status.stream_vehicle_status(
                      s, vehicles, drivers, None, AS_OF, sink, cp, compact_every=2))
    got = vehicle_status.current_documents(spark, sink).drop("updated_at")
    everything = spark.createDataFrame([r for d in drops for r in d], schemas.TRIPS)
    batch = snapshots.vehicle_status(vehicles, feeds.current_trips(everything), drivers,
                                     AS_OF).drop("updated_at")
    assert norm_rows(got.collect()) == norm_rows(batch.collect())
    locations = {r.vehicle_id: r.location for r in got.collect()}
    assert locations == {1: "Y", 2: "X", 3: "Base"}


def test_status_stream_reads_only_the_place_of_earlier_versions(spark, monkeypatch):
    read = []

    def noted(spark, path, schema, folders, read_log=common.read_log):
        read.append((path.rsplit("/", 1)[-1], len(folders)))
        return read_log(spark, path, schema, folders)

    monkeypatch.setattr(common, "read_log", noted)
    vehicles = spark.createDataFrame(_rows(schemas.VEHICLES, [dict(id=v, plate=str(v)) for v in (1, 2)], {}), schemas.VEHICLES)
    drivers = spark.createDataFrame([], schemas.DRIVERS)
    trip = lambda id, vehicle, to, got: dict(
        id=id, vehicle_id=vehicle, departed_at=ts("2024-01-10 00:00:00"), destination=to, received_at=got and ts(f"2024-01-{got} 00:00:00"))
    drops = [_rows(schemas.TRIPS, rows, {}) for rows in (
        # A trip without an id or an arrival time is never a vehicle's place.
        [trip(1, 1, "X", 20), trip(1, 1, "X", 20), trip(None, 2, "N", 20), trip(5, 2, "M", None)],
        [trip(1, 1, "old", 19), trip(2, 2, "Y", 21)],
        [],
        [trip(1, 1, "Z", 22), trip(2, None, "Y", 22)],
    )]
    sink = _drive(spark, schemas.TRIPS, drops, lambda s, sink, cp: vehicle_status.stream_vehicle_status(
        s, vehicles, drivers, None, AS_OF, sink, cp))
    assert {r.vehicle_id: r.location for r in vehicle_status.current_documents(spark, sink).collect()} == {1: "Z", 2: "Base"}
    # Each later batch looks at the earlier ones once; the last also rebuilds vehicle 2, in two steps.
    assert read == [("trip_log", 1), ("trip_log", 2), ("trip_log", 3), ("trip_log", 4), ("trip_log", 4)]


def test_csv_stream_merges_incrementally_and_catches_up(spark):
    from haulage.plans import ingest
    from haulage.streaming import csv_drops as csv_stream

    # made-up delivered lines for the test, one file per drop
    def lines(path, arrived, rows):
        return [(path, i + 1, text, ts(arrived)) for i, text in enumerate(rows)]

    header = "id,nome,salario"
    drops = [
        lines("landing/d1/lote-000/motoristas.csv", "2024-01-01 02:00:00",
              [header, "1,Ana,3000.5", "2,Bia,oops", "9,Caio,2900"]),
        lines("landing/d2/lote-000/motoristas.csv", "2024-01-02 02:00:00",
              [header, "1,Ana Souza,3100", "3,Davi,"]),
    ]
    base = {
        "vehicles": spark.createDataFrame([], schemas.VEHICLES),
        "drivers": spark.createDataFrame([(1, "Ana", None), (2, "Bia", None)], schemas.DRIVERS),
        "trips": spark.createDataFrame([], schemas.TRIPS),
        "vehicle_events": spark.createDataFrame([], schemas.VEHICLE_EVENTS),
    }
    root = config.new_run_dir(spark, "test-csv-stream")
    store, landing, checkpoint = f"{root}/store", f"{root}/landing", f"{root}/checkpoint"
    # A stop after ingesting the first file but before merging it.
    first = spark.createDataFrame(drops[0], schemas.CSV_DROPS)
    assert ingest.ingest_batch(spark, first, store)
    for rows in drops:
        spark.createDataFrame(rows, schemas.CSV_DROPS).coalesce(1).write.mode("append").parquet(landing)
        csv_stream.stream_csv_drops(read_stream(spark, landing, schemas.CSV_DROPS), base, store,
                                    checkpoint)
    actions = {(r.table_name, r.record_id): (r.action, r.line_no)
               for r in csv_stream.merge_actions(spark, store, base).collect()}
    assert actions == {("drivers", 1): ("update", 2), ("drivers", 9): ("insert", 4),
                       ("drivers", 3): ("insert", 3)}
    merged = {r.id: (r.name, r.salary) for r in
              csv_stream.merged_tables(spark, store, base)["drivers"].collect()}
    assert merged == {1: ("Ana Souza", 3100), 2: ("Bia", None), 9: ("Caio", 2900), 3: ("Davi", None)}
    batch = {(r.table_name, r.record_id): (r.action, r.line_no)
             for r in ingest.apply_batches(spark, store, base, write=False).collect()}
    assert batch == actions


def test_replayed_batch_is_applied_once_and_a_new_checkpoint_continues_the_sink(spark):
    mk = lambda rows: _rows(schemas.TELEMETRY, rows, {"received_at": ts("2024-01-01 00:00:00")})
    root = config.new_run_dir(spark, "test-replay")
    landing, sink = f"{root}/landing", f"{root}/sink"

    def land(rows):
        spark.createDataFrame(mk(rows), schemas.TELEMETRY).coalesce(1).write.mode("append").parquet(landing)

    def run(checkpoint):
        latest_telemetry.stream_latest_telemetry(
            read_stream(spark, landing, schemas.TELEMETRY), AS_OF, sink, f"{root}/{checkpoint}")
        rows = latest_telemetry.current_readings(spark, sink).collect()
        return {r.vehicle_id: r.fuel_level for r in rows}

    land([dict(id=1, vehicle_id=1, measured_at=ts("2024-01-10 00:00:00"), fuel_level=10)])
    assert run("first") == {1: 10}
    # As if the job had stopped after its own marker, before Spark's commit.
    commits = Path(root.removeprefix("file:")) / "first" / "commits"
    (commits / "0").unlink()
    (commits / ".0.crc").unlink(missing_ok=True)
    land([dict(id=2, vehicle_id=2, measured_at=ts("2024-01-11 00:00:00"), fuel_level=20)])
    assert run("first") == {1: 10, 2: 20}
    land([dict(id=3, vehicle_id=1, measured_at=ts("2024-01-12 00:00:00"), fuel_level=30)])
    assert run("second") == {1: 30, 2: 20}
