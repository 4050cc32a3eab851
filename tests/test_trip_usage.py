"""Trip telemetry and vehicle utilization on hand-made rows."""

import datetime as dt

from haulage import schemas
from haulage.operators import trip_usage


def at(text):
    return dt.datetime.fromisoformat(text)


def rows(spark, schema, values):
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema)


def trip(id, departs, arrives, vehicle=1):
    return dict(id=id, vehicle_id=vehicle, departed_at=departs and at(departs), arrives_at=arrives and at(arrives))


def measured(id, when, speed=None, temp=None, fuel=None, vehicle=1):
    return dict(id=id, vehicle_id=vehicle, measured_at=at(when), speed_kmh=speed, engine_temp=temp, fuel_level=fuel)


def test_readings_belong_to_the_last_trip_departed_only(spark):
    trips = rows(spark, schemas.TRIPS, [
        trip(1, "2024-01-01 08:00", "2024-01-04 08:00"),
        trip(2, "2024-01-02 08:00", "2024-01-02 10:00"),  # within trip 1
        trip(4, "2024-01-05 00:00", "2024-01-05 02:00"), trip(3, "2024-01-05 00:00", "2024-01-05 09:00"),  # tied departures
        trip(5, "2024-01-06 00:00", None), trip(6, None, "2024-01-09 00:00"), trip(7, "2024-01-01 00:00", "2024-02-01 00:00", 2),
    ])
    readings = rows(spark, schemas.TELEMETRY, [
        measured(1, "2024-01-01 08:00", 50, -40, 255), measured(2, "2024-01-02 07:59:59.999999", 70, 80, 60),
        measured(3, "2024-01-02 10:00", 90, None, 255), measured(4, "2024-01-02 10:00:00.000001", 99),  # after trip 2, though trip 1 goes on
        measured(6, "2024-01-05 01:00", None, 70, 30), measured(5, "2024-01-05 01:00", None, 60, 40), measured(7, "2024-01-05 03:00", 99),
        measured(8, "2024-01-07 03:00", 99), measured(9, "2023-01-01 00:00", 99),
    ])
    found = trip_usage.trip_telemetry(trips, readings).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 70, 80, 60, 60), (2, 1, 1, 90, None, None, None), (4, 1, 2, None, 70, 40, 30)]


def test_overlaps_count_once_and_trips_are_cut_at_month_ends(spark):
    trips = rows(spark, schemas.TRIPS, [
        trip(1, "2024-01-31 20:00", "2024-02-02 04:00"), trip(2, "2024-02-01 22:00", "2024-02-02 02:00"),
        trip(3, "2024-02-02 04:00", "2024-02-02 05:00"),  # starts when trip 1 ends
        trip(4, "2024-02-29 00:00", "2024-03-01 00:00"),  # ends with the month
        trip(5, "2024-02-05 05:00", "2024-02-05 05:00"), trip(6, "2024-02-05 05:00", None), trip(7, "2024-02-05 05:00", "2024-02-06 05:00", 9),
        trip(8, "2024-03-30 23:30", "2024-03-31 04:30", 2), trip(9, "2024-03-30 23:30", "2024-03-31 04:30", 2),
    ])
    vehicles = rows(spark, schemas.VEHICLES, [dict(id=1), dict(id=2)])
    found = {(r.vehicle_id, r.month): tuple(r)[2:] for r in trip_usage.vehicle_utilization(trips, vehicles).collect()}
    assert found == {
        (1, "2024-01"): (1, 4.0, 0.0, 100 * 4 / 744), (1, "2024-02"): (4, 53.0, 4.0, 100 * 53 / 696),
        (2, "2024-03"): (2, 5.0, 5.0, 100 * 5 / 744),
    }
