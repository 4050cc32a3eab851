"""Rest between trips and runs without freight on hand-made rows."""

import datetime as dt

from haulage.operators import trip_order


def day(d, hour=0):
    return dt.datetime(2024, 1, d, hour)


def test_rest_counts_from_the_latest_arrival_of_all_earlier_trips(spark):
    rows = [
        (1, 7, day(1), day(4)), (2, 7, day(2), day(2, 5)), (3, 7, day(4, 10), day(4, 12)), (4, 7, day(4, 23), day(5)),
        (5, 7, day(4, 23), day(5)), (6, 7, day(5, 10), day(5, 11)), (7, None, day(5), day(6)), (8, 7, day(5), day(5)), (9, 8, day(5), day(6)),
    ]
    trips = spark.createDataFrame(rows, "id long, driver_id long, departed_at timestamp_ntz, arrives_at timestamp_ntz")
    found = {r.trip_id: (r.previous_trip_id, r.free_from, r.rest_hours) for r in trip_order.driver_rest_breaches(trips).collect()}
    # Trip 4 begins after exactly eleven hours.
    assert found == {2: (1, day(4), -48.0), 3: (1, day(4), 10.0), 5: (4, day(5), -1.0), 6: (5, day(5), 10.0)}


def test_runs_lie_between_neighbouring_trips_only(spark):
    rows = [
        (1, 1, day(1), "A", "São  Paulo"), (2, 1, day(1, 5), "SAO PAULO", "B"), (3, 1, day(3), "C", "D"), (4, 1, day(3, 1), None, "E"),
        (5, 1, day(9), "F", "G"), (6, 2, day(1), "x", "b"), (7, 2, day(1), "c", None), (8, 2, day(2), "y", "y"), (9, None, None, "B", "c"),
    ]
    trips = spark.createDataFrame(rows, "id long, vehicle_id long, departed_at timestamp_ntz, origin string, destination string")
    assert sorted(map(tuple, trip_order.empty_runs(trips).collect())) == [("b", "c", 2, 2, 1), ("e", "f", 1, 1, 0)]
