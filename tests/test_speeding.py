"""Speeding episodes against a walk through every vehicle's readings. All rows are made up."""

import datetime as dt
import random

import pytest

from haulage import config, schemas
from haulage.operators import speeding
from haulage.streaming import speeding_episodes
from haulage.streaming.common import read_stream

START = dt.datetime(2024, 3, 9, 22, 0)
COLUMNS = [f.name for f in schemas.TELEMETRY.fields]


def reading(id, vehicle, minute, speed, received=0):
    row = dict.fromkeys(COLUMNS) | {
        "id": id, "vehicle_id": vehicle, "measured_at": START + dt.timedelta(minutes=minute), "speed_kmh": speed,
        "received_at": START + dt.timedelta(days=9, minutes=received),
    }
    return tuple(row[c] for c in COLUMNS)


def walked(rows):
    first = {}
    for row in map(lambda r: dict(zip(COLUMNS, r)), rows):
        if row["id"] not in first or row["received_at"] < first[row["id"]]["received_at"]:
            first[row["id"]] = row
    episodes, last = [], {}
    for r in sorted(first.values(), key=lambda r: (r["measured_at"], r["id"])):
        if r["speed_kmh"] is None:
            continue
        before = last.get(r["vehicle_id"])
        last[r["vehicle_id"]] = r
        if r["speed_kmh"] <= 90:
            r["episode"] = None
        elif before and before["episode"] and r["measured_at"] - before["measured_at"] <= dt.timedelta(minutes=30):
            r["episode"] = before["episode"]
            r["episode"][3:] = [r["measured_at"], r["episode"][4] + 1, max(r["episode"][5], r["speed_kmh"])]
        else:
            r["episode"] = [r["id"], r["vehicle_id"], r["measured_at"], r["measured_at"], 1, r["speed_kmh"]]
            episodes.append(r["episode"])
    return sorted(map(tuple, episodes))


@pytest.fixture(scope="module")
def feed():
    rng = random.Random(12)
    rows = []
    for i in range(600):
        # Three days of readings, often minutes apart, so that episodes cross midnight.
        vehicle, minute = rng.choice([1, 1, 1, 2, 3]), rng.choice([rng.randint(0, 300), rng.randint(0, 4300)])
        rows.append(reading(i, vehicle, minute, rng.choice([80, 95, 100, 120, 130, None]), rng.randint(0, 99)))
        if i % 9 == 0:  # another version, perhaps of another day or vehicle
            rows.append(reading(i, rng.choice([vehicle, 4]), minute + rng.choice([0, 700]), rng.choice([70, 140]), rng.randint(100, 200)))
        if i % 20 == 0:
            rows.append(rows[-1])
    rng.shuffle(rows)
    return rows


def test_episodes_match_a_walk(spark, feed):
    found = speeding.speeding_episodes(spark.createDataFrame(feed, schemas.TELEMETRY))
    assert sorted(map(tuple, found.collect())) == walked(feed)


def test_an_episode_can_last_for_days(spark):
    feed = [reading(i, 1, 25 * i, 100) for i in range(200)] + [reading(999, 1, 25 * 100 + 5, 20)]
    found = speeding.speeding_episodes(spark.createDataFrame(feed, schemas.TELEMETRY)).collect()
    assert sorted((r.first_reading_id, r.readings) for r in found) == [(0, 101), (101, 99)]
    assert sorted(map(tuple, found)) == walked(feed)


def streamed(spark, drops, check):
    root = config.new_run_dir(spark, "test-stream")
    landing, sink, checkpoint = (f"{root}/{part}" for part in ("landing", "sink", "checkpoint"))
    for n, rows in enumerate(drops):
        spark.createDataFrame(rows, schemas.TELEMETRY).coalesce(1).write.mode("append").parquet(landing)
        speeding_episodes.stream_speeding_episodes(read_stream(spark, landing, schemas.TELEMETRY), sink, checkpoint)
        check(n, sorted(map(tuple, speeding_episodes.current_episodes(spark, sink).collect())))


def test_late_readings_extend_join_and_split_episodes(spark):
    drops = [
        [reading(1, 1, 100, 95), reading(2, 1, 140, 99)],  # 40 minutes apart: two episodes
        [reading(3, 1, 120, 110)],  # joins them across midnight
        [reading(4, 1, 130, 50)],  # splits them again
        [reading(5, 1, 150, 93), reading(4, 1, 130, 120, received=-5)],  # an earlier version of 4 was fast
    ]
    numbers = []
    streamed(spark, drops, lambda n, found: numbers.append([(e[0], e[4]) for e in found]))
    assert numbers == [[(1, 1), (2, 1)], [(1, 3)], [(1, 2), (2, 1)], [(1, 5)]]


def test_any_arrival_order_with_restarts_gives_the_same_episodes(spark, feed):
    drops = [feed[i::3] for i in range(3)]
    streamed(spark, drops, lambda n, found: found == walked([r for d in drops[: n + 1] for r in d]) or pytest.fail(f"differs after drop {n}"))


def test_a_batch_updates_its_state_once(spark, feed):
    root = config.new_run_dir(spark, "test-stream")
    spark.createDataFrame(feed, schemas.TELEMETRY).coalesce(1).write.parquet(f"{root}/landing")
    stream = read_stream(spark, f"{root}/landing", schemas.TELEMETRY)
    readings, days = speeding_episodes.stream_speeding_episodes(stream, f"{root}/sink", f"{root}/checkpoint")
    assert readings.lastProgress.stateOperators[0].numRowsTotal == len({r[0] for r in feed})
    touched = {(r[COLUMNS.index("vehicle_id")], r[COLUMNS.index("measured_at")].date()) for r in feed}
    assert days.lastProgress.stateOperators[0].numRowsTotal == len(touched)


def test_only_days_with_runs_to_keep_or_replace_are_written(spark):
    root = config.new_run_dir(spark, "test-stream")
    drops = [
        # Vehicle 2 is never fast, and a reading without a vehicle belongs to no episode.
        (90, [reading(1, 1, 10, 95), reading(2, 2, 10, 50), reading(3, None, 10, 120)], [1], {1}),
        # With a higher limit, the run that was found before is one no more.
        (100, [reading(4, 1, 90, 60), reading(5, 2, 20, 80)], [], {1}),
        (100, [reading(6, 2, 30, 101)], [6], {1, 2}),
    ]
    for limit, rows, first_ids, written in drops:
        spark.createDataFrame(rows, schemas.TELEMETRY).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        stream = read_stream(spark, f"{root}/landing", schemas.TELEMETRY)
        speeding_episodes.stream_speeding_episodes(stream, f"{root}/sink", f"{root}/checkpoint", limit)
        assert [r.first_reading_id for r in speeding_episodes.current_episodes(spark, f"{root}/sink").collect()] == first_ids
        assert {r.vehicle_id for r in spark.read.parquet(f"{root}/sink/runs/*").collect()} == written


def test_stored_runs_are_read_once(spark):
    root = config.new_run_dir(spark, "test-stream")
    rows = [reading(i, i % 3, 200 * i, 100) for i in range(9)]
    spark.createDataFrame(rows, schemas.TELEMETRY).write.parquet(f"{root}/landing")
    stream = read_stream(spark, f"{root}/landing", schemas.TELEMETRY)
    speeding_episodes.stream_speeding_episodes(stream, f"{root}/sink", f"{root}/checkpoint")
    episodes = speeding_episodes.current_episodes(spark, f"{root}/sink")
    assert episodes._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    assert sorted(map(tuple, episodes.collect())) == walked(rows)
