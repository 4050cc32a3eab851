"""Property tests: column expressions against Python's own behaviour."""

import csv
import datetime as dt
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from haulage.functions import duration_text
from haulage.operators.csv_drops import split_fields


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-10**9, max_value=10**9), min_size=50, max_size=200))
def test_duration_text_equals_python_timedelta(spark, seconds):
    df = spark.createDataFrame([(s,) for s in seconds], "s long")
    got = [r.t for r in df.select(duration_text(df.s).alias("t")).collect()]
    assert got == [str(dt.timedelta(seconds=s)) for s in seconds]


# Made-up field values for the test, with commas, quotes and padding.
field = st.text(alphabet=st.sampled_from(list('ab ,"Çã1.')), max_size=8)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(field, min_size=1, max_size=6), min_size=20, max_size=60))
def test_split_fields_reads_what_the_csv_module_writes(spark, rows):
    lines = []
    for fields in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [list(r.f) for r in df.select(split_fields(df.line).alias("f")).collect()]
    assert got == [next(csv.reader([line])) if line else [""] for line in lines]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=5000),
                          st.integers(min_value=1, max_value=5000)), min_size=1, max_size=80))
def test_percent_rounds_exact_halves_to_even(spark, pairs):
    import decimal

    from pyspark.sql import functions as F

    from haulage.operators.snapshots import percent_1dp

    df = spark.createDataFrame(pairs, "part long, whole long")
    got = [r.p for r in df.select(percent_1dp(F.col("part"), F.col("whole")).alias("p")).collect()]
    want = [float((decimal.Decimal(100 * a) / decimal.Decimal(b)).quantize(
        decimal.Decimal("0.1"), rounding=decimal.ROUND_HALF_EVEN)) for a, b in pairs]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=1, max_value=15),        # trip id
                          st.one_of(st.none(), st.integers(0, 400)),   # departure hour
                          st.integers(0, 60)),                         # arrival step
                min_size=1, max_size=60))
def test_lateness_rule_matches_a_sequential_scan(spark, rows):
    from haulage import schemas
    from haulage.operators import snapshots

    base = dt.datetime(2024, 1, 1)
    full = {}
    for trip, dep, arr in rows:
        d = {f.name: None for f in schemas.TRIPS.fields}
        d.update(id=trip, distance_km=dep, received_at=base + dt.timedelta(hours=arr),
                 departed_at=None if dep is None else base + dt.timedelta(hours=dep))
        full[(trip, arr)] = tuple(d[f.name] for f in schemas.TRIPS.fields)
    trips = spark.createDataFrame(list(full.values()), schemas.TRIPS)

    # Sequential reference: walk arrivals in order, rows with one arrival time together.
    by_time = {}
    for (trip, arr), row in full.items():
        by_time.setdefault(arr, []).append(row)
    seen, late, counted, days = None, set(), set(), {}
    for arr in sorted(by_time):
        group = by_time[arr]
        bound = None if seen is None else seen - dt.timedelta(days=2)
        for row in sorted(group):
            trip, dep = row[0], row[3]
            if dep is None:
                continue
            if bound is not None and dep < bound:
                late.add((trip, row[11]))
            elif trip not in counted:
                counted.add(trip)
                key = dep.date()
                n, km = days.get(key, (0, 0))
                days[key] = (n + 1, km + (row[7] or 0))
        deps = [r[3] for r in group if r[3] is not None]
        if deps:
            seen = max([seen] + deps) if seen else max(deps)

    got_late = {(r.trip_id, r.received_at) for r in snapshots.late_trip_rows(trips).collect()}
    assert got_late == late
    got_days = {r.day: (r.trips, r.km) for r in snapshots.on_time_daily_activity(trips).collect()}
    assert got_days == days


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 12),                            # event id
                          st.integers(0, 30),                            # arrival step
                          st.one_of(st.none(), st.booleans()),           # resolved
                          st.integers(0, 3)),                            # a changing field
                min_size=1, max_size=60))
def test_feed_reductions_match_a_python_fold(spark, rows):
    from haulage import schemas
    from haulage.operators import feeds

    base = dt.datetime(2024, 1, 1)
    versions = {}
    for eid, arr, resolved, prio in rows:
        # one row per (id, arrival): rows equal in both are copies of one version
        versions[(eid, arr)] = (resolved, f"p{prio}")
    event_rows, trip_rows = [], []
    for (eid, arr), (resolved, prio) in versions.items():
        d = {f.name: None for f in schemas.VEHICLE_EVENTS.fields}
        d.update(id=eid, resolved=resolved, priority=prio, received_at=base + dt.timedelta(hours=arr))
        event_rows += [tuple(d[f.name] for f in schemas.VEHICLE_EVENTS.fields)] * 2
        t = {f.name: None for f in schemas.TRIPS.fields}
        t.update(id=eid, origin=prio, received_at=base + dt.timedelta(hours=arr))
        trip_rows.append(tuple(t[f.name] for f in schemas.TRIPS.fields))
    events = spark.createDataFrame(event_rows, schemas.VEHICLE_EVENTS)
    trips = spark.createDataFrame(trip_rows, schemas.TRIPS)

    want_events, want_trips = {}, {}
    for eid in {e for e, _ in versions}:
        history = sorted((arr, res, prio) for (e, arr), (res, prio) in versions.items() if e == eid)
        last_arr, last_res, last_prio = history[-1]
        any_true = any(res is True for _, res, _ in history)
        reopened = any(r1 is True and r2 is False and a2 > a1
                       for a1, r1, _ in history for a2, r2, _ in history)
        want_events[eid] = (True if any_true else last_res, last_prio, reopened)
        want_trips[eid] = (last_prio, len(history))

    got_events = {r.id: (r.resolved, r.priority, r.ever_reopened)
                  for r in feeds.current_events(events).collect()}
    assert got_events == want_events
    got_trips = {r.id: (r.origin, r.versions)
                 for r in feeds.current_trips(trips, with_versions=True).collect()}
    assert got_trips == want_trips


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-5000, 5000)), min_size=1,
                max_size=80))
def test_ratio_rounds_half_away_from_zero(spark, pairs):
    import decimal

    from pyspark.sql import functions as F

    from haulage.functions import ratio_2dp

    # cents of cost over km, as the per-vehicle and per-month ratios divide them
    df = spark.createDataFrame([(c, k) for c, k in pairs], "cents long, km long").select(
        (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("cost"), "km")
    got = [r.x for r in df.select(ratio_2dp(F.col("cost"), F.col("km")).alias("x")).collect()]
    want = [None if k == 0 else float((decimal.Decimal(c) / 100 / decimal.Decimal(k)).quantize(
        decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)) for c, k in pairs]
    assert got == want
