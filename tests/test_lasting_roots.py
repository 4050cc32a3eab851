"""Jobs that are given the folder of an earlier run go on from it."""

import os

from haulage import jobs, schemas
from haulage.plans import ingest, load, tiers
from haulage.sources import documents


def test_a_second_ingest_parses_nothing_new(spark, odd_dir, tmp_path):
    root = str(tmp_path / "drops")
    first = jobs.ingest_csv_drops(spark, odd_dir, root).count()
    batches = os.listdir(f"{root}/batches")
    assert first > 0 and len(batches) == 1
    assert jobs.ingest_csv_drops(spark, odd_dir, root).count() == first
    assert jobs.apply_csv_drops(spark, odd_dir, root).count() > 0
    assert os.listdir(f"{root}/batches") == batches
    assert set(ingest.latest_tables(spark, root)) == set(load.LOAD_ORDER)


def test_a_rejected_load_leaves_the_previous_snapshot(spark, odd_dir, tmp_path):
    root, clean = str(tmp_path / "snapshots"), str(tmp_path / "clean")
    for name in load.LOAD_ORDER:
        spark.createDataFrame([], schemas.TABLES[name]).write.parquet(f"{clean}/{name}.parquet")
    assert all(r.published for r in jobs.load_fleet_snapshot(spark, clean, root).collect())
    assert not any(r.published for r in jobs.load_fleet_snapshot(spark, odd_dir, root).collect())
    assert all(table.isEmpty() for table in load.read_snapshot(spark, root).values())


def test_a_later_session_reads_the_tiers_and_notices_changed_tables(spark, sf001, odd_dir, tmp_path):
    root = str(tmp_path / "tiers")
    built = jobs.reconcile_tiers(spark, odd_dir, root=root).collect()
    assert len(built) == 12 and all(r.matches for r in built)
    stored = {(r.store, r.measure): r.stored for r in built}
    versions_before = os.listdir(f"{root}/tables")
    later = jobs.reconcile_tiers(spark.newSession(), sf001, root=root).collect()
    assert os.listdir(f"{root}/tables") == versions_before
    assert {(r.store, r.measure): r.stored for r in later} == stored
    changed = {r.measure for r in later if not r.matches}
    assert changed >= {"vehicle_trips", "alerts", "active_alerts"}


def test_what_a_store_lacks_is_null_and_no_match(spark, odd_dir, tmp_path):
    root = str(tmp_path / "tiers")
    tiers.build_warehouse_tier(spark, {n: spark.createDataFrame([], schemas.TABLES[n]) for n in tiers.WAREHOUSE_TABLES}, root)
    documents.replace_collection(spark.createDataFrame([], schemas.ALERT_DOC), f"{root}/alerts", "event_id")
    found = {r.measure: (r.stored, r.matches) for r in jobs.reconcile_tiers(spark, odd_dir, root=root).collect()}
    assert found["monthly_trips"] == found["alerts"] == (0, False)
    for missing in ("vehicle_status", "fleet_total", "active_alerts"):
        assert found[missing] == (None, False)
