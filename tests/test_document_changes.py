"""Collections changed document by document, on made-up documents and after deliveries."""

from pathlib import Path

from pyspark.sql import types as T

from haulage import config, jobs, schemas
from haulage.operators import snapshots
from haulage.plans import ingest, tiers
from haulage.sources import documents
from haulage.sources.tables import FleetTables

PLACE = T.StructType().add("city", "string").add("km", "integer")
DOC = T.StructType().add("plate", "string").add("speed", "integer").add("place", PLACE).add("updated_at", "string")


def files(root):
    return {p: p.stat().st_mtime_ns for p in Path(root).rglob("part-*") if "/differences/" not in str(p)}


def test_only_changed_documents_are_written(spark):
    root = config.new_run_dir(spark, "test-documents")
    docs = [("A", 1, ("x", 1), "t1"), ("B", None, None, "t1"), ("C", 3, ("x", None), "t1"), ("D", 4, ("x", 4), "t1")]
    documents.replace_collection(spark.createDataFrame(docs, DOC), root, "plate")
    before = files(root)
    new = spark.createDataFrame([("A", 1, ("x", 1), "t2"), ("B", None, None, "t2"), ("C", 5, ("x", 0), "t2"), ("E", None, None, "t2")], DOC)
    changes = {tuple(map(str, r)) for r in tiers.refresh_changed_documents(spark, new, root, "plate", DOC).collect()}
    assert changes == {("C", "changed", "['place', 'speed']"), ("D", "removed", "[]"), ("E", "added", "[]")}
    stored = {r.plate: r for r in documents.read_collection(spark, root, DOC).collect()}
    assert {p: (r.speed, r.updated_at) for p, r in stored.items()} == {"A": (1, "t1"), "B": (None, "t1"), "C": (5, "t2"), "E": (None, "t2")}
    after = files(root)
    assert before.items() <= after.items() and len(after) > len(before)
    assert tiers.refresh_changed_documents(spark, new, root, "plate", DOC).isEmpty()
    assert files(root) == after
    # Written again after its deletion, and replaced wholly in the end.
    documents.change_documents(spark.createDataFrame(docs[3:], DOC), spark.createDataFrame([("E",)], "plate string"), root, "plate")
    assert {r.plate for r in documents.read_collection(spark, root, DOC).collect()} == {"A", "B", "C", "D"}
    documents.replace_collection(new.limit(1), root, "plate")
    assert documents.read_collection(spark, root, DOC).count() == 1


def test_documents_after_deliveries_equal_a_rebuild(spark, sf001):
    root = config.new_run_dir(spark, "test-documents")
    changes = jobs.refresh_changed_documents(spark, sf001, root=root)
    assert {"added", "changed"} <= {r.change for r in changes.collect()}
    t = FleetTables(spark, sf001)
    store = config.new_run_dir(spark, "test-deliveries")
    ingest.ingest_batch(spark, t.csv_drops, store)
    ingest.apply_batches(spark, store, jobs.merge_base_tables(t))
    merged = ingest.latest_tables(spark, store)
    status = snapshots.vehicle_status(merged["vehicles"], merged["trips"], merged["drivers"], jobs.AS_OF, t.telemetry)
    rebuilt = snapshots.status_documents(status).drop("updated_at")
    stored = documents.read_collection(spark, root, schemas.VEHICLE_STATUS_DOC).select(*rebuilt.columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, rebuilt.collect()))
    assert jobs.refresh_changed_documents(spark, sf001, root=root).isEmpty()
