"""Publishing, document collections and upserts."""

from haulage import config, schemas
from haulage.sources import csv_files, documents, versions


def test_unpublished_version_is_invisible_and_newest_wins(spark):
    root = config.new_run_dir(spark, "test-versions")
    assert versions.current(spark, root) is None
    first = versions.new_version(root)
    spark.range(3).write.parquet(first)
    assert versions.current(spark, root) is None
    versions.publish(spark, root, first)
    assert versions.current(spark, root) == first
    second = versions.new_version(root)
    spark.range(5).write.parquet(second)
    assert versions.current(spark, root) == first
    versions.publish(spark, root, second)
    assert versions.current(spark, root) == second
    assert spark.read.parquet(versions.current(spark, root)).count() == 5


def test_collection_replacement_keeps_nulls_apart_from_zero_and_empty(spark):
    root = config.new_run_dir(spark, "test-collection")
    # made-up documents for the test
    docs = spark.createDataFrame(
        [("dashboard", None, 0, None, 0, 0, 0, 0, 0, (0, 0, 0, 0), None),
         ("", None, None, None, None, None, None, None, None, None, 0.0)],
        schemas.DASHBOARD_DOC,
    )
    documents.replace_collection(docs, root, "doc_id")
    back = {r.doc_id: r for r in documents.read_collection(spark, root, schemas.DASHBOARD_DOC).collect()}
    assert back["dashboard"].fleet_total == 0 and back["dashboard"].fleet_efficiency is None
    assert back[""].fleet_total is None and back[""].fleet_efficiency == 0.0
    assert back[""].active_alerts is None and tuple(back["dashboard"].active_alerts) == (0, 0, 0, 0)
    documents.replace_collection(docs.where("doc_id = 'dashboard'"), root, "doc_id")
    assert [r.doc_id for r in documents.read_collection(spark, root, schemas.DASHBOARD_DOC).collect()] == [
        "dashboard"]


def test_upsert_replaces_whole_documents_by_key(spark):
    current = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, s string, n int")
    updates = spark.createDataFrame([(2, None, 21), (3, "c", 30)], "k int, s string, n int")
    got = sorted(tuple(r) for r in documents.upsert_documents(current, updates, "k").collect())
    assert got == [(1, "a", 10), (2, None, 21), (3, "c", 30)]


def test_collection_keeps_microseconds(spark):
    root = config.new_run_dir(spark, "test-micros")
    docs = spark.sql("SELECT 1 AS id, TIMESTAMP_NTZ '2024-01-01 01:02:03.123456' AS at")
    documents.replace_collection(docs, root, "id")
    assert documents.read_collection(spark, root, docs.schema).collect() == docs.collect()


def test_second_csv_write_replaces_the_first(spark):
    path = config.new_run_dir(spark, "test-csv")
    for name in ("Ana", "Bia"):
        row = {f.name: None for f in schemas.DRIVERS.fields} | {"id": 1, "name": name}
        df = spark.createDataFrame([tuple(row.values())], schemas.DRIVERS)
        csv_files.write_csv(df.select(*schemas.table_columns("drivers")), path, "drivers")
    for multi_line in (True, False):
        (found,) = csv_files.read_csv(spark, path, "drivers", multi_line).collect()
        assert found.name == "Bia"
