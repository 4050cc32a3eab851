"""The versioned vehicle dimension, on hand-made rows and against the merged deliveries."""

import datetime as dt
import os

import pytest

from haulage import config, jobs, schemas
from haulage.operators import csv_drops
from haulage.plans import history, ingest
from haulage.sources.tables import FleetTables

LINES = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schemas.VEHICLES)}, file_path string, line_no bigint, arrived_at timestamp_ntz"


def lines(spark, *rows):
    """Made-up deliveries: id, plate, day of arrival, line number and file."""
    names = schemas.VEHICLES.fieldNames()
    values = [
        (*[{"id": i, "plate": plate}.get(c) for c in names], file, line, dt.datetime(2024, 1, day)) for i, plate, day, line, file in rows
    ]
    return spark.createDataFrame(values, LINES)


def found(spark, root):
    rows = history.history(spark, root).collect()
    return sorted((r.vehicle_id, r.version, r.plate, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day) for r in rows)


def test_deliveries_open_and_close_versions(spark):
    root = config.new_run_dir(spark, "test-history")
    names = schemas.VEHICLES.fieldNames()
    vehicles = spark.createDataFrame([tuple({"id": i, "plate": p}.get(c) for c in names) for i, p in ((1, "A"), (2, None), (3, "C"))], schemas.VEHICLES)
    history.start_history(spark, root, vehicles)
    first = lines(spark, (1, "A", 2, 1, "f"), (1, "B", 3, 1, "f"), (1, "X", 4, 1, "f"), (1, "A", 4, 2, "e"), (2, None, 5, 1, "f"), (7, "N", 5, 1, "f"), (7, "N", 6, 1, "f"))
    history.add_deliveries(spark, root, first)
    after_first = [(1, 1, "A", None, 3), (1, 2, "B", 3, 4), (1, 3, "A", 4, None), (2, 1, None, None, None), (3, 1, "C", None, None), (7, 1, "N", 5, None)]
    assert found(spark, root) == after_first
    history.add_deliveries(spark, root, first)  # a repeated delivery adds nothing
    assert found(spark, root) == after_first
    history.add_deliveries(spark, root, lines(spark, (1, "D", 9, 1, "g"), (2, "P", 9, 1, "f"), (2, "Q", 9, 1, "g")))
    assert found(spark, root) == [
        (1, 1, "A", None, 3), (1, 2, "B", 3, 4), (1, 3, "A", 4, 9), (1, 4, "D", 9, None),
        (2, 1, None, None, 9), (2, 2, "Q", 9, None), (3, 1, "C", None, None), (7, 1, "N", 5, None),
    ]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_current_versions_equal_the_merged_vehicles(spark, dataset):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    t = FleetTables(spark, tables_dir)
    versions = jobs.vehicle_history(spark, tables_dir)
    parsed = csv_drops.parse_lines(t.csv_drops)
    merged = csv_drops.merged_table(t.vehicles, parsed, csv_drops.winning_lines(parsed), "vehicles")
    current = versions.where("valid_to is null").withColumnRenamed("vehicle_id", "id").select(*merged.columns)
    assert sorted(map(str, current.collect())) == sorted(map(str, merged.collect()))
    assert versions.count() > merged.count()
    gaps = versions.groupBy("vehicle_id").agg({"version": "max", "*": "count"}).where("`max(version)` <> `count(1)`")
    assert gaps.isEmpty()
