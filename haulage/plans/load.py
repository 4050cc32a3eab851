"""Validated full-refresh load of the four fleet tables into one snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage import schemas
from haulage.operators import quality
from haulage.sources import versions

LOAD_ORDER = ("vehicles", "drivers", "trips", "vehicle_events")


def violation_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per table: constraint rows plus orphan rows of that child table."""
    checks = quality.check_constraints(tables).select("table_name")
    orphans = quality.find_orphans(tables).select("table_name")
    return reduce(DataFrame.unionByName, [checks, orphans]).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("violations")
    )


def load_fleet_snapshot(
    spark: SparkSession, tables: dict[str, DataFrame], snapshot_root: str
) -> DataFrame:
    """Check the four tables and publish them together only when all are clean.

    ``tables`` holds the rows to load (trips and events already reduced to
    their current version). All four are written into one new snapshot
    folder; the snapshot is published (made current for readers) only when
    no table has a violation. A rejected load leaves the previous snapshot
    current and readable. Rows are counted before and after the write, and a
    difference fails the load.

    Returns one row per table: table_name, rows_in, violations, published.
    """
    version = versions.new_version(snapshot_root)
    rows_in = {}
    for name in LOAD_ORDER:
        tables[name].write.parquet(f"{version}/{name}")
    written = {
        name: spark.read.schema(tables[name].schema).parquet(f"{version}/{name}")
        for name in LOAD_ORDER
    }
    counts = reduce(
        DataFrame.unionByName,
        [tables[n].agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows_in"))
         for n in LOAD_ORDER],
    )
    after = reduce(
        DataFrame.unionByName,
        [written[n].agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows_out"))
         for n in LOAD_ORDER],
    )
    # The checks run on the written snapshot, so they see exactly what would
    # be published, and the source is not read again.
    report = (
        counts.join(after, "table_name")
        .join(violation_counts(written), "table_name", "left")
        .select(
            "table_name", "rows_in", "rows_out",
            F.coalesce(F.col("violations"), F.lit(0)).alias("violations"),
        )
    ).collect()
    for row in report:
        rows_in[row["table_name"]] = row
        if row["rows_in"] != row["rows_out"]:
            raise RuntimeError(f"{row['table_name']}: wrote {row['rows_out']} of {row['rows_in']} rows")
    clean = all(r["violations"] == 0 for r in report)
    if clean:
        versions.publish(spark, snapshot_root, version)
    result = [(n, rows_in[n]["rows_in"], rows_in[n]["violations"], clean) for n in LOAD_ORDER]
    return spark.createDataFrame(
        result, "table_name string, rows_in bigint, violations bigint, published boolean"
    )


def read_snapshot(spark: SparkSession, snapshot_root: str) -> dict[str, DataFrame] | None:
    """The four tables of the current published snapshot, or None."""
    version = versions.current(spark, snapshot_root)
    if version is None:
        return None
    return {
        name: spark.read.schema(schemas.TABLES[name]).parquet(f"{version}/{name}")
        for name in LOAD_ORDER
    }


def load_fleet(spark: SparkSession, csv_dir: str, snapshot_root: str) -> DataFrame:
    """Full refresh from the source's CSV files, published together or not at all.

    Reads ``veiculos.csv``, ``motoristas.csv``, ``viagens.csv`` and
    ``eventos.csv`` under ``csv_dir`` with their explicit schemas (a malformed
    row fails the load before anything is written), checks them, writes them
    into one new snapshot and publishes it only when clean.
    """
    from haulage.sources import csv_files

    tables = {
        name: csv_files.read_csv(spark, f"{csv_dir.rstrip('/')}/{schemas.CSV_FILES[name]}", name)
        for name in LOAD_ORDER
    }
    return load_fleet_snapshot(spark, tables, snapshot_root)
