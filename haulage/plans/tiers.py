"""Rebuilding the warehouse tier (tables and views) and the document tier."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulage import schemas
from haulage.operators import snapshots, warehouse
from haulage.sources import catalog, documents, versions

WAREHOUSE_TABLES = ("vehicles", "drivers", "trips")
# Trips and vehicles share a bucketing on the vehicle id, so the per-vehicle
# view aggregates and joins them without shuffling either table.
BUCKETING = {"vehicles": "id", "trips": "vehicle_id"}


# View name -> the tables it reads and the report that it shows.
WAREHOUSE_VIEWS = {
    "monthly_summary": (("trips",), warehouse.monthly_summary),
    "vehicle_analysis": (("vehicles", "trips"), warehouse.vehicle_analysis),
    "driver_performance": (("drivers", "trips"), warehouse.driver_performance),
}


def build_warehouse_tier(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    namespace: str = "fleet_dw",
    buckets: int = 16,
) -> DataFrame:
    """Replace the warehouse tables and publish the three analytical views.

    Loads vehicles, drivers and trips (current versions); events are not
    loaded. Each table is dropped and recreated over a new folder under
    ``root`` (trips and vehicles bucketed on the vehicle id); then ``monthly_summary``, ``vehicle_analysis`` and
    ``driver_performance`` are published as views over the loaded tables.
    ``root`` lists them, so that :func:`open_warehouse_tier` finds tables and
    views again in any later session. Returns table_name and rows written.
    """
    catalog.ensure_namespace(spark, namespace, f"{root}/{namespace}.db")
    version = versions.new_version(f"{root}/tables")
    written = []
    for name in WAREHOUSE_TABLES:
        rows = catalog.replace_table(
            tables[name], namespace, name, f"{version}/{name}", BUCKETING.get(name), buckets
        )
        written.append((name, rows))
    stored = {name: spark.table(f"`{namespace}`.`{name}`") for name in WAREHOUSE_TABLES}
    _publish_views(spark, stored, list(WAREHOUSE_VIEWS))
    spark.createDataFrame([(name,) for name in WAREHOUSE_VIEWS], "view string").write.json(f"{version}/views")
    versions.publish(spark, f"{root}/tables", version)
    return spark.createDataFrame(written, "table_name string, rows bigint")


def _publish_views(spark: SparkSession, tables: dict[str, DataFrame], names: list[str]) -> None:
    def view(name: str):
        reads, report = WAREHOUSE_VIEWS[name]
        return lambda: report(*[tables[t] for t in reads])

    catalog.publish_views(spark, {name: view(name) for name in names if set(WAREHOUSE_VIEWS[name][0]) <= set(tables)})


def open_warehouse_tier(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Publish the views kept under ``root`` in this session, and return the tables.

    Needs no catalog entry of the session that built them. A table whose folder
    is gone is left out, and so are the views that read it.
    """
    version = versions.current(spark, f"{root}/tables")
    if version is None:
        return {}
    tables = {
        name: spark.read.schema(schemas.TABLES[name]).parquet(f"{version}/{name}")
        for name in WAREHOUSE_TABLES
        if versions.exists(spark, f"{version}/{name}")
    }
    if versions.exists(spark, f"{version}/views"):
        _publish_views(spark, tables, [r.view for r in spark.read.schema("view string").json(f"{version}/views").collect()])
    return tables


def build_document_tier(
    spark: SparkSession,
    vehicles: DataFrame,
    drivers: DataFrame,
    trips: DataFrame,
    events: DataFrame,
    telemetry: DataFrame | None,
    root: str,
    as_of: _dt.datetime,
) -> DataFrame:
    """Rebuild the status, alert and dashboard collections under ``root``.

    ``trips`` are current versions and ``events`` folded events. Each
    collection is replaced wholly (previous documents vanish for readers):
    status documents keyed by plate (vehicles without a plate are listed in
    ``left_out_vehicles``), alerts keyed by event id, and the dashboard
    document under its key. Returns collection and document count.
    """
    status = snapshots.vehicle_status(vehicles, trips, drivers, as_of, telemetry)
    docs = snapshots.status_documents(status)
    alerts = snapshots.open_alerts(events, vehicles, as_of)
    metrics = snapshots.dashboard_metrics(vehicles, drivers, trips, alerts, as_of)

    status.where(F.col("plate").isNull()).select("vehicle_id").write.parquet(
        versions.new_version(f"{root}/left_out_vehicles")
    )
    counts = []
    for name, df, key in (
        ("vehicle_status", docs, "plate"),
        ("alerts", alerts, "event_id"),
        ("dashboard", metrics, "doc_id"),
    ):
        documents.replace_collection(df, f"{root}/{name}", key)
        counts.append((name, collection(spark, root, name).count()))
    return spark.createDataFrame(counts, "collection string, documents bigint")


COLLECTION_SCHEMAS = {
    "vehicle_status": schemas.VEHICLE_STATUS_DOC,
    "alerts": schemas.ALERT_DOC,
    "dashboard": schemas.DASHBOARD_DOC,
}


def collection(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current documents of one collection of the document tier."""
    return documents.read_collection(spark, f"{root}/{name}", COLLECTION_SCHEMAS[name])


def refresh_changed_documents(
    spark: SparkSession, docs: DataFrame, root: str, key: str, schema: T.StructType, ignored: tuple[str, ...] = ("updated_at",)
) -> DataFrame:
    """Bring the collection at ``root`` up to ``docs``, writing only documents that differ.

    Returns ``key``, ``change`` (added, removed or changed) and the sorted
    ``changed_fields``. Nulls are equal to each other, nested fields are
    compared whole, and ``ignored`` fields never count as a difference.
    """
    names = schema.names
    compared = sorted(c for c in names if c != key and c not in ignored)
    before = documents.read_collection(spark, root, schema).select(key, F.struct(*names).alias("_before"))
    after = docs.select(key, F.struct(*names).alias("_after"))
    differs = [F.when(~F.col(f"_before.{c}").eqNullSafe(F.col(f"_after.{c}")), F.lit(c)) for c in compared]
    change = (
        F.when(F.col("_before").isNull(), "added").when(F.col("_after").isNull(), "removed").when(F.size("changed_fields") > 0, "changed")
    )
    both = F.col("_before").isNotNull() & F.col("_after").isNotNull()
    folder = versions.new_version(f"{root}/differences")
    before.join(after, key, "full_outer").withColumn(
        "changed_fields", F.when(both, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    ).withColumn("change", change).where("change is not null").drop("_before").write.parquet(folder)
    found = spark.read.parquet(folder)
    if not found.isEmpty():
        documents.change_documents(
            found.where("change <> 'removed'").select("_after.*"), found.where("change = 'removed'"), root, key
        )
    return found.select(key, "change", "changed_fields")


__all__ = [
    "build_document_tier", "build_warehouse_tier", "collection", "open_warehouse_tier", "refresh_changed_documents"
]

