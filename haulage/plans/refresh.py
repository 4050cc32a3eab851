"""Scheduled refreshes: the dashboard data and the nightly chain."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from haulage.operators import documents, feeds, snapshots
from haulage.sources import versions


def fleet_dashboard_refresh(
    spark: SparkSession,
    vehicles: DataFrame,
    drivers: DataFrame,
    trips: DataFrame,
    events: DataFrame,
    telemetry: DataFrame | None,
    root: str,
    as_of: _dt.datetime,
) -> DataFrame:
    """Rebuild everything behind the dashboard: shares, alert counts, table, map.

    ``trips`` are current versions and ``events`` folded events. The status
    documents are written once and the location table and map are derived from
    that written copy, so the expensive part runs once. All four datasets go
    into one new version that is published at the end. Returns dataset, rows.
    """
    version = versions.new_version(root)
    status = snapshots.vehicle_status(vehicles, trips, drivers, as_of, telemetry)
    snapshots.status_documents(status).write.parquet(f"{version}/status_documents")
    docs = spark.read.parquet(f"{version}/status_documents")
    alerts = snapshots.open_alerts(events, vehicles, as_of)
    alerts.write.parquet(f"{version}/open_alerts")
    alerts = spark.read.parquet(f"{version}/open_alerts")
    metrics = snapshots.dashboard_metrics(vehicles, drivers, trips, alerts, as_of)
    locations = documents.location_table(docs)
    locations.write.parquet(f"{version}/location_table")
    locations = spark.read.parquet(f"{version}/location_table")
    outputs = {
        "status_share": documents.status_share(metrics),
        "alerts_by_priority": documents.alerts_by_priority(alerts),
        "map_points": documents.map_points(locations),
    }
    for name, df in outputs.items():
        df.write.parquet(f"{version}/{name}")
    versions.publish(spark, root, version)
    rows = [
        (name, spark.read.parquet(f"{version}/{name}").count())
        for name in ("status_share", "alerts_by_priority", "location_table", "map_points")
    ]
    return spark.createDataFrame(rows, "dataset string, rows bigint")


def nightly_refresh(
    spark: SparkSession,
    deliveries: DataFrame,
    vehicles: DataFrame,
    drivers: DataFrame,
    trips: DataFrame,
    events: DataFrame,
    telemetry: DataFrame | None,
    root: str,
    as_of: _dt.datetime,
) -> DataFrame:
    """One night's chain: ingest deliveries, merge, validated load, both tiers.

    1. parse the delivered CSV files (quarantining bad lines),
    2. merge accepted lines into the tables as whole-row upserts,
    3. check and publish the merged tables as one snapshot,
    4. rebuild the warehouse tables and views and
    5. rebuild the document collections, both from the merged tables.

    The tiers are rebuilt from the merged tables even when the snapshot is
    rejected, so reports stay current while the violations are fixed; the
    published snapshot stays the last clean one. Returns step, item, rows.
    """
    from haulage.plans import ingest, load, tiers

    store = f"{root}/deliveries"
    ingest.ingest_batch(spark, deliveries, store)
    base = {
        "vehicles": vehicles,
        "drivers": drivers,
        "trips": feeds.current_trips(trips),
        # A resolution closes an event for good, so it must outlive the older versions.
        "vehicle_events": feeds.current_events(events).select(*events.columns),
    }
    actions = ingest.apply_batches(spark, store, base)
    merged = ingest.latest_tables(spark, store)
    loaded = load.load_fleet_snapshot(spark, dict(merged), f"{root}/snapshots")
    warehouse = tiers.build_warehouse_tier(spark, merged, f"{root}/warehouse")
    docs = tiers.build_document_tier(
        spark,
        merged["vehicles"],
        merged["drivers"],
        merged["trips"],
        feeds.current_events(merged["vehicle_events"]),
        telemetry,
        f"{root}/documents",
        as_of,
    )
    lines = ingest.committed_lines(spark, store)
    steps = [
        lines.groupBy("accepted").count().selectExpr(
            "'ingest' AS step", "CASE WHEN accepted THEN 'accepted' ELSE 'rejected' END AS item",
            "count AS rows"),
        actions.groupBy("action").count().selectExpr("'merge' AS step", "action AS item",
                                                     "count AS rows"),
        loaded.selectExpr("'load' AS step",
                          "table_name || CASE WHEN published THEN ' published' ELSE ' rejected' END AS item",
                          "rows_in AS rows"),
        warehouse.selectExpr("'warehouse' AS step", "table_name AS item", "rows"),
        docs.selectExpr("'documents' AS step", "collection AS item", "documents AS rows"),
    ]
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out
