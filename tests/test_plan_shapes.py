"""Physical plans: no Python UDFs, no cross products, no single task over raw rows."""

import os

import pytest

from haulage import jobs
from haulage.operators import quality

LAZY_REPORTS = [
    "monthly_summary", "monthly_summary_approx", "vehicle_analysis", "driver_performance",
    "driver_performance_by_id", "monthly_cost_trend", "efficiency_ranking", "annual_summary",
    "top_drivers_by_km", "current_month_cost", "maintenance_due",
    "maintenance_due_with_unserviced", "trips_in_progress", "consumption_by_type",
    "top_salaries", "vehicle_trip_history", "last_location", "current_trip",
    "current_trip_by_departure", "latest_telemetry", "vehicle_status", "open_alerts",
    "today_activity", "daily_activity", "late_trip_rows", "dashboard_metrics",
    "fleet_overview", "vehicles_on_trip", "on_trip_drivers", "unassigned_high_alerts",
    "dashboard_lookup", "status_share", "alerts_by_priority", "location_table", "map_points",
    "vehicle_360", "check_constraints", "find_orphans", "table_counts", "telemetry_readings",
    "consumption_vs_rated", "driver_trip_history", "vehicle_360_for_plate",
]


@pytest.fixture(scope="module")
def static_plans(spark):
    # Inspect the whole static plan rather than the adaptive wrapper.
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_plan_shape(spark, static_plans, name):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    plan = getattr(jobs, name)(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    lines = plan.split("\n")
    for bad in ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            # Only one row per partition may meet in a single task: a partial
            # global aggregate, or the per-range summaries of global ordering.
            assert "HashAggregate(keys=[]" in child or "_ordering_part" in child, (
                f"{name}: single-partition exchange over {child.strip()[:120]}"
            )


def _plan(spark, name):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return getattr(jobs, name)(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()


def test_monthly_summary_needs_no_sorted_aggregation(spark, static_plans):
    assert "SortAggregate" not in _plan(spark, "monthly_summary")


@pytest.mark.parametrize("name", ["alerts_by_priority", "dashboard_metrics", "fleet_overview"])
def test_alert_counts_read_no_texts(spark, static_plans, name):
    assert "description" not in _plan(spark, name)


def test_status_share_reads_only_vehicles(spark, static_plans):
    plan = _plan(spark, "status_share")
    assert plan.count("FileScan") == 1 and "status" in plan


@pytest.mark.parametrize("name, column", [
    ("today_activity", "departed_at"), ("consumption_by_type", "departed_at"),
    ("trips_in_progress", "arrives_at"),
])
def test_time_filters_reach_the_trip_scan(spark, static_plans, name, column):
    assert f"PushedFilters: [IsNotNull({column}), GreaterThan" in _plan(spark, name)


def test_repeated_keys_are_counted_in_all_partitions(spark):
    # Ids compress to next to nothing, so adaptive execution would count them all in one task.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = spark.range(50_000).union(spark.range(7))
    found = quality.check_constraints({"trips": ids.selectExpr("id", "'A' as origin", "'B' as destination")})
    assert {(r.record_key, r.occurrences) for r in found.collect()} == {(str(i), 2) for i in range(7)}
    tasks = quality.check_constraints({"telemetry": ids}).rdd.getNumPartitions()
    assert tasks == partitions > 1
