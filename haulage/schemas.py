"""Explicit schemas of the fleet tables, their CSV form and the documents.

Every reader uses these instead of inference, so a malformed input fails or is
quarantined instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

VEHICLES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("plate", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("model_year", T.IntegerType()),
    T.StructField("odometer_km", T.LongType()),
    T.StructField("capacity_kg", T.LongType()),
    T.StructField("rated_consumption", T.DecimalType(5, 2)),
    T.StructField("status", T.StringType()),
])

DRIVERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("salary", T.DecimalType(10, 2)),
])

TRIPS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("departed_at", T.TimestampNTZType()),
    T.StructField("arrives_at", T.TimestampNTZType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("distance_km", T.LongType()),
    T.StructField("fuel_liters", T.DecimalType(8, 2)),
    T.StructField("fuel_cost", T.DecimalType(10, 2)),
    T.StructField("cargo_kg", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

VEHICLE_EVENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("event_kind", T.StringType()),
    T.StructField("occurred_at", T.TimestampNTZType()),
    T.StructField("description", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("resolved", T.BooleanType()),
    T.StructField("odometer_km", T.LongType()),
    T.StructField("assignee", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

TELEMETRY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("measured_at", T.TimestampNTZType()),
    T.StructField("latitude", T.DecimalType(9, 6)),
    T.StructField("longitude", T.DecimalType(9, 6)),
    T.StructField("fuel_level", T.IntegerType()),
    T.StructField("engine_temp", T.IntegerType()),
    T.StructField("speed_kmh", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

CSV_DROPS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

TABLES = {
    "vehicles": VEHICLES,
    "drivers": DRIVERS,
    "trips": TRIPS,
    "vehicle_events": VEHICLE_EVENTS,
    "telemetry": TELEMETRY,
    "csv_drops": CSV_DROPS,
}

# The four tables the source system delivers as CSV, in load order (parents
# first), with the file name and the source's column names in column order.
CSV_FILES = {
    "vehicles": "veiculos.csv",
    "drivers": "motoristas.csv",
    "trips": "viagens.csv",
    "vehicle_events": "eventos.csv",
}

# Source column name -> our column name, per table, in the file's column order.
CSV_COLUMNS = {
    "vehicles": [
        ("id", "id"), ("placa", "plate"), ("modelo", "model"), ("tipo", "vehicle_type"),
        ("ano", "model_year"), ("km_atual", "odometer_km"),
        ("capacidade_carga", "capacity_kg"), ("consumo_medio", "rated_consumption"),
        ("status", "status"),
    ],
    "drivers": [("id", "id"), ("nome", "name"), ("salario", "salary")],
    "trips": [
        ("id", "id"), ("veiculo_id", "vehicle_id"), ("motorista_id", "driver_id"),
        ("data_saida", "departed_at"), ("data_chegada", "arrives_at"), ("origem", "origin"),
        ("destino", "destination"), ("km_percorridos", "distance_km"),
        ("combustivel_litros", "fuel_liters"), ("custo_combustivel", "fuel_cost"),
        ("carga_kg", "cargo_kg"),
    ],
    "vehicle_events": [
        ("id", "id"), ("veiculo_id", "vehicle_id"), ("tipo", "event_kind"),
        ("data_evento", "occurred_at"), ("descricao", "description"),
        ("prioridade", "priority"), ("resolvido", "resolved"),
        ("km_veiculo", "odometer_km"), ("responsavel", "assignee"),
    ],
}


def csv_schema(table: str) -> T.StructType:
    """The typed schema of a delivered CSV file, with our column names."""
    base = {f.name: f for f in TABLES[table].fields}
    return T.StructType([base[ours] for _, ours in CSV_COLUMNS[table]])


def table_columns(table: str) -> list[str]:
    """Columns of a fleet table as delivered in CSV (no arrival bookkeeping)."""
    return [ours for _, ours in CSV_COLUMNS[table]]


STATUS_INFO_TYPE = T.StructType([
    T.StructField("color", T.StringType()),
    T.StructField("icon", T.StringType()),
])

CURRENT_TRIP_TYPE = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("eta", T.TimestampNTZType()),
    T.StructField("cargo", T.StringType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("driver_name", T.StringType()),
])

PRIORITY_INFO_TYPE = T.StructType([
    T.StructField("color", T.StringType()),
    T.StructField("weight", T.IntegerType()),
])

ACTIVE_ALERTS_TYPE = T.StructType([
    T.StructField("total", T.LongType()),
    T.StructField("high", T.LongType()),
    T.StructField("medium", T.LongType()),
    T.StructField("low", T.LongType()),
])

VEHICLE_STATUS_DOC = T.StructType([
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("plate", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("status_info", STATUS_INFO_TYPE),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("location", T.StringType()),
    T.StructField("latitude", T.DecimalType(9, 6)),
    T.StructField("longitude", T.DecimalType(9, 6)),
    T.StructField("odometer_km", T.LongType()),
    T.StructField("next_service_km", T.LongType()),
    T.StructField("fuel_level", T.IntegerType()),
    T.StructField("engine_temp", T.IntegerType()),
    T.StructField("current_trip", CURRENT_TRIP_TYPE),
])

ALERT_DOC = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("plate", T.StringType()),
    T.StructField("event_kind", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("open_for", T.StringType()),
    T.StructField("open_seconds", T.LongType()),
    T.StructField("assignee", T.StringType()),
    T.StructField("notes", T.ArrayType(T.StringType())),
    T.StructField("priority_info", PRIORITY_INFO_TYPE),
])

DASHBOARD_DOC = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("fleet_total", T.LongType()),
    T.StructField("drivers_total", T.LongType()),
    T.StructField("available", T.LongType()),
    T.StructField("on_trip", T.LongType()),
    T.StructField("in_maintenance", T.LongType()),
    T.StructField("trips_today", T.LongType()),
    T.StructField("km_today", T.LongType()),
    T.StructField("active_alerts", ACTIVE_ALERTS_TYPE),
    T.StructField("fleet_efficiency", T.DoubleType()),
])
