"""Load checks: declared constraints, orphan foreign keys and row counts.

Parquet tables enforce no keys, NOT NULL or lengths, so these jobs do the
checking that the source's relational DDL did. Row-level rules run in one
pass per table (a violation array exploded into rows); key rules are grouped
counts with map-side combining.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulage.operators import feeds

# Declared column rules per table: not-null columns and maximum text lengths.
NOT_NULL = {
    "vehicles": ["plate"],
    "drivers": ["name"],
}
MAX_LENGTH = {
    "vehicles": {"plate": 10, "model": 100, "vehicle_type": 50, "status": 20},
    "drivers": {"name": 255},
    "trips": {"origin": 100, "destination": 100},
    "vehicle_events": {"event_kind": 100, "priority": 20},
}
UNIQUE = {"vehicles": ["plate"]}

# Foreign keys: (child table, column, parent table).
FOREIGN_KEYS = [
    ("trips", "vehicle_id", "vehicles"),
    ("trips", "driver_id", "drivers"),
    ("vehicle_events", "vehicle_id", "vehicles"),
]

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "record_key", "occurrences"]


def _violation(rule: str, column: str, cond: Column) -> Column:
    return F.when(
        cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))
    )


def _row_rules(name: str, df: DataFrame) -> DataFrame | None:
    checks = []
    for col in NOT_NULL.get(name, []):
        checks.append(_violation("not_null", col, F.col(col).isNull()))
    for col, limit in MAX_LENGTH.get(name, {}).items():
        # Spark's length counts Unicode code points; spaces count.
        checks.append(_violation("max_length", col, F.length(F.col(col)) > limit))
    if not checks:
        return None
    found = df.select(
        F.col("id").cast(T.StringType()).alias("record_key"),
        F.filter(F.array(*checks), lambda v: v.isNotNull()).alias("_v"),
    ).where(F.size("_v") > 0)
    return found.select(
        F.lit(name).alias("table_name"),
        F.explode("_v").alias("_r"),
        "record_key",
    ).select(
        "table_name",
        F.col("_r.rule").alias("rule"),
        F.col("_r.column_name").alias("column_name"),
        "record_key",
        F.lit(1).cast(T.LongType()).alias("occurrences"),
    )


def _repeated(name: str, df: DataFrame, rule: str, column: str) -> DataFrame:
    return (
        feeds.spread(df.where(F.col(column).isNotNull()).select(column), column)
        .groupBy(F.col(column).alias("_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(name).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            F.col("_value").cast(T.StringType()).alias("record_key"),
            "occurrences",
        )
    )


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of primary keys, uniqueness, NOT NULL and length rules.

    ``tables`` maps table names to DataFrames (trips and events already
    reduced to current versions). Key rules give one row per repeated value
    with its count; row rules give one row per offending row keyed by id.
    """
    parts = []
    for name, df in tables.items():
        parts.append(_repeated(name, df, "primary_key", "id"))
        for col in UNIQUE.get(name, []):
            parts.append(_repeated(name, df, "unique", col))
        rows = _row_rules(name, df)
        if rows is not None:
            parts.append(rows)
    return reduce(DataFrame.unionByName, parts).select(*VIOLATION_COLUMNS)


def find_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent id (anti joins)."""
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        parent_ids = tables[parent].select(F.col("id").alias("_pid"))
        missing = tables[child].where(F.col(column).isNotNull()).join(
            parent_ids, F.col(column) == F.col("_pid"), "left_anti"
        )
        parts.append(
            missing.select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col("id").alias("record_id"),
                F.col(column).alias("missing_id"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def table_counts(tables: dict[str, DataFrame], key_columns: dict[str, str] | None = None) -> DataFrame:
    """Rows as stored and distinct keys per table (first column unless given)."""
    key_columns = key_columns or {}
    parts = []
    for name, df in tables.items():
        key = key_columns.get(name, df.columns[0])
        parts.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.col(key)).alias("distinct_ids"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
