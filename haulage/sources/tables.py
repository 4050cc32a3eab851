"""Reading the fleet tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulage import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One fleet table with its declared schema.

    The schema is explicit, so a file with a changed column type fails the
    read instead of flowing on; Spark still prunes unused columns and pushes
    filters into the Parquet scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


class FleetTables:
    """Lazy accessors for the fleet tables stored under one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
