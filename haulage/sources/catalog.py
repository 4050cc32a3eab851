"""Catalog tables and the warehouse views published over them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace (database) if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")


def replace_table(
    df: DataFrame,
    namespace: str,
    name: str,
    path: str,
    bucket_by: str | None = None,
    buckets: int = 16,
) -> int:
    """Drop and recreate ``namespace.name`` over a new folder ``path``, then fill it.

    The table is external: dropping the old definition never deletes data,
    and the new rows live in a folder this call creates. With ``bucket_by``
    the rows are hash-bucketed (and sorted) on that column, so that joins and
    aggregations on it between tables with the same bucket count need no
    shuffle. Returns rows written.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
    writer = df.write.format("parquet").option("path", path)
    if bucket_by:
        writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    writer.saveAsTable(f"`{namespace}`.`{name}`")
    return spark.table(f"`{namespace}`.`{name}`").count()


def publish_views(
    spark: SparkSession, views: dict[str, Callable[[], DataFrame]]
) -> list[str]:
    """Create or replace named views so that SQL can query them."""
    for name, build in views.items():
        build().createOrReplaceTempView(name)
    return list(views)
