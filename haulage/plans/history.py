"""A versioned vehicle dimension: which data of a vehicle were valid when.

Layout under ``root``::

    <version>/closed/    versions that a delivery has ended; written once, never changed
    <version>/current/   the current version of every vehicle
    _published/          one marker per version folder, written last

The history is the closed versions of all published folders and the current
ones of the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage import schemas
from haulage.sources import versions

COLUMNS = [c for c in schemas.VEHICLES.fieldNames() if c != "id"]
_SCHEMA = ", ".join([
    "vehicle_id bigint", "version int",
    *(f"{f.name} {f.dataType.simpleString()}" for f in schemas.VEHICLES if f.name != "id"),
    "valid_from timestamp_ntz", "valid_to timestamp_ntz",
])


def _publish(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Write closed and current versions, split by ``valid_to``, and make them count."""
    folder = versions.new_version(root)
    rows.write.partitionBy("closed").parquet(f"{folder}/rows")
    written = spark.read.schema(f"{_SCHEMA}, closed boolean").parquet(f"{folder}/rows")
    written.where("closed").drop("closed").write.parquet(f"{folder}/closed")
    written.where("not closed").drop("closed").write.parquet(f"{folder}/current")
    versions.publish(spark, root, folder)


def start_history(spark: SparkSession, root: str, vehicles: DataFrame) -> None:
    """Begin a history: each vehicle's stored row is its first version, valid from the outset."""
    never = F.lit(None).cast("timestamp_ntz")
    _publish(spark, root, vehicles.select(
        F.col("id").alias("vehicle_id"), F.lit(1).alias("version"), *COLUMNS, never.alias("valid_from"), never.alias("valid_to"),
        F.lit(False).alias("closed"),
    ))


def add_deliveries(spark: SparkSession, root: str, lines: DataFrame) -> None:
    """Add delivered vehicle rows (typed, with file_path, line_no and arrived_at) to a history.

    A row opens a version from its arrival on if any column differs from the
    version before. Of one vehicle's rows that arrive together, the one with
    the highest line number and then the last file counts. Rows that arrived no
    later than a vehicle's current version are known already, so adding the
    same deliveries again changes nothing. Closed versions are not rewritten.
    """
    delivered = lines.groupBy(F.col("id").alias("vehicle_id"), F.col("arrived_at").alias("valid_from")).agg(
        F.max_by(F.struct(*COLUMNS), F.struct("line_no", "file_path")).alias("data")
    )
    current = current_versions(spark, root)
    known = current.select("vehicle_id", "valid_from", F.struct(*COLUMNS).alias("data"), "version")
    last = known.select("vehicle_id", F.coalesce("valid_from", F.lit("0001-01-01").cast("timestamp_ntz")).alias("_last"))
    new = delivered.join(last, "vehicle_id", "left").where("_last is null or valid_from > _last").drop("_last")
    by_time = Window.partitionBy("vehicle_id").orderBy(F.col("version").asc_nulls_last(), "valid_from")
    opened = (
        known.join(new.select("vehicle_id").distinct(), "vehicle_id", "left_semi")
        .unionByName(new, allowMissingColumns=True)
        .withColumn("_same", F.lag("data").over(by_time).eqNullSafe(F.col("data")) & F.col("version").isNull())
        .where("not _same")
        .withColumns({
            "version": (F.coalesce(F.first("version").over(by_time), F.lit(1)) + F.row_number().over(by_time) - 1).cast("int"),
            "valid_to": F.lead("valid_from").over(by_time),
        })
        .select("vehicle_id", "version", "data.*", "valid_from", "valid_to", F.col("valid_to").isNotNull().alias("closed"))
    )
    untouched = current.join(new.select("vehicle_id").distinct(), "vehicle_id", "left_anti")
    _publish(spark, root, opened.unionByName(untouched.withColumn("closed", F.lit(False))))


def _folders(spark: SparkSession, root: str) -> list[str]:
    done = versions.glob(spark, f"{root}/_published/*/_SUCCESS")
    return [f"{root}/{marker.split('/')[-2]}" for marker in done]


def current_versions(spark: SparkSession, root: str) -> DataFrame:
    """The version of every vehicle that is valid now."""
    return spark.read.schema(_SCHEMA).parquet(f"{_folders(spark, root)[-1]}/current")


def history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of all vehicles."""
    closed = spark.read.schema(_SCHEMA).parquet(*[f"{folder}/closed" for folder in _folders(spark, root)])
    return closed.unionByName(current_versions(spark, root))
