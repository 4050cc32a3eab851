"""Ingesting delivered CSV files and merging them into the fleet tables.

Store layout under ``store_dir``::

    batches/<batch>/parsed/        every classified line (fields kept as text)
    batches/<batch>/quarantine/    rejected lines with file, line and reason
    batches/<batch>/typed/<table>/ accepted lines as typed rows
    batches/<batch>/lines/         per-line outcome; written last, it commits the batch
    tables/<version>/<table>/      merged tables, one new version per apply,
                                   made current by a marker under tables/_published

A file whose lines appear in a committed batch is never parsed again, so a
re-run after a stop resumes with the files not yet committed. A batch that
stopped half way has no ``lines`` folder and is simply redone under a new name.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from haulage import schemas
from haulage.operators import csv_drops
from haulage.sources import versions

PARSED_SCHEMA = (
    "file_path string, line_no bigint, line string, arrived_at timestamp_ntz, "
    "table_name string, record_id bigint, accepted boolean, reason string, "
    "fields array<string>, header array<string>"
)
LINES_SCHEMA = (
    "file_path string, line_no bigint, table_name string, record_id bigint, accepted boolean"
)


def committed_batches(spark: SparkSession, store_dir: str) -> list[str]:
    """Batch folders whose ``lines`` table was completely written."""
    markers = versions.glob(spark, f"{store_dir}/batches/*/lines/_SUCCESS")
    return [m.rsplit("/lines/_SUCCESS", 1)[0] for m in markers]


def _read_batches(spark: SparkSession, store_dir: str, part: str, schema: str) -> DataFrame:
    paths = [f"{b}/{part}" for b in committed_batches(spark, store_dir)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def committed_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per-line outcomes of every committed batch."""
    return _read_batches(spark, store_dir, "lines", LINES_SCHEMA)


def committed_parsed(spark: SparkSession, store_dir: str) -> DataFrame:
    """Classified lines of every committed batch (interrupted ones left out)."""
    return _read_batches(spark, store_dir, "parsed", PARSED_SCHEMA)


def batch_parsed(spark: SparkSession, batch_dirs: list[str]) -> DataFrame:
    """Classified lines of the given committed batch folders."""
    if not batch_dirs:
        return spark.createDataFrame([], PARSED_SCHEMA)
    return spark.read.schema(PARSED_SCHEMA).parquet(*[f"{b}/parsed" for b in batch_dirs])


def ingest_batch(spark: SparkSession, drops: DataFrame, store_dir: str) -> bool:
    """Parse the files of ``drops`` not yet committed into one new batch.

    Returns whether anything was written. Every attempt writes into a folder
    of its own, so an interrupted attempt never mixes with a later one.
    """
    batch_dir = f"{store_dir}/batches/{versions.new_version('').lstrip('/')}"
    done = committed_lines(spark, store_dir).select("file_path").distinct()
    new = drops.join(done, "file_path", "left_anti")
    if new.isEmpty():
        return False
    # Writing the parsed lines once cuts the lineage: every later output
    # reads this table, and a lost executor does not re-parse the delivery.
    csv_drops.parse_lines(new).write.parquet(f"{batch_dir}/parsed")
    parsed = spark.read.schema(PARSED_SCHEMA).parquet(f"{batch_dir}/parsed")
    csv_drops.rejected_lines(parsed).write.parquet(f"{batch_dir}/quarantine")
    for table in schemas.CSV_FILES:
        csv_drops.typed_rows(parsed, table).write.parquet(f"{batch_dir}/typed/{table}")
    csv_drops.line_results(parsed).write.parquet(f"{batch_dir}/lines")
    return True


def quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rejected lines of all committed batches."""
    return csv_drops.rejected_lines(committed_parsed(spark, store_dir))


def apply_batches(
    spark: SparkSession, store_dir: str, base: dict[str, DataFrame], write: bool = True
) -> DataFrame:
    """Merge all committed accepted lines into ``base`` as whole-row upserts.

    ``base`` maps the four table names to their current rows (trips and events
    at their current version). Writes a new version of each merged table
    (unless ``write`` is false) and returns one row per (table, id) with an
    accepted line: action, and the winning file and line.
    """
    parsed = committed_parsed(spark, store_dir)
    winners = csv_drops.winning_lines(parsed)
    actions = csv_drops.upsert_actions(winners, base)
    if write:
        version = versions.new_version(f"{store_dir}/tables")
        for table, df in base.items():
            csv_drops.merged_table(df, parsed, winners, table).write.parquet(f"{version}/{table}")
        versions.publish(spark, f"{store_dir}/tables", version)
    return actions.select(
        "table_name", "record_id", "action", "file_path", "line_no"
    )


def latest_tables(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    """The newest merged version of each table."""
    version = versions.current(spark, f"{store_dir}/tables")
    return {
        table: spark.read.schema(schemas.TABLES[table]).parquet(f"{version}/{table}")
        for table in schemas.CSV_FILES
    }


__all__ = [
    "apply_batches",
    "committed_lines",
    "committed_parsed",
    "ingest_batch",
    "latest_tables",
    "quarantine",
]
