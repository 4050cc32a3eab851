"""Pick up delivered CSV files as they arrive, parse, quarantine and merge them.

The stream carries delivered lines, each file arriving whole in one
micro-batch. Every micro-batch runs the same restartable ingest as the batch
job (files already committed are skipped, so a file seen again after a
restart is not applied twice) and then merges incrementally:

* ``winners``: one row per (table, id) with its winning line (latest
  arrival, then highest line number), merged with the new batch's winners by
  ``max`` of the (arrived_at, line_no, file_path) struct;
* ``tables``: the merged fleet tables, where only the ids whose winner
  changed are replaced by their new line's values.

The state records the last ingest batch it has merged (ingest batch folders
sort by creation time and there is one writer), so a stop between the
ingest and the merge is caught up by the next micro-batch instead of lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulage import schemas
from haulage.operators import csv_drops
from haulage.plans import ingest
from haulage.streaming import common

WINNERS_SCHEMA = (
    "table_name string, record_id bigint, file_path string, line_no bigint, arrived_at timestamp_ntz"
)


def _merge(batch: DataFrame, store_dir: str, base: dict[str, DataFrame], batch_id: int) -> None:
    spark = batch.sparkSession
    state = f"{store_dir}/stream_state"
    name = common.new_batch(batch, state, batch_id)
    if name is None:
        return
    prev = common.latest(spark, state)
    last = prev["merged"] if prev else ""
    todo = [b for b in ingest.committed_batches(spark, store_dir)
            if b.rsplit("/", 1)[-1] > last]
    if not todo:
        return
    parsed = ingest.batch_parsed(spark, todo)
    fresh = csv_drops.winning_lines(parsed)
    before = (spark.read.schema(WINNERS_SCHEMA).parquet(prev["winners"]) if prev
              else spark.createDataFrame([], WINNERS_SCHEMA))
    keys = ["table_name", "record_id"]
    touched = before.join(fresh.select(*keys), keys, "left_semi")
    winners = before.join(fresh.select(*keys), keys, "left_anti").unionByName(
        csv_drops.winning_lines_of(touched.unionByName(fresh))
    )
    winners_folder = f"{state}/winners/{name}"
    winners.write.parquet(winners_folder)
    winners = spark.read.schema(WINNERS_SCHEMA).parquet(winners_folder)
    # Ids whose winner is now one of the new lines.
    changed = winners.join(fresh, keys + ["file_path", "line_no"], "left_semi")

    tables_folder = f"{state}/tables/{name}"
    for table in schemas.CSV_FILES:
        current = (spark.read.schema(base[table].schema).parquet(f"{prev['tables']}/{table}")
                   if prev else base[table])
        csv_drops.merged_table(current, parsed, changed, table).write.parquet(
            f"{tables_folder}/{table}"
        )
    common.write_marker(spark, state, name, {
        "winners": winners_folder, "tables": tables_folder,
        "merged": max(b.rsplit("/", 1)[-1] for b in todo),
    })


def stream_csv_drops(
    deliveries: DataFrame,
    base: dict[str, DataFrame],
    store_dir: str,
    checkpoint: str,
    until_done: bool = True,
):
    """Run the delivery stream into the ingest store ``store_dir``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest.ingest_batch(batch.sparkSession, batch, store_dir)
        _merge(batch, store_dir, base, batch_id)

    writer = deliveries.writeStream.foreachBatch(process)
    return common.run(writer, checkpoint, until_done)


def merged_tables(spark: SparkSession, store_dir: str, base: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The fleet tables with every merged delivery applied."""
    prev = common.latest(spark, f"{store_dir}/stream_state")
    if prev is None:
        return dict(base)
    return {t: spark.read.schema(base[t].schema).parquet(f"{prev['tables']}/{t}")
            for t in schemas.CSV_FILES}


def merge_actions(spark: SparkSession, store_dir: str, base: dict[str, DataFrame]) -> DataFrame:
    """Per (table, id) with an accepted line: action and the winning file and line."""
    prev = common.latest(spark, f"{store_dir}/stream_state")
    winners = (spark.read.schema(WINNERS_SCHEMA).parquet(prev["winners"]) if prev
               else spark.createDataFrame([], WINNERS_SCHEMA))
    return csv_drops.upsert_actions(winners, base).select(
        "table_name", "record_id", "action", "file_path", "line_no"
    )


__all__ = ["merge_actions", "merged_tables", "stream_csv_drops"]
