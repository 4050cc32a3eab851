"""Shared pieces of the streaming jobs.

Every job writes with ``foreachBatch``. A micro-batch writes its outputs into
folders of its own and then publishes a marker named after its batch id;
readers and later batches only see published batches. A marker's name holds
its place in the sink, the checkpoint it came from and its batch id there. If
Spark replays a batch after a failure, the marker is found and the batch is
skipped, so no update is lost or applied twice. A query with a new checkpoint
counts its batches from 0 again; they follow the sink's earlier ones. Spark's
checkpoint (offsets, commits and state store) lives under the job's checkpoint
folder.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from haulage.sources import versions

_STATE = "spark.sql.streaming.stateStore"
#: Where streaming queries keep their state unless the session says otherwise. The default
#: store holds all of it in memory and copies it for every batch.
STATE_STORE = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
}

#: Compacted copies of one level that are merged into one of the next.
COPIES = 16


def read_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                files_per_batch: int = 1) -> DataFrame:
    """A stream of Parquet files dropped into ``landing_dir``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def new_batch(batch: DataFrame, root: str, batch_id: int) -> str | None:
    """A name for this batch's folders and marker, or None if it is committed.

    Names sort in the order in which batches were committed. A committed batch
    is still read to its end: Spark accepts a replayed batch only when it has
    updated the query's state.
    """
    spark = batch.sparkSession
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId").replace("-", "")
    source = f"{query}-{batch_id}"
    done = [n for n in committed_names(spark, root) if n.startswith("b-")]
    if any(n.split("-", 2)[2].rsplit("-", 1)[0] == source for n in done):
        batch.write.format("noop").mode("overwrite").save()
        return None
    place = int(done[-1].split("-")[1]) + 1 if done else 0
    return f"b-{place:012d}-{source}-{uuid.uuid4().hex[:8]}"


def write_marker(spark: SparkSession, root: str, name: str, fields: dict[str, str]) -> None:
    values = dict(fields, marker=name)
    cols = sorted(values)
    schema = ", ".join(f"{c} string" for c in cols)
    spark.createDataFrame([tuple(values[c] for c in cols)], schema).coalesce(1).write.json(
        f"{root}/_published/{name}"
    )


def committed_names(spark: SparkSession, root: str) -> list[str]:
    """Names of all committed batches, oldest first (a listing; no file is read)."""
    return [m.rsplit("/_SUCCESS", 1)[0].rsplit("/", 1)[-1]
            for m in versions.glob(spark, f"{root}/_published/*/_SUCCESS")]


def log_folders(spark: SparkSession, root: str, marker: dict | None) -> list[str]:
    """Folders that make up a sink's logs as of its newest ``marker``, oldest first.

    These are the compacted copies that the marker names and the batches after them.
    """
    copies = ((marker or {}).get("compacted") or "").split()
    upto = copies[-1].split("-", 1)[1] if copies else ""
    return copies + [n for n in committed_names(spark, root) if n.startswith("b-") and n > upto]


def read_log(spark: SparkSession, path: str, schema: str, folders: list[str]) -> DataFrame:
    """Rows of the given folders of a log; no other folder is listed."""
    return spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/batch={f}" for f in folders])


def due_for_compaction(folders: list[str], every: int) -> tuple[list[str], int]:
    """The newest folders that should become one copy now, and the level of that copy.

    ``every`` batches make a copy of level 1, and ``COPIES`` copies of a level one
    of the next. So a row is rewritten once per level, however long the log grows.
    """
    levels = [int(f.split("-", 1)[0][1:] or 1) if f.startswith("c") else 0 for f in folders]
    level, n = 0, 0
    while levels.count(level) + (level > 0) >= (COPIES if level else max(every, 1)):
        n += levels.count(level)
        level += 1
    return folders[len(folders) - n:], level


def latest(spark: SparkSession, root: str) -> dict | None:
    """The newest committed batch's marker, or None before the first batch."""
    names = committed_names(spark, root)
    if not names:
        return None
    return spark.read.json(f"{root}/_published/{names[-1]}").first().asDict()


@contextmanager
def _state_store(spark: SparkSession):
    """Set ``STATE_STORE`` for queries started meanwhile, which keep it; restored afterwards."""
    ours = {k: v for k, v in STATE_STORE.items() if spark.conf.get(k, None) is None}
    for key, value in ours.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in ours:
            spark.conf.unset(key)


def run(query_builder, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Start a stream writer; with ``until_done`` process what is available and stop."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    with _state_store(SparkSession.active()):
        query = (writer.trigger(availableNow=True) if until_done else writer).start()
    if until_done:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
