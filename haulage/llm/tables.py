"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulage import config


#: Bytes of rows that Spark hands to a Python task at once. Its own default
#: counts rows only, so that long texts make batches of many times this size.
BATCH_BYTES = 4 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bound the Arrow batches of the jobs run inside, then put the session's setting back."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    This cuts the lineage: a lost executor re-reads the table instead of
    repeating what led to it, and every later use sees the same rows.
    """
    path = config.new_run_dir(df.sparkSession, f"corpus-{name}")
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """UTF-8 bytes of all texts, from which operators size their partitions."""
    return docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
