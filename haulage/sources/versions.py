"""Versioned folders published by a marker: all-or-nothing replacement.

Parquet folders cannot be replaced atomically and the library never deletes
a folder it was given. Instead each write goes to a new version folder, and a
small marker naming it is written last under ``<root>/_published/``. Readers
take the newest marker, so they see the old version until the new one is
complete, and a rejected or interrupted write leaves the old one readable.
This assumes one writer per root.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession


def new_version(root: str) -> str:
    """A fresh version folder under ``root``, ordered by creation time."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob, sorted."""
    hpath, fs = _fs(spark, pattern)
    found = fs.globStatus(hpath)
    return sorted(str(s.getPath().toString()) for s in (found or []))


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` the current one under ``root`` (written last)."""
    name = version.rstrip("/").rsplit("/", 1)[-1]
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.json(
        f"{root.rstrip('/')}/_published/{name}"
    )


def current(spark: SparkSession, root: str) -> str | None:
    """The newest published version folder under ``root``, or None."""
    markers = [m for m in glob(spark, f"{root.rstrip('/')}/_published/*")
               if exists(spark, f"{m}/_SUCCESS")]
    if not markers:
        return None
    return spark.read.json(markers[-1]).first()["version"]
