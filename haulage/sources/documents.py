"""Keyed nested document collections stored as versioned JSON.

JSON keeps the nested records as they are and writes NULL fields explicitly
(``ignoreNullFields=false``), so NULL stays distinct from 0 and empty text. A
collection is replaced wholly by publishing a new version, or changed document
by document: each change adds a folder with the documents written and the keys
concerned, and leaves all other files alone. Times keep their microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulage.sources import versions


def _write(docs: DataFrame, path: str, key: str) -> None:
    """Write documents clustered by ``key``, so that lookups by key touch few files."""
    (
        docs.repartition(F.col(key))
        .sortWithinPartitions(key)
        .write.option("ignoreNullFields", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .json(path)
    )


def replace_collection(docs: DataFrame, root: str, key: str) -> str:
    """Write ``docs`` as the new content of the collection at ``root``.

    Every previous document disappears from readers at once.
    """
    spark = docs.sparkSession
    version = versions.new_version(root)
    _write(docs, version, key)
    versions.publish(spark, root, version)
    return version


def change_documents(written: DataFrame, deleted: DataFrame, root: str, key: str) -> None:
    """Write and delete single documents of the collection at ``root``.

    ``written`` has whole documents, new or changed; ``deleted`` has keys. All
    of them take effect together, and no other document is written.
    """
    folder = versions.new_version(f"{root}/changes")
    name = folder.rsplit("/", 1)[-1]
    _write(written.withColumn("_change", F.lit(name)), f"{folder}/documents", key)
    keys = written.select(key).union(deleted.select(key)).withColumn("_change", F.lit(name))
    keys.write.parquet(f"{folder}/keys")
    versions.publish(written.sparkSession, f"{root}/changes", folder)


def read_collection(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Scan the current documents of a collection with an explicit schema."""
    version = versions.current(spark, root)
    if version is None:
        return spark.createDataFrame([], schema)
    read = spark.read.option("mode", "FAILFAST")
    docs = read.schema(schema).json(version)
    # Changes of an earlier version went with it; names sort by time.
    made = [m.split("/")[-2] for m in versions.glob(spark, f"{root}/changes/_published/*/_SUCCESS")]
    folders = [f"{root}/changes/{name}" for name in made if name > version.rstrip("/").rsplit("/", 1)[-1]]
    if not folders:
        return docs
    keys = spark.read.parquet(*[f"{f}/keys" for f in folders])
    key = keys.columns[0]
    newest = keys.groupBy(key).agg(F.max("_change").alias("_change"))
    changed = read.schema(T.StructType([*schema.fields, T.StructField("_change", T.StringType())])).json(
        [f"{f}/documents" for f in folders]
    )
    return docs.join(newest, key, "left_anti").select(*schema.names).unionByName(
        changed.join(newest, [key, "_change"], "left_semi").select(*schema.names)
    )


def find_document(spark: SparkSession, root: str, schema: T.StructType, key: str, value: str) -> Row | None:
    """The document of the collection at ``root`` whose ``key`` is ``value``, or None."""
    return read_collection(spark, root, schema).where(F.col(key) == F.lit(value)).first()


def upsert_documents(current: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Replace whole documents by key and keep the others."""
    return current.join(updates.select(key), key, "left_anti").unionByName(updates)
