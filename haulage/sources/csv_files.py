"""Headed CSV files in the source system's format.

Columns carry the source's Portuguese names, timestamps are
``yyyy-MM-dd HH:mm:ss`` (with the fraction only when there is one), booleans
``True`` / ``False``, NULL is an empty field and empty text is ``""``. Quotes
inside quoted fields are doubled (RFC 4180), and leading or trailing spaces are
kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulage import schemas
from haulage.sources import versions

_TS_READ = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def _csv_options() -> dict[str, str]:
    return {
        "header": "true",
        "encoding": "UTF-8",
        "quote": '"',
        "escape": '"',
        "nullValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def _as_text(df: DataFrame, table: str) -> DataFrame:
    types = {f.name: f.dataType for f in schemas.TABLES[table].fields}
    cols = []
    for source, ours in schemas.CSV_COLUMNS[table]:
        c = F.col(ours)
        dtype = types[ours]
        if isinstance(dtype, T.TimestampNTZType):
            # A zoneless timestamp cast to text is "yyyy-MM-dd HH:mm:ss" plus the
            # fraction only when there is one, with no time zone involved.
            c = c.cast(T.StringType())
        elif isinstance(dtype, T.BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        cols.append(c.alias(source))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, table: str) -> None:
    """Write one fleet table as headed UTF-8 CSV files, the new content of folder ``path``.

    Earlier content stays on disk in its own version folder; ``read_csv`` sees only the newest.
    """
    version = versions.new_version(path)
    _as_text(df, table).write.options(**_csv_options()).option("emptyValue", '""').csv(version)
    versions.publish(df.sparkSession, path, version)


def read_csv(spark: SparkSession, path: str, table: str, multi_line: bool = True) -> DataFrame:
    """Read headed CSV of one fleet table with its explicit schema, our column names.

    ``path`` is a folder that ``write_csv`` filled, or plain CSV files. A malformed
    row fails the read (``FAILFAST``). Quoted fields may hold line breaks, for which
    each file is read by one task; pass ``multi_line=False`` for files without such
    fields, so that large ones are split.
    """
    schema = schemas.csv_schema(table)
    source_schema = T.StructType(
        [T.StructField(src, f.dataType) for (src, _), f in zip(schemas.CSV_COLUMNS[table], schema.fields)]
    )
    raw = (
        spark.read.schema(source_schema)
        .options(**_csv_options())
        # With a null marker no field holds, the parser gives it only for an
        # unquoted empty field (NULL); a quoted "" stays empty text.
        .option("nullValue", "\u0000")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .option("multiLine", str(multi_line).lower())
        .option("timestampNTZFormat", _TS_READ)
        .csv(versions.current(spark, path) or path)
    )
    return raw.select(*[F.col(src).alias(ours) for src, ours in schemas.CSV_COLUMNS[table]])
