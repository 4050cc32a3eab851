"""Parsing delivered CSV files line by line, with quarantine and upserts.

A delivery is a set of files (``landing/<date>/lote-<batch>/<file>.csv``), one
row per line with its number. Lines are parsed with built-in expressions: an
RFC 4180 field tokenizer (regular expression), then per-column type checks
against the declared schema. Nothing is collected and no Python runs per row.

The header of each file is taken with a grouped ``min_by`` (partial
aggregation, so a huge file is reduced on the map side) and joined back by
file; that side has one row per file, which adaptive execution broadcasts
when it is small and otherwise splits skewed files across tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulage import schemas

# Reasons a line is rejected, in the order they are checked.
REASONS = ("empty", "header", "field_count", "id", "type")

# One field after its comma: a quoted run (with doubled quotes inside) that ends
# at a comma or the line's end, or text without a leading quote. Possessive
# repeats keep long fields off the regex engine's stack. The line gets a leading
# comma, so every match consumes at least that comma.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|\z)|(?!")[^,]*+)'
_INT = r"^[+-]?[0-9]+$"
_DEC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

FILE_TABLES = {file: table for table, file in schemas.CSV_FILES.items()}


def _kind(data_type: T.DataType) -> str:
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        return "int"
    if isinstance(data_type, T.DecimalType):
        return "dec"
    if isinstance(data_type, T.TimestampNTZType):
        return "ts"
    if isinstance(data_type, T.BooleanType):
        return "bool"
    return "str"


def _column_specs() -> dict[str, tuple[str, T.DataType]]:
    """``table|source column`` -> (our column, type) for every delivered column."""
    specs = {}
    for table, pairs in schemas.CSV_COLUMNS.items():
        types = {f.name: f.dataType for f in schemas.TABLES[table].fields}
        for source, ours in pairs:
            specs[f"{table}|{source}"] = (ours, types[ours])
    return specs


SPECS = _column_specs()


def split_fields(text: Column) -> Column:
    """Split a CSV line into unquoted fields (RFC 4180 quoting).

    A badly quoted line has no fields, as no text may be lost from it.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)
    fields = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )
    return F.when(F.concat_ws(",", raw) == text, fields).otherwise(F.array().cast("array<string>"))


def _strip_line(col: Column) -> Column:
    return F.regexp_replace(col, r"\r\z", "")


def _strip_header(col: Column) -> Column:
    return F.regexp_replace(_strip_line(col), "^\\ufeff", "")


def _field_ok(value: Column, kind: Column, ours: Column) -> Column:
    """Whether one non-empty field parses as its column's type."""
    int_ok = value.rlike(_INT) & F.when(
        ours == "model_year", value.try_cast(T.IntegerType()).isNotNull()
    ).otherwise(value.try_cast(T.LongType()).isNotNull())
    dec_ok = value.rlike(_DEC) & value.try_cast(T.DecimalType(38, 10)).isNotNull()
    ts_ok = value.rlike(_TS) & value.try_cast(T.TimestampNTZType()).isNotNull()
    bool_ok = F.lower(value).isin("true", "false")
    return (
        (value == "")
        | (kind == "str")
        | ((kind == "int") & int_ok)
        | ((kind == "dec") & dec_ok)
        | ((kind == "ts") & ts_ok)
        | ((kind == "bool") & bool_ok)
    )


def _decimal_fits(fields: Column, header: Column, table: Column) -> Column:
    """Decimal fields must fit their column's precision and places."""
    checks = []
    for key, (ours, dtype) in SPECS.items():
        if isinstance(dtype, T.DecimalType):
            t, source = key.split("|")
            pos = F.array_position(header, F.lit(source))
            value = F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))
            bad = (
                (table == t)
                & value.isNotNull()
                & (value != "")
                & value.rlike(_DEC)
                & F.coalesce(value.try_cast(dtype) != value.try_cast(T.DecimalType(38, 10)), F.lit(True))
            )
            checks.append(bad)
    return ~reduce(lambda a, b: a | b, checks)


def parse_lines(drops: DataFrame) -> DataFrame:
    """Classify every line after each file's header.

    Returns file_path, line_no, line, arrived_at, table_name, record_id,
    accepted, reason (NULL when accepted), fields and header (arrays of
    unquoted text). A line is accepted when it is non-empty, is not the header
    again, has the header's field count, an integer id and fields that parse
    as their columns' types; empty fields are NULL.
    """
    file_name = F.regexp_extract(F.col("file_path"), r"([^/]+)$", 1)
    table_of = F.create_map(*[F.lit(x) for kv in FILE_TABLES.items() for x in kv])
    headers = drops.groupBy("file_path").agg(
        F.min_by(F.struct("line_no", "line"), F.col("line_no")).alias("_h")
    ).select(
        F.col("file_path").alias("_hfile"),
        F.col("_h.line_no").alias("_header_no"),
        _strip_header(F.col("_h.line")).alias("_header_text"),
    )
    lines = drops.join(headers, F.col("file_path") == F.col("_hfile"), "inner").where(
        F.col("line_no") > F.col("_header_no")
    )
    # Parsing takes far longer than reading, and few tasks read a small compressed table.
    lines = lines.repartition(max(2, drops.sparkSession.sparkContext.defaultParallelism), "file_path", "line_no")
    table = F.try_element_at(table_of, file_name)
    clean = _strip_line(F.col("line"))
    parsed = lines.select(
        "file_path",
        "line_no",
        "line",
        "arrived_at",
        table.alias("table_name"),
        clean.alias("_clean"),
        split_fields(clean).alias("fields"),
        split_fields(F.col("_header_text")).alias("header"),
        F.col("_header_text"),
    )
    first = F.try_element_at(F.col("fields"), F.lit(1))
    kinds = F.transform(
        F.col("header"),
        lambda h: F.try_element_at(
            F.create_map(*[F.lit(x) for k, (o, d) in SPECS.items() for x in (k, _kind(d))]),
            F.concat(F.col("table_name"), F.lit("|"), h),
        ),
    )
    ours = F.transform(
        F.col("header"),
        lambda h: F.try_element_at(
            F.create_map(*[F.lit(x) for k, (o, d) in SPECS.items() for x in (k, o)]),
            F.concat(F.col("table_name"), F.lit("|"), h),
        ),
    )
    field_checks = F.zip_with(
        F.col("fields"),
        F.arrays_zip(kinds.alias("k"), ours.alias("o")),
        lambda v, ko: _field_ok(v, F.coalesce(ko["k"], F.lit("str")), ko["o"]),
    )
    types_ok = F.forall(field_checks, lambda ok: ok) & _decimal_fits(
        F.col("fields"), F.col("header"), F.col("table_name")
    )
    id_ok = first.rlike(_INT) & first.try_cast(T.LongType()).isNotNull()
    reason = (
        F.when(F.col("_clean") == "", F.lit("empty"))
        .when(F.regexp_replace(F.col("_clean"), "^\\ufeff", "") == F.col("_header_text"),
              F.lit("header"))
        .when(F.size("fields") != F.size("header"), F.lit("field_count"))
        .when(~id_ok, F.lit("id"))
        .when(F.col("table_name").isNull() | ~types_ok, F.lit("type"))
    )
    return parsed.select(
        "file_path",
        "line_no",
        "line",
        "arrived_at",
        "table_name",
        F.when(first.rlike(_INT), first.try_cast(T.LongType())).alias("record_id"),
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        "fields",
        "header",
    )


def line_results(parsed: DataFrame) -> DataFrame:
    """The per-line outcome: file_path, line_no, table_name, record_id, accepted."""
    return parsed.select("file_path", "line_no", "table_name", "record_id", "accepted")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine listing: rejected lines as delivered with the first failed check."""
    return parsed.where(~F.col("accepted")).select("file_path", "line_no", "line", "reason")


def _typed_value(fields: Column, header: Column, source: str, dtype: T.DataType) -> Column:
    pos = F.array_position(header, F.lit(source))
    raw = F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))
    value = F.when(raw != "", raw)
    if isinstance(dtype, T.BooleanType):
        return F.when(value.isNull(), F.lit(None).cast(T.BooleanType())).otherwise(
            F.lower(value) == "true"
        )
    if isinstance(dtype, T.StringType):
        return value
    return value.try_cast(dtype)


def typed_rows(parsed: DataFrame, table: str) -> DataFrame:
    """Accepted lines of one table as typed rows with our column names.

    Keeps ``file_path``, ``line_no`` and ``arrived_at`` for lineage.
    """
    types = {f.name: f.dataType for f in schemas.TABLES[table].fields}
    cols = [
        _typed_value(F.col("fields"), F.col("header"), source, types[ours]).alias(ours)
        for source, ours in schemas.CSV_COLUMNS[table]
    ]
    return parsed.where(F.col("accepted") & (F.col("table_name") == table)).select(
        *cols, "file_path", "line_no", "arrived_at"
    )


def winning_lines(parsed: DataFrame) -> DataFrame:
    """Per (table, id) the accepted line that wins: latest arrival, then highest line."""
    return winning_lines_of(
        parsed.where(F.col("accepted")).select(
            "table_name", "record_id", "file_path", "line_no", "arrived_at"
        )
    )


def winning_lines_of(candidates: DataFrame) -> DataFrame:
    """Reduce candidate lines (table_name, record_id, file_path, line_no,
    arrived_at) to the winner per (table, id); winners merge with new lines."""
    return (
        candidates
        .groupBy("table_name", "record_id")
        .agg(F.max(F.struct("arrived_at", "line_no", "file_path")).alias("_w"))
        .select(
            "table_name",
            "record_id",
            F.col("_w.file_path").alias("file_path"),
            F.col("_w.line_no").alias("line_no"),
            F.col("_w.arrived_at").alias("arrived_at"),
        )
    )


def upsert_actions(winners: DataFrame, base: dict[str, DataFrame]) -> DataFrame:
    """``insert`` or ``update`` per winning line, by whether the id already exists.

    Base ids are semi-joined against the winners (the smaller side), so only
    the matching ids travel to the final join.
    """
    ids = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("table_name"), F.col("id").alias("record_id"))
         for name, df in base.items()],
    )
    existing = ids.join(winners.select("table_name", "record_id"),
                        ["table_name", "record_id"], "left_semi").distinct()
    flagged = winners.join(
        existing.withColumn("_exists", F.lit(True)), ["table_name", "record_id"], "left"
    )
    return flagged.select(
        "table_name",
        "record_id",
        F.when(F.col("_exists"), F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        "file_path",
        "line_no",
    )


def merged_table(base: DataFrame, parsed: DataFrame, winners: DataFrame, table: str) -> DataFrame:
    """``base`` with each winning line replacing the whole row of its id.

    Rows without a winning line are unchanged. For trips and events the
    replacement's ``received_at`` is the file's arrival time.
    """
    win = winners.where(F.col("table_name") == table).select(
        F.col("record_id").alias("_rid"), F.col("file_path").alias("_wf"),
        F.col("line_no").alias("_wl"),
    )
    rows = typed_rows(parsed, table)
    chosen = rows.join(
        win,
        (F.col("id") == F.col("_rid")) & (F.col("file_path") == F.col("_wf"))
        & (F.col("line_no") == F.col("_wl")),
        "inner",
    )
    columns = base.columns
    if "received_at" in columns:
        chosen = chosen.withColumn("received_at", F.col("arrived_at"))
    replacement = chosen.select(*columns)
    kept = base.join(win.select("_rid"), F.col("id") == F.col("_rid"), "left_anti")
    return kept.unionByName(replacement)
