"""CSV deliveries: the Spark parser agrees with a line-by-line Python parser.

The Python side uses the standard ``csv`` module and plain loops; it is slow
but obviously follows the rules, so it serves as a brute-force check.
"""

import csv
import datetime as dt
import decimal
import os
import re

import pytest
from pyspark.sql import functions as F

from haulage import config, jobs, schemas
from haulage.plans import ingest

FILE_TABLES = {f: t for t, f in schemas.CSV_FILES.items()}
TYPES = {
    t: {src: {f.name: f.dataType for f in schemas.TABLES[t].fields}[ours]
        for src, ours in pairs}
    for t, pairs in schemas.CSV_COLUMNS.items()
}


def _ok(value, dtype):
    name = dtype.typeName()
    if value == "":
        return True
    if name in ("long", "integer"):
        if not re.fullmatch(r"[+-]?[0-9]+", value):
            return False
        bits = 63 if name == "long" else 31
        return -(2 ** bits) <= int(value) < 2 ** bits
    if name == "decimal":
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", value):
            return False
        q = decimal.Decimal(value).quantize(decimal.Decimal(1).scaleb(-dtype.scale),
                                            rounding=decimal.ROUND_HALF_UP)
        return len(q.as_tuple().digits) - max(0, -q.as_tuple().exponent) <= dtype.precision - dtype.scale
    if name == "timestamp_ntz":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?", value):
            return False
        try:
            dt.datetime.fromisoformat(value)
            return True
        except ValueError:
            return False
    if name == "boolean":
        return value.lower() in ("true", "false")
    return True


def brute_force(rows):
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_path"], []).append(r)
    out = {}
    for path, lines in by_file.items():
        lines.sort(key=lambda r: r["line_no"])
        header_text = lines[0]["line"].rstrip("\r").lstrip("﻿")
        header = next(csv.reader([header_text]))
        table = FILE_TABLES.get(path.rsplit("/", 1)[-1])
        for r in lines[1:]:
            text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            fields = next(csv.reader([text])) if text else [""]
            first = fields[0]
            record_id = int(first) if re.fullmatch(r"[+-]?[0-9]+", first) and abs(int(first)) < 2 ** 63 else None
            if text == "":
                reason = "empty"
            elif text.lstrip("﻿") == header_text:
                reason = "header"
            elif len(fields) != len(header):
                reason = "field_count"
            elif record_id is None:
                reason = "id"
            elif table is None or not all(
                _ok(v, TYPES[table].get(h, schemas.T.StringType())) for v, h in zip(fields, header)
            ):
                reason = "type"
            else:
                reason = None
            out[(path, r["line_no"])] = (table, record_id, reason, r["arrived_at"], r["line"])
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def delivered(request, spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    rows = [r.asDict() for r in spark.read.parquet(f"{tables_dir}/csv_drops.parquet").collect()]
    return tables_dir, brute_force(rows)


def test_line_outcomes_match_brute_force(spark, delivered):
    tables_dir, expected = delivered
    got = {(r.file_path, r.line_no): (r.table_name, r.record_id, r.accepted)
           for r in jobs.ingest_csv_drops(spark, tables_dir).collect()}
    want = {k: (v[0], v[1], v[2] is None) for k, v in expected.items()}
    assert got == want


def test_quarantine_reasons_match_brute_force(spark, delivered):
    tables_dir, expected = delivered
    got = {(r.file_path, r.line_no): (r.reason, r.line)
           for r in jobs.rejected_csv_lines(spark, tables_dir).collect()}
    want = {k: (v[2], v[4]) for k, v in expected.items() if v[2] is not None}
    assert got == want


def test_upsert_winners_match_brute_force(spark, delivered):
    tables_dir, expected = delivered
    winners = {}
    for (path, line_no), (table, rid, reason, arrived, _) in expected.items():
        if reason is None:
            key = (table, rid)
            cand = (arrived, line_no, path)
            if key not in winners or cand > winners[key]:
                winners[key] = cand
    base_ids = {}
    for table in schemas.CSV_FILES:
        ids = spark.read.parquet(f"{tables_dir}/{table}.parquet").select("id").distinct().collect()
        base_ids[table] = {r.id for r in ids}
    want = {k: ("update" if k[1] in base_ids[k[0]] else "insert", v[2], v[1])
            for k, v in winners.items()}
    got = {(r.table_name, r.record_id): (r.action, r.file_path, r.line_no)
           for r in jobs.apply_csv_drops(spark, tables_dir).collect()}
    assert got == want


def test_rerun_skips_committed_files_and_changes_nothing(spark, delivered):
    tables_dir, _ = delivered
    drops = spark.read.parquet(f"{tables_dir}/csv_drops.parquet")
    store = config.new_run_dir(spark, "test-ingest")
    first_file = drops.select("file_path").orderBy("file_path").first()[0]
    assert ingest.ingest_batch(spark, drops.where(drops.file_path == first_file), store)
    assert ingest.ingest_batch(spark, drops, store)
    before = sorted(ingest.committed_lines(spark, store).collect())
    assert not ingest.ingest_batch(spark, drops, store)
    after = sorted(ingest.committed_lines(spark, store).collect())
    assert before == after
    assert len(after) == drops.count() - drops.select("file_path").distinct().count()


def test_empty_leading_and_trailing_fields(spark):
    # made-up delivered lines for the test
    rows = [
        ("landing/x/lote-000/motoristas.csv", 1, "id,nome,salario", dt.datetime(2024, 1, 1)),
        ("landing/x/lote-000/motoristas.csv", 2, ",Ana,3000", dt.datetime(2024, 1, 1)),
        ("landing/x/lote-000/motoristas.csv", 3, "7,,", dt.datetime(2024, 1, 1)),
        ("landing/x/lote-000/motoristas.csv", 4, '8,"Silva, Bia",', dt.datetime(2024, 1, 1)),
        ("landing/x/lote-000/motoristas.csv", 5, "9,Caio", dt.datetime(2024, 1, 1)),
        ("landing/x/lote-000/motoristas.csv", 6, '2,"abc,3.00', dt.datetime(2024, 1, 1)),
    ]
    from haulage.operators import csv_drops

    parsed = {r.line_no: (r.reason, list(r.fields), r.record_id) for r in
              csv_drops.parse_lines(spark.createDataFrame(rows, schemas.CSV_DROPS)).collect()}
    assert parsed[2] == ("id", ["", "Ana", "3000"], None)
    assert parsed[3] == (None, ["7", "", ""], 7)
    assert parsed[4] == (None, ["8", "Silva, Bia", ""], 8)
    assert parsed[5][0] == parsed[6][0] == "field_count"
    typed = {r.id: (r.name, r.salary) for r in csv_drops.typed_rows(
        csv_drops.parse_lines(spark.createDataFrame(rows, schemas.CSV_DROPS)), "drivers").collect()}
    assert typed == {7: (None, None), 8: ("Silva, Bia", None)}


def test_parsing_is_spread_over_tasks(spark):
    # Made-up lines in a single partition, as a small compressed table is read.
    path = "landing/2026-03-29/lote-000/motoristas.csv"
    lines = ["id,nome,salario"] + [f"{i},Driver {i},1000.00" for i in range(1, 200)]
    rows = [(path, n, line, dt.datetime(2026, 3, 29)) for n, line in enumerate(lines, 1)]
    drops = spark.createDataFrame(rows, schemas.CSV_DROPS).coalesce(1)
    from haulage.operators import csv_drops

    parsed = csv_drops.parse_lines(drops).groupBy(F.spark_partition_id()).count().collect()
    assert len(parsed) > 1 and sum(r["count"] for r in parsed) == 199
