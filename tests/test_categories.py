"""Category values get one spelling, and cleaning again changes nothing."""

import unicodedata

from haulage import jobs
from haulage.operators import categories

STATUS = {"status": categories.CATEGORIES["vehicles"]["status"]}


def test_case_accents_and_white_space_do_not_matter(spark):
    spelled = {
        "Disponível": "Disponível", unicodedata.normalize("NFD", "Disponível"): "Disponível", " DISPONIVEL\t": "Disponível",
        "em  \n viagem": "Em viagem", "Emviagem": None, "Inativo": None, "": None, "manutencao": "Manutenção",
    }
    table = spark.createDataFrame([*enumerate(spelled), (98, "manutencao"), (99, None)], "id long, status string")
    found = {r.stored_value: (r.category, r.rows) for r in categories.spellings(table, "vehicles", STATUS).collect()}
    assert found == {v: (c, 2 if v == "manutencao" else 1) for v, c in spelled.items()}
    once = categories.standardized(table, STATUS)
    assert {r.id: r.status for r in once.collect()} == {i: c or v for i, (v, c) in enumerate(spelled.items())} | {98: "Manutenção", 99: None}
    assert sorted(categories.standardized(once, STATUS).collect()[:99], key=lambda r: r.id) == sorted(once.collect(), key=lambda r: r.id)
    unknown = categories.unknown_values(table, "vehicles", STATUS).collect()
    assert {(r.id, r.stored_value) for r in unknown} == {(i, v) for i, (v, c) in enumerate(spelled.items()) if c is None}


def test_cleaned_tables_keep_all_rows_and_columns(spark, odd_dir, tmp_path):
    listed = jobs.standardize_categories(spark, odd_dir, str(tmp_path / "clean")).collect()
    unknown = spark.read.parquet(str(tmp_path / "clean/unknown_values"))
    assert unknown.count() == sum(r.rows for r in listed if r.category is None)
    for name in categories.CATEGORIES:
        before = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        after = spark.read.parquet(str(tmp_path / f"clean/{name}"))
        kept = [c for c in before.columns if c not in categories.CATEGORIES[name]]
        assert after.columns == before.columns
        assert after.select(kept).exceptAll(before.select(kept)).isEmpty() and after.count() == before.count()
