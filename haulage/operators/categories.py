"""One spelling for each category value, whatever way it was typed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulage.functions import folded_text

#: Categories of each table's columns, as the source system writes them.
CATEGORIES: dict[str, dict[str, tuple[str, ...]]] = {
    "vehicles": {
        "status": ("Disponível", "Em viagem", "Manutenção"),
        "vehicle_type": ("Caminhão", "Van", "Utilitário"),
    },
    "vehicle_events": {
        "priority": ("Baixa", "Média", "Alta"),
        "event_kind": (
            "Manutenção Preventiva", "Revisão Completa", "Troca de Óleo",
            "Alerta de Combustível", "Excesso de Velocidade", "Parada Não Programada",
        ),
    },
}


def category_of(value: Column, categories: Iterable[str]) -> Column:
    """The category that ``value`` means, or null.

    Case, accents and white space don't matter. Values that are a category
    already, which most are, skip the folding.
    """
    names = list(categories)
    found = F.when(value.isin(names), value)
    for name in names:
        found = found.when(folded_text(value) == folded_text(F.lit(name)), F.lit(name))
    return found


def standardized(table: DataFrame, columns: Mapping[str, Iterable[str]]) -> DataFrame:
    """``table`` with each value that means a category replaced by it, all else as it is."""
    return table.withColumns({c: F.coalesce(category_of(F.col(c), names), F.col(c)) for c, names in columns.items()})


def spellings(table: DataFrame, table_name: str, columns: Mapping[str, Iterable[str]]) -> DataFrame:
    """Each stored value of ``columns`` with the category it means and its rows.

    The table is read once for all columns, and values are folded after counting.
    """
    held = table.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored_value")) for c in columns
    ])).alias("held")).select("held.*")
    counts = held.where("stored_value is not null").groupBy("column_name", "stored_value").agg(F.count("*").alias("rows"))
    category = F.coalesce(*[
        F.when(F.col("column_name") == c, category_of(F.col("stored_value"), names)) for c, names in columns.items()
    ])
    return counts.select(F.lit(table_name).alias("table_name"), "column_name", "stored_value", category.alias("category"), "rows")


def unknown_values(table: DataFrame, table_name: str, columns: Mapping[str, Iterable[str]]) -> DataFrame:
    """The rows, by id, whose value in one of ``columns`` means no category."""
    return table.select("id", F.explode(F.array(*[
        F.when(F.col(c).isNotNull() & category_of(F.col(c), names).isNull(),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored_value")))
        for c, names in columns.items()
    ])).alias("held")).where("held is not null").select(F.lit(table_name).alias("table_name"), "id", "held.*")
