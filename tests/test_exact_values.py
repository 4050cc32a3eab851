"""Hand-written expectations for quoting, decimals and rounded means."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from haulage.operators import csv_drops, warehouse

LONG = "a" * 1_000_000


@pytest.mark.parametrize(
    ("line", "fields"),
    [
        (f'1,"{LONG}",3', ["1", LONG, "3"]),
        ('1,"say ""hi"", all",', ["1", 'say "hi", all', ""]),
        ('2,"abc,3.00', []),
        ('1,"abc"def,3.00', []),
        ("", [""]),
    ],
)
def test_lines_split_without_losing_text(spark, line, fields):
    row = spark.createDataFrame([(line,)], "line string").select(csv_drops.split_fields(F.col("line")).alias("f")).first()
    assert row.f == fields


def test_mean_on_an_exact_half_rounds_up(spark):
    day = dt.datetime(2026, 1, 5)
    trips = spark.createDataFrame(
        [(i, i, i, day, km, Decimal(cost)) for i, (km, cost) in enumerate([(300, "1000.00")] * 3 + [(100, "2.00")])],
        "id long, vehicle_id long, driver_id long, departed_at timestamp_ntz, distance_km long, fuel_cost decimal(10,2)",
    )
    assert float(warehouse.monthly_summary(trips).first().avg_cost_per_km) == 2.51
