"""Every report with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from haulage import jobs
from haulage.operators.sql import reference_sql
from tests.compare import diff, duckdb_rows, norm_rows

REFERENCE = reference_sql()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_report_matches_reference(spark, name, dataset):
    import os

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    df = getattr(jobs, name)(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, REFERENCE[name])
    assert df.columns == cols
    got = norm_rows(df.collect())
    want = norm_rows(expected)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approximate_monthly_summary_is_close(spark, dataset):
    import os

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    exact = {r.month: r for r in jobs.monthly_summary(spark, tables_dir).collect()}
    approx = {r.month: r for r in jobs.monthly_summary_approx(spark, tables_dir).collect()}
    assert set(exact) == set(approx)
    close = 0
    for month, e in exact.items():
        a = approx[month]
        assert (a.trip_count, a.total_km, a.total_cost, a.avg_cost_per_km) == (
            e.trip_count, e.total_km, e.total_cost, e.avg_cost_per_km)
        ok = all(abs(getattr(a, c) - getattr(e, c)) <= 0.05 * getattr(e, c) and getattr(a, c) >= 0
                 for c in ("active_vehicles", "active_drivers"))
        close += ok
    assert close >= 0.95 * len(exact)
