"""DuckDB reference SQL for the reports, one file per report.

Each file states what its report returns over the fleet tables registered as
views under their own names, at the default reference time
2026-03-31 18:00:00. The test suite runs them and compares with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Report name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
