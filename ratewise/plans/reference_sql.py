"""Reference SQL for the report queries, written for DuckDB.

Each ``sql/NAME.sql`` file states in plain SQL what the query of the same
name returns, over views named after the tables (``fx_rates``,
``covid_counts``, ``currency_dim``, ``rate_docs``, ``case_docs``).  The test
suite runs them on DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("ratewise.plans") / "sql"
    return {p.name[:-len(".sql")]: p.read_text(encoding="utf-8")
            for p in sorted(folder.iterdir(), key=lambda p: p.name) if p.name.endswith(".sql")}
