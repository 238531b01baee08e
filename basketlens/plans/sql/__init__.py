"""Reference SQL of the jobs, one file per job, for checking the Spark plans against an
independent engine (DuckDB) over the same tables registered as views by their names.

Each statement computes what its job returns by a different route (plain window
functions, correlated subqueries, ``count(DISTINCT ...)``), so agreement means
something. Parameters are written as literals: as-of 2025-01-31, churn cutoff
2024-01-01, growth years 2022..2024, retention years 2023 and 2024.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
