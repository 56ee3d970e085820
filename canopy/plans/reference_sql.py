"""Reference SQL for the jobs, as DuckDB-dialect text over the input tables by name.

Each ``sql/<job>.sql`` file states, independently of the Spark code, what the
job of the same name returns.  Tests run it in DuckDB over the same Parquet
tables and compare results row for row.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("canopy.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    return (resources.files("canopy.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
