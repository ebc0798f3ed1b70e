"""Reference SQL of the jobs, for checking them on another engine.

Each ``<job>.sql`` file beside the jobs states in standard SQL (DuckDB
dialect) what the job of the same name returns, over the tables registered
as views under their own names.  Tests run both and compare the results.
"""

from __future__ import annotations

from importlib import resources


def job_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def jobs_with_sql() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
