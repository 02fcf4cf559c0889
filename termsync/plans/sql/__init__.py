"""Expected-result SQL (DuckDB dialect) that states what a job returns, one file per job.

The files read the warehouse tables as views named after them and pin the run date to
2024-09-27.  Tests compare each job with its file.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str | None:
    """Text of ``<name>.sql``, or ``None`` if the job has no expected-result SQL."""
    path = resources.files(__name__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def expected_sql_names() -> list[str]:
    """Names of all jobs with expected-result SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
