"""Unoptimized reference implementations of the jobs in DuckDB SQL. Tests compare job results against them.

``<job>.sql`` may reference the CTEs in ``shared_terms.sql``, and the input tables as views.
"""

from importlib.resources import files

_SHARED_SQL_NAME = "shared_terms"


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference SQL query."""
    names = {
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }
    return sorted(names - {_SHARED_SQL_NAME})


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query to form a standalone statement."""
    return f"{_read_sql(_SHARED_SQL_NAME)}SELECT * FROM (\n{query}\n)"


def get_job_sql(job_name: str) -> str:
    """Return the standalone SQL statement that computes the job's expected result."""
    return prepend_shared_ctes(_read_sql(job_name))
