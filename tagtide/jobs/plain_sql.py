"""DuckDB queries that serve as simple single-node reference implementations of the jobs."""

import re
from collections.abc import Sequence
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_DIRECTIVE = re.compile(r"^-- uses: (.*)\n", re.MULTILINE)


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a SQL query."""
    names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_job_sql(job: str) -> str:
    """Load a job's query, which expects views named after the input tables.

    A directive such as ``-- uses: settled, usable`` prepends those files from ``sql/shared`` to
    the query as common table expressions (CTEs).
    """
    sql = _read_sql_file(f"{job}.sql")
    match = _USES_DIRECTIVE.search(sql)
    return (
        prepend_shared_ctes(_USES_DIRECTIVE.sub("", sql), match[1].split(", "))
        if match
        else sql
    )


def prepend_shared_ctes(query: str, names: Sequence[str]) -> str:
    """Prepend the named files from ``sql/shared`` to ``query`` as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql_file(f'shared/{name}.sql')})" for name in names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / name).read_text(encoding="utf-8")
