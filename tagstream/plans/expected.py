"""SQL (DuckDB dialect) stating what several jobs return.

Each ``sql/<job>.sql`` file computes the same result as the job of that
name, over views named after the tables. They serve as independent checks
of the Spark jobs on small data; they are not used by the jobs themselves.
"""

from __future__ import annotations

from importlib import resources


def expected_sql_names() -> list[str]:
    """Names of the jobs that have an expected-result SQL file."""
    folder = resources.files("tagstream.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def expected_sql(name: str) -> str:
    """The expected-result SQL of job ``name``."""
    return (resources.files("tagstream.plans") / "sql" / f"{name}.sql").read_text()
