"""Plain-SQL statements of what the jobs compute, used to check them.

Each ``.sql`` file here restates one job's result in standard SQL over the
landed tables (registered as views under their table names).  They are
written for DuckDB and run by the test-suite against the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` beside this module."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
