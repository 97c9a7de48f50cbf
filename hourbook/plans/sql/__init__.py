"""SQL statements (DuckDB dialect) of what the reports return.

Each file computes one report straight from the raw tables, registered as
views under their own names.  The test suite runs them next to the Spark jobs
and compares the results.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
