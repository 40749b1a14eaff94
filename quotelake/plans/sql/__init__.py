"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named after the query it checks and reads the tables as views
under their own names.  The test suite runs them with DuckDB over the same
Parquet files and compares the results with the Spark queries.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
