"""Reference SQL (DuckDB dialect) that states exactly what a report returns.

Each file is named after the report it checks and reads the project's tables
as views named ``landing_lines``, ``landing_files``, ``clean_history`` and
``watched_publishers``. The test suite runs them with DuckDB and compares the
Spark results row for row.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
