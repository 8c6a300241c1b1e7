"""DuckDB statements that state what some jobs return, for tests.

Each statement is a ``.sql`` file in ``plans/sql`` named after the job it
checks; it reads the job's input tables registered as views under their
table names.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The DuckDB statement for job ``name``."""
    return resources.files("tickgrid.plans").joinpath("sql", f"{name}.sql").read_text()


def names() -> list[str]:
    """Jobs that have a statement."""
    folder = resources.files("tickgrid.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
