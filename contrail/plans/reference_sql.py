"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``sql/NAME.sql`` file computes the result of job NAME over tables
registered as views under their table names (``flight_records`` ...).
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    return resources.files("contrail.plans").joinpath("sql", f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    folder = resources.files("contrail.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
