"""DuckDB-dialect SQL that states what some operators return, used to test them.

Each ``<query>.sql`` file reads the shop tables as views named after them.
"""

from __future__ import annotations

from importlib import resources


def statement_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
