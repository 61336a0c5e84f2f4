"""Reference SQL (DuckDB dialect) stating what a job returns, over views named after the tables.

Tests run a job and the SQL of the same name over the same parquet files and compare.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
