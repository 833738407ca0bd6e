"""Reference SQL for the jobs, one ``.sql`` file per job, written for DuckDB over views
named after the source tables. The test suite runs each file next to its Spark job and
compares the rows."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``{name}.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
