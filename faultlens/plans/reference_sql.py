"""Reference SQL (DuckDB dialect) stating what each job returns, one ``.sql`` file per job.

The statements read the input tables as views named after them. They are an
independent statement of each result, written with plain joins and window
functions, and are used to test the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files(__package__) / "sql"
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference statement of job ``name``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
