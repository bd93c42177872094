"""Reference SQL kept beside the jobs it describes.

Each ``<name>.sql`` file in this package states, in plain SQL over the raw
tables (registered as views under their names), what the job of that name
returns.  The test suite runs it on DuckDB and compares the job's rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
