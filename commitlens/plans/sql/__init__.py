"""Answer SQL for the plans, one file per query, written for DuckDB.

Each file states in plain SQL what the plan of the same name computes over
the tables registered as views (``commits``, ``commit_records``, ``repos``,
``api_pages``, ``raw_commits``), with each plan's default parameters.  The
test suite runs both and compares the results.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
