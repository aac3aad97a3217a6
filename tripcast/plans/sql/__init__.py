"""DuckDB SQL that states what a query returns, one ``<name>.sql`` per result.

Each file reads the raw tables as views named after them (``trips``,
``zones``, ...).  The test suite runs a job and its SQL over the same tables
and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """Text of ``<name>.sql`` from this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
