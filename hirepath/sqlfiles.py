"""Access to the DuckDB statements kept beside the operators.

Each ``<query>.sql`` file states, in plain SQL over the input tables registered as views, what
the query of that name returns. The tests compare every query with its statement.
"""

from __future__ import annotations

from importlib import resources


def sql_text(package: str, name: str) -> str:
    """The statement ``<name>.sql`` stored in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()
