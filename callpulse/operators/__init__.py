"""The metrics and their reusable steps, each a ``DataFrame -> DataFrame`` function.

Beside the Python code, ``<name>.sql`` states what a query returns in plain SQL
over the four report tables (``reports_clients``, ``reports_payments``,
``reports_security``, ``reports_opendata``). It is written in the direct shape
(joins, ``row_number``) so that the tests check the Spark rewrites against it.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def query_sql(name: str) -> str:
    """The plain-SQL statement of query ``name``."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def query_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
