"""DuckDB statements of what some queries return, kept beside the queries.

Each ``<query name>.sql`` file in this folder computes that query's result
from the tables, registered as views under their table names. The tests run
the query and the statement on the same tables and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
